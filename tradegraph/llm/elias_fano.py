"""Elias-Fano coding: a rising sequence of offsets in about 2 + log2(range / count) bits each.

The low bits of every value are stored as they are.  The high bits are stored as gaps in
unary, so value number i is found from the position of the i-th set bit; every 256th such
position is kept to start the search close to it.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QQB")
SAMPLED = 256
ONES = np.array([bin(byte).count("1") for byte in range(256)], np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Code a non-falling sequence of non-negative integers."""
    values = np.asarray(values, np.uint64)
    count, last = len(values), int(values[-1]) if len(values) else 0
    low_bits = max(0, (last // count).bit_length() - 1) if count else 0
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(ones[-1]) + 1 if count else 0, bool)
    high[ones] = True
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    parts = [np.packbits(low.astype(bool), bitorder="little"), ones[::SAMPLED].astype("<u8" if count and ones[-1] >> 32 else "<u4"), np.packbits(high, bitorder="little")]
    return HEADER.pack(count, last, low_bits) + b"".join(part.tobytes() for part in parts)


class Offsets:
    """Random access into a coded sequence without decoding all of it."""

    def __init__(self, coded: bytes):
        self.count, last, self.low_bits = HEADER.unpack_from(coded)
        body = np.frombuffer(coded, np.uint8, offset=HEADER.size)
        low_size = -(-self.count * self.low_bits // 8)
        wide = self.count and ((last >> self.low_bits) + self.count - 1) >> 32
        samples = -(-self.count // SAMPLED) * (8 if wide else 4)
        self.low = body[:low_size]
        self.samples = body[low_size : low_size + samples].view("<u8" if wide else "<u4") if samples else body[:0]
        self.high = body[low_size + samples :]

    def select(self, index: int) -> int:
        """Value number ``index``."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        at = int(self.samples[index // SAMPLED])
        byte, wanted = at // 8, index % SAMPLED
        wanted += int(ONES[int(self.high[byte]) & ((1 << at % 8) - 1)])  # set bits before the sampled one
        while wanted >= (ones := int(ONES[self.high[byte]])):
            wanted -= ones
            byte += 1
        bit = int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[wanted])
        low, first = 0, index * self.low_bits
        if self.low_bits:
            window = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
            low = (window >> first % 8) & ((1 << self.low_bits) - 1)
        return ((byte * 8 + bit - index) << self.low_bits) | low

    def all(self) -> np.ndarray:
        """Every value, in order."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        low = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits).reshape(self.count, self.low_bits) if self.low_bits else np.zeros((self.count, 0))
        return (high + (low.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)).astype(np.int64)
