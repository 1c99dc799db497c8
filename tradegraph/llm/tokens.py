"""Count byte-pair tokens by merging alone, without looking up any identifier.

Each piece of text starts as one symbol per byte.  A heap holds the adjacent pairs by merge
rank and a linked list holds the symbols; the lowest pair is merged until none is left.  Each
merge removes one symbol, so the count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tradegraph.llm.text import SharedFile, key_field, map_columns, pieces

# The public split pattern of byte-level vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256))
    return [chr(byte if byte in shown else 256 + next(hidden)) for byte in range(256)]


class MergeCounter(dict):
    """Token counts of text pieces; a piece seen before is looked up instead of merged."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without a normalizer is needed")
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        parts, count = [piece], 0
        if self.special:
            parts = self.special.split(piece)
            count = len(parts) - 1
        words = [word for part in parts for word in SPLIT.findall(part)]
        count += self.merged(words[0]) if words == [piece] else sum(map(self.__getitem__, words))
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def merged(self, word: str) -> int:
        """Symbols left of one word after all merges."""
        symbols = [self.symbols[byte] for byte in word.encode()]
        ranks, size = self.ranks, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        left = size
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= size or (symbols[i], symbols[j]) != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair[0] + pair[1], ""
            after[i] = k = after[j]
            left -= 1
            if k < size:
                before[k] = i
                self.offer(heap, i, (symbols[i], symbols[k]))
            if (h := before[i]) >= 0:
                self.offer(heap, h, (symbols[h], symbols[i]))
        return left

    def offer(self, heap: list, at: int, pair: tuple[str, str]) -> None:
        rank = self.ranks.get(pair)
        if rank is not None:
            heapq.heappush(heap, (rank, at, pair))

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, pieces(text))) if text else 0


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each whole text, and whether it has more than ``limit`` tokens.

    A special string inside a text counts as one token, as the vocabulary's own library does by
    default.  A null or empty text has no tokens; repeated rows and null keys stay.
    """
    vocabulary = SharedFile(docs.sparkSession, tokenizer_file)
    schema = StructType([key_field(docs), StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())])

    def start():
        counter = vocabulary.build(MergeCounter)

        def step(keys: pa.Array, texts: pa.Array) -> dict:
            values = texts.to_pylist()
            counts = [counter.count(text) for text in values]
            return {"doc_id": keys, "n_bytes": [len(text.encode()) if text else 0 for text in values], "n_tokens": counts, "over_limit": [n > limit for n in counts]}

        return step

    return map_columns(docs, ["doc_id", "text"], schema, start)
