"""Word shingles of whole texts as sets of 64-bit hashes, and minwise sketches of such sets."""

from __future__ import annotations

import numpy as np

from tradegraph.llm.text import LOWER

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240501)
_odd = lambda *shape: _random.integers(0, 2**63, shape, np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES = _odd(256)
WORD_FACTOR = _odd(1)[0]
SHINGLE_FACTORS = _odd(SHINGLE_WORDS)
MINWISE_FACTORS = _odd(SKETCH_SIZE)[:, None]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word between ASCII white space, with A to Z lower-cased."""
    raw = np.frombuffer((text or "").encode().translate(LOWER), np.uint8)
    visible = np.flatnonzero(~SPACES[raw])
    if not len(visible):
        return np.empty(0, np.uint64)
    first = np.append(True, np.diff(visible) > 1)  # a gap before it starts a word
    starts = np.flatnonzero(first)
    within = np.arange(len(visible)) - np.repeat(starts, np.diff(np.append(starts, len(visible))))
    powers = np.cumprod(np.full(int(within.max()) + 1, WORD_FACTOR))
    return mixed(np.add.reduceat(BYTE_CODES[raw[visible]] * powers[within], starts))


def sequence_hash(words: np.ndarray) -> int:
    """A signed 64-bit hash of the whole word sequence."""
    powers = np.cumprod(np.full(len(words) + 1, WORD_FACTOR))
    return int(mixed((words * powers[1:]).sum(keepdims=True) + powers[-1:]).view(np.int64)[0])


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one shingle."""
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, np.uint64(width))
    for place in range(width):
        total += words[place : place + count] * SHINGLE_FACTORS[place]
    return np.unique(mixed(total))


def sketch(items: np.ndarray) -> np.ndarray:
    """The least hash of a non-empty set under each of SKETCH_SIZE hash functions.

    Two sets agree in each place with a probability equal to their Jaccard similarity.
    """
    least = np.full(SKETCH_SIZE, np.iinfo(np.uint64).max)
    for start in range(0, len(items), 4096):  # long texts in steps, to bound memory
        part = items[start : start + 4096] * MINWISE_FACTORS
        part ^= part >> np.uint64(29)
        part *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum(least, part.min(axis=1), out=least)
    return mixed(least + np.arange(SKETCH_SIZE, dtype=np.uint64))
