"""Token ids exactly as the ``tokenizers`` library gives them, at corpus speed.

A text is cut where no token can cross, and the ids of each piece are remembered, so the
library encodes a repeated word once per Python worker instead of once per occurrence.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tradegraph.llm.text import pieces
from tradegraph.llm.tokens import byte_symbols

SYMBOLS = dict(enumerate(byte_symbols()))
PAST_LATIN, DOTTED_I = "\u0250", "\u0130"
REMEMBERED = 800_000
LONGEST_REMEMBERED = 64
# A letter whose lower case is two characters is left out; the marks start no contraction or special token.
WORD_THEN_MARKS = re.compile(r"([ \n]?[^\W_\u0130]+)([!-&(-/:;=-@\[-^`{-~]+)")
# The same kind of word for whole columns; it also matches letters alone.
LETTERS = r"[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{24f}]"
MARKS = r"[!-&(-/:-@\[-`{-~]"
PLAIN_WORD = f"^{LETTERS}+{MARKS}*$"
MARKED_WORD = f"^({LETTERS}+)({MARKS}+)$"
PLAIN_PART = f"^({LETTERS}+|{MARKS}+)$"
WORD_END = "</w>"
# Texts are encoded together up to this size, and so many of their different words at once.
TOGETHER_BYTES, TOGETHER_WORDS = 1 << 24, 1 << 14
# They are split into words, and the words' ids put together, in parts of this size.
PART_BYTES = 1 << 20


class WordEncoder(dict):
    """Ids of text pieces as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        before = spec["pre_tokenizer"] or {}
        self.keeps_space = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not spec["normalizer"]
        # Tokens of a splitter that matches no white space end at every blank.
        steps = before.get("pretokenizers", [])
        self.drops_space = bool(steps) and steps[0]["type"] == "Split" and steps[0]["invert"] and steps[0]["behavior"] == "Removed" and not self.encode(" \t\n\r\v\f")
        if self.drops_space:
            self.plain = Tokenizer(self.model)
            self.plain.normalizer = normalizers.Lowercase()
            self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            self.ends_word = np.zeros(self.size, bool)
            self.ends_word[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def encode(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_word(self, word: str) -> bytes:
        """Ids of one Latin word, perhaps after a blank: the vocabulary's merges alone decide."""
        if self.drops_space:
            word = word.lower()
        return packed([token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(SYMBOLS))])

    def __missing__(self, piece: str | bytes) -> bytes:
        text = piece.decode() if isinstance(piece, bytes) else piece
        word = text[1:] if text[0] == " " else text
        if word.isalpha() and max(word) < PAST_LATIN and DOTTED_I not in word and (self.drops_space or self.keeps_space):
            found = self.encode_word(text)
        elif parts := WORD_THEN_MARKS.fullmatch(text):
            found = self[parts[1]] + self[parts[2]]  # letters and marks never share a token
        else:
            found = self.encode(text)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = found
        return found

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        if not text:
            return b""
        if self.keeps_space:
            return b"".join(map(self.__getitem__, pieces(text)))
        if self.drops_space:
            return b"".join(map(self.__getitem__, text.encode().split()))
        return self.encode(text)

    def ids_of_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text.

        Where tokens end at every blank, the different words of many texts are encoded in one
        go and none is remembered, so a corpus full of rare words needs no more memory.  Only
        the words' numbers are held for all these texts, their ids for one part at a time.
        """
        if not self.drops_space:
            yield from map(self.ids, texts.to_pylist())
            return
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        for first, last in ranges(size, 0, len(texts), TOGETHER_BYTES):
            parts = [numbered_words(texts.slice(at, end - at)) for at, end in ranges(size, first, last, PART_BYTES)]
            different = pa.chunked_array([words for words, _, _ in parts], texts.type).dictionary_encode().combine_chunks()
            known = self.word_ids(different.dictionary)
            passed = 0
            for words, numbers, starts in parts:
                ids = known.take(different.indices.slice(passed, len(words))).take(numbers)
                passed += len(words)
                places = ids.offsets.to_numpy()[starts].tolist()
                values = ids.values.to_numpy()
                for start, end in zip(places, places[1:]):
                    yield values[start:end].tobytes()

    def word_ids(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word; letters and the marks after them are looked up apart."""
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        parts = pc.split_pattern(pc.replace_substring_regex(pc.if_else(plain, pc.ascii_lower(words), words), MARKED_WORD, r"\1 \2"), " ")
        coded = parts.flatten().dictionary_encode()
        ids = self.part_ids(coded.dictionary).take(coded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)

    def part_ids(self, parts: pa.Array) -> pa.ListArray:
        """The ids of each part; those of Latin letters or marks alone are encoded together."""
        plain = pc.match_substring_regex(parts, PLAIN_PART).to_numpy(zero_copy_only=False)
        together, others = parts.filter(pa.array(plain)), parts.filter(pa.array(~plain)).to_pylist()
        numbers, counts = [np.zeros(0, "<u4")], np.zeros(len(parts), np.int64)
        lengths = [np.zeros(0, np.int64)]
        for at in range(0, len(together), TOGETHER_WORDS):
            text = " ".join(together.slice(at, TOGETHER_WORDS).to_pylist())
            numbers.append(np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
            lengths.append(np.diff(np.flatnonzero(self.ends_word[numbers[-1]]) + 1, prepend=0))
        others = [self[word] if word else b"" for word in others]
        counts[plain], counts[~plain] = np.concatenate(lengths), [len(ids) // 4 for ids in others]
        values, from_plain = np.empty(counts.sum(), "<u4"), np.repeat(plain, counts)
        values[from_plain], values[~from_plain] = np.concatenate(numbers), np.frombuffer(b"".join(others), "<u4")
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))


def ranges(size: np.ndarray, first: int, last: int, most: int) -> list[tuple[int, int]]:
    """Cut the texts ``first`` to ``last`` about every ``most`` bytes; ``size`` sums the texts' bytes."""
    cuts = [first, *(np.flatnonzero(np.diff(size[first:last] // most)) + first + 1).tolist(), last]
    return list(zip(cuts, cuts[1:]))


def numbered_words(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """The different words of some texts, the number of each word in turn, and where each text's words start."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    return coded.dictionary, coded.indices, words.offsets.to_numpy() - words.offsets[0].as_py()


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
