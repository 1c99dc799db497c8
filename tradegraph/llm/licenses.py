"""Find licence notices by an exact set-similarity join of text blocks with templates.

A template matches a block when the block holds at least a given share of its words.  The
words of each template are put in order of their frequency in the whole corpus.  A block that
reaches the share must hold one of the template's few rarest words (its prefix), so only
blocks around those words are compared at all.  Texts with too few words are left out by their
length, and places where too many of the rarest words are missing by the position of the next
one in the order.  Blocks are twice as long as the template and begin at every word, so a
notice with extra words is found wherever it stands.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tradegraph.llm.text import key_field, map_columns

# ASCII letters and digits and everything beyond ASCII belong to words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


@dataclass(frozen=True)
class Template:
    """A licence text; ``ordered`` asks for its words one after another, as in a name."""

    label: str
    text: str
    share: float = 0.8
    ordered: bool = False


NAMES = (
    Template("gpl", "GNU General Public License", 1.0, True),
    Template("apache", "Apache License", 1.0, True),
    Template("cc-by", "CC BY", 1.0, True),
    Template("mit", "MIT License", 1.0, True),
)
NOTICES = (
    Template("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("gpl-3", "This work is licensed under the GNU General Public License, version 3", 0.9),
    Template("apache-2", "Licensed under the Apache License, Version 2.0", 1.0),
    Template("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    Template("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", 1.0),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", 1.0),
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of ``words`` (the templates' own, so a bounded set) stands in the corpus."""
    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])

    def step(texts: pa.Array) -> dict:
        found: Counter = Counter()
        for text in texts.to_pylist():
            found.update(filter(words.__contains__, words_of(text)))
        return {"word": [word.decode() for word in found], "n": list(found.values())}

    counts = map_columns(docs, ["text"], schema, lambda: step).groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word.encode(): row.n for row in counts.collect()}


def can_reach(near: set[bytes], rare_first: list[bytes], needed: int) -> bool:
    """Whether ``near`` may hold ``needed`` words of a template, judged from its rarest on.

    Each word found at a position of the order can be followed by no more than the words behind
    it, nor by more than ``near`` has left.
    """
    held = 0
    for position, word in enumerate(rare_first):
        if held + min(len(rare_first) - position, len(near) - held) < needed:
            return False
        held += word in near
        if held >= needed:
            return True
    return held >= needed


def blocks_around(words: list[bytes], rare_first: list[bytes], needed: int, size: int) -> Iterator[tuple[int, int]]:
    """First word of every block that can hold ``needed`` words of a template, and how many it holds."""
    prefix, wanted = frozenset(rare_first[: len(rare_first) - needed + 1]), frozenset(rare_first)
    last, done, held = max(len(words) - size, 0), -1, Counter()
    for at, word in enumerate(words):
        # All blocks with this word lie within a block's length on either side.
        if word not in prefix or not can_reach(set(words[max(at - size + 1, 0) : at + size]), rare_first, needed):
            continue
        for start in range(max(at - size + 1, done + 1), min(at, last) + 1):
            if start == 0 or start > done + 1:
                held = Counter(filter(wanted.__contains__, words[start : start + size]))
            else:  # one word on from the block before
                if words[start + size - 1] in wanted:
                    held[words[start + size - 1]] += 1
                if words[done] in wanted:
                    held[words[done]] -= 1
                    if not held[words[done]]:
                        del held[words[done]]
            done = start
            yield start, len(held)


class TemplateIndex:
    """Templates with their words ordered from rare to frequent, found by their rarest words."""

    def __init__(self, templates: tuple[Template, ...], frequencies: dict[bytes, int]):
        self.templates, self.by_word = [], {}
        for template in templates:
            words = words_of(template.text)
            rare_first = sorted(set(words), key=lambda word: (frequencies.get(word, 0), word))
            needed = len(rare_first) if template.ordered else math.ceil(template.share * len(rare_first) - 1e-9)
            for word in rare_first[: len(rare_first) - needed + 1]:
                self.by_word.setdefault(word, []).append(len(self.templates))
            self.templates.append((template, words, rare_first, needed))

    def matches(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """(label, first word, number of words, share held) of every matching block or name."""
        rare = self.by_word.keys() & set(words)
        found = []
        for number in sorted({number for word in rare for number in self.by_word[word]}):
            template, own, rare_first, needed = self.templates[number]
            if len(words) < needed:
                continue
            if template.ordered:
                rarest = rare_first[0]
                before = own.index(rarest)
                starts = (at - before for at, word in enumerate(words) if word == rarest and at >= before)
                found += [(template.label, start, len(own), 1.0) for start in starts if words[start : start + len(own)] == own]
                continue
            size = 2 * len(own)
            for start, shared in blocks_around(words, rare_first, needed, size):
                if shared >= needed:
                    found.append((template.label, start, min(size, len(words)), shared / len(rare_first)))
        return found


def license_matches(docs: DataFrame, templates: tuple[Template, ...] = NAMES + NOTICES) -> DataFrame:
    """Every licence match in each whole text: label, place in words and share of the template.

    A notice matches once for each block that holds enough of it, a name once where it stands.
    Null and empty texts have no words and no match.  Repeated rows and null keys stay.
    """
    frequencies = word_frequencies(docs, {word for template in templates for word in words_of(template.text)})
    index = TemplateIndex(templates, frequencies)
    match = StructType([StructField("label", StringType()), StructField("first_word", LongType()), StructField("words", LongType()), StructField("share", DoubleType())])
    schema = StructType([key_field(docs), StructField("n_words", LongType()), StructField("matches", ArrayType(match))])

    def step(keys: pa.Array, texts: pa.Array) -> dict:
        counts, matches = [], []
        for text in texts.to_pylist():
            words = words_of(text)
            counts.append(len(words))
            matches.append([dict(zip(match.names, one)) for one in index.matches(words)])
        return {"doc_id": keys, "n_words": counts, "matches": matches}

    return map_columns(docs, ["doc_id", "text"], schema, lambda: step)
