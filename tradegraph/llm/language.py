"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter sequences by rank.  A document's own list
is compared with each profile: every sequence adds the distance between its two ranks, or the
longest distance if the profile lacks it.  The nearest profile names the language.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tradegraph.llm.text import keep_rows, key_field, map_columns

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"
BLANK, CODE_BITS = 32, 21  # a code point has at most 21 bits, so three fit in 63
# Fewer scores than this say little about how low a language's clean texts score.
ENOUGH_SCORES = 50


def sequences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the one- to three-letter sequences of a whole text, and their counts.

    Words are padded with a blank on each side.  A text without a letter has no sequences.
    """
    words = NOT_LETTERS.sub(" ", f" {unicodedata.normalize('NFC', text or '').lower()} ")
    if not any(map(str.isalpha, words)):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one = np.frombuffer(words.encode("utf-32-le"), "<u4").astype(np.int64)
    two = one[:-1] << CODE_BITS | one[1:]
    three = (two[:-1] << CODE_BITS | one[2:])[one[1:-1] != BLANK]
    return np.unique(np.concatenate([one[one != BLANK], two, three]), return_counts=True)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes in falling order; of equal counts the smaller code."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Ranks of every language's sequences, side by side."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.size, self.languages = size, sorted(ranked)
        self.codes = np.unique(np.array([code for codes in ranked.values() for code in codes], np.int64))
        self.ranks = np.full((len(self.languages), len(self.codes)), -1)
        for row, language in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.codes, ranked[language])] = np.arange(len(ranked[language]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 minus its distance as a share of the longest possible."""
        own = most_frequent(*sequences(text), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        ranks = np.where(self.codes[at] == own, self.ranks[:, at], -1)
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(away))
        return self.languages[best], 1.0 - float(away[best]) / (self.size * len(own))


def labelled_texts(docs: DataFrame, documents_per_language: int) -> DataFrame:
    """``lang`` and ``text`` of a bounded number of the documents labelled with each language.

    The documents are those with the smallest hash of their text, so copies of one text and
    the order of rows do not matter.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hashed"))
    order = Window.partitionBy("lang").orderBy("hashed")
    # Texts stay where they are until their hashes have been chosen.
    chosen = labelled.select("lang", "hashed").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents_per_language)
    return labelled.join(F.broadcast(chosen.select("lang", "hashed")), ["lang", "hashed"]).groupBy("lang", "hashed").agg(F.min("text").alias("text"))


def learn_profiles(docs: DataFrame, size: int = 400, documents_per_language: int = 2_000) -> Profiles:
    """Profiles from the rows with a ``lang``, using a bounded number of documents of each."""
    schema = StructType([StructField("lang", StringType()), StructField("code", LongType()), StructField("n", LongType())])

    def step(languages: pa.Array, texts: pa.Array) -> dict:
        found: dict[str, Counter] = {}
        for language, text in zip(languages.to_pylist(), texts.to_pylist()):
            codes, counts = sequences(text)
            found.setdefault(language, Counter()).update(dict(zip(codes.tolist(), counts.tolist())))
        rows = [(language, code, n) for language, counts in found.items() for code, n in counts.items()]
        return {"lang": [r[0] for r in rows], "code": [r[1] for r in rows], "n": [r[2] for r in rows]}

    counts = map_columns(labelled_texts(docs, documents_per_language), ["lang", "text"], schema, lambda: step).groupBy("lang", "code").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for language, code, _, _ in ranked.orderBy("lang", "place").collect():  # ``size`` rows per language
        profiles.setdefault(language, []).append(code)
    return Profiles(profiles, size)


def learn_min_scores(docs: DataFrame, profiles: Profiles, documents_per_language: int = 2_000) -> dict[str, float]:
    """The score that a text in each learned language reaches, from the labelled documents.

    It lies as far below the lowest hundredth of a language's scores as that lies below their
    median, so clean texts with unusual words pass, and a few wrong labels do not lower it.
    Languages with few labelled documents take the lowest score of the others.
    """
    known = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

    def step(languages: pa.Array, texts: pa.Array) -> dict:
        found = [(language, *known.value.identify(text)) for language, text in zip(languages.to_pylist(), texts.to_pylist())]
        right = [(language, score) for language, nearest, score in found if language == nearest]
        return {"lang": [one[0] for one in right], "score": [one[1] for one in right]}

    scores = map_columns(labelled_texts(docs, documents_per_language), ["lang", "text"], schema, lambda: step)
    spread = scores.groupBy("lang").agg(F.count("*").alias("n"), F.expr("percentile(score, array(0.01, 0.5))").alias("at")).where(F.col("n") >= ENOUGH_SCORES)
    learned = {row.lang: 2 * row["at"][0] - row["at"][1] for row in spread.collect()}
    lowest = min(learned.values(), default=0.0)
    return {language: learned.get(language, lowest) for language in profiles.languages}


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The predicted language of every whole text, and how near it is (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0.  Repeated rows and null
    keys stay.
    """
    known = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = StructType([key_field(docs), StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def step(keys: pa.Array, texts: pa.Array) -> dict:
        found = [known.value.identify(text) for text in texts.to_pylist()]
        return {"doc_id": keys, "lang_pred": [one[0] for one in found], "score": [one[1] for one in found]}

    return map_columns(docs, ["doc_id", "text"], schema, lambda: step)


def keep_identified(docs: DataFrame, profiles: Profiles, min_scores: dict[str, float]) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, with all their columns.

    A text must reach the minimum score of its nearest language, 0 if that has none.
    """
    known = docs.sparkSession.sparkContext.broadcast(profiles)

    def test(texts: pa.Array) -> list[bool]:
        found = map(known.value.identify, texts.to_pylist())
        return [language != UNDETERMINED and score >= min_scores.get(language, 0.0) for language, score in found]

    return keep_rows(docs, "text", lambda: test)
