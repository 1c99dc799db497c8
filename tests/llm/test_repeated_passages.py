"""Removed passages equal those of looking every window up in all earlier documents."""

import hashlib
import random
import re

import pytest

from tests.llm.conftest import invented
from tradegraph.llm import repeated_passages
from tradegraph.llm.jobs import documents_without_repeats
from tradegraph.llm.repeated_passages import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, window=13):
    """(doc_id, words, removed words, what is left) of each document."""
    texts = [(key, WORD.findall(text or "")) for key, text in docs]
    earliest = {}
    for key, words in texts:
        for start in range(len(words) - window + 1) if key is not None else ():
            run = tuple(words[start : start + window])
            earliest[run] = min(key, earliest.get(run, key))
    result = []
    for key, words in texts:
        gone = set()
        for start in range(len(words) - window + 1) if key is not None else ():
            if earliest[tuple(words[start : start + window])] < key:
                gone.update(range(start, start + window))
        result.append((key, len(words), len(gone), " ".join(word for place, word in enumerate(words) if place not in gone)))
    return sorted(result, key=str)


def found(docs, **options):
    return sorted(((row.doc_id, row.n_words, sum(span.end_word - span.first_word for span in row.repeats), row.kept_text) for row in remove_repeats(docs, **options).collect()), key=str)


@pytest.mark.parametrize("page_bytes", [2**23, 3000])
def test_removal_equals_brute_force(spark, monkeypatch, page_bytes):
    monkeypatch.setattr(repeated_passages, "PAGE_BYTES", page_bytes)
    rng = random.Random(8)
    passages = [invented(seed, length) for seed, length in enumerate((12, 13, 14, 20, 26, 60, 200))]
    docs = []
    for key in rng.sample(range(-50, 1000), 150):
        words = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            at = rng.randint(0, 8)
            words += invented(rng.randint(100, 10**6), rng.randint(0, 20)) + rng.choice([passage, passage[at:], passage[: len(passage) - at]])
        docs.append((key, rng.choice([" ", "\n", " \t "]).join(words)))
    docs += [(5000 + n, " ".join(["same"] * 40 * n)) for n in range(6)] + [(docs[3][0], docs[7][1]), docs[4], (None, docs[5][1]), (7000, None), (7001, "")]
    assert found(spark.createDataFrame(docs, "doc_id long, text string")) == brute_force(docs)
    few = docs[:40]
    assert found(spark.createDataFrame(few, "doc_id long, text string"), window=6) == brute_force(few, 6)


def test_standard_tables(spark, sf001):
    docs = [tuple(row) for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(key, count, gone, hashlib.sha256(left.encode()).hexdigest()) for key, count, gone, left in brute_force(docs)]
    assert sorted((tuple(row) for row in documents_without_repeats(spark, sf001).collect()), key=str) == sorted(expected, key=str)


def test_odd_documents(spark, odd_documents, no_documents):
    docs = [(row.doc_id, row.text) for row in odd_documents.collect()]
    assert found(odd_documents) == brute_force(docs)
    assert remove_repeats(no_documents).count() == 0
