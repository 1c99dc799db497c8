"""Ranked documents equal those of scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.conftest import invented
from tradegraph.llm import lexical_search
from tradegraph.llm.jobs import ranked_documents
from tradegraph.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")


def brute_force(docs, items, k):
    terms = [(key, TERM.findall(lowered(text))) for key, text in docs]
    filled = [(key, own) for key, own in terms if own]
    found_in = Counter(term for _, own in filled for term in set(own))
    total, length = len(filled), sum(len(own) for _, own in filled)
    result = set()
    for item, text in items:
        scored = []
        for key, own in filled:
            counts, m = Counter(own), 25 + 75 * len(own) * total // length
            weight = lambda term: math.floor(1000 * math.log((2 * total + 2) / (2 * found_in[term] + 1)))
            score = sum(weight(term) * (10**9 * counts[term] // (1000 * counts[term] + 8 * m)) for term in TERM.findall(lowered(text)) if term in counts)
            if score > 0 and key is not None:
                scored.append((-score, key))
        result |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)}
    return result


@pytest.mark.parametrize("leaf,block,at_once", [(48, 16384, 1000), (2, 50, 3)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, leaf, block, at_once):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", leaf)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(3)
    docs = [(n, " ".join(rng.choices(invented(n % 7, 40), k=rng.randint(1, 90)))) for n in range(300)]
    docs += [(300 + n, docs[5][1]) for n in range(40)] + [(None, docs[9][1]), (400, None), (401, ""), (402, "... --"), (403, "Ünï-çode É é 42_x7 \x85")]
    items = [(n, " ".join(rng.choices(invented(n % 7, 40), k=12)) + " Ünï É x7") for n in range(12)] + [(50, None), (51, "nowhere-found")]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert {tuple(row) for row in found.collect()} == brute_force(docs, items, 5)


def test_standard_tables(spark, sf001):
    rows = lambda name, *columns: [tuple(row) for row in spark.read.parquet(f"{sf001}/{name}.parquet").select(*columns).collect()]
    found = ranked_documents(spark, sf001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(row) for row in found.collect()} == brute_force(rows("documents", "doc_id", "text"), rows("benchmark", "item_id", "text"), 10)


def test_odd_documents(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "of the and"), (1, "zzz"), (None, None)], "item_id long, text string")
    assert [tuple(row)[:3] for row in rank_documents(odd_documents, items).collect()] == [(1, 1, 7)]
    assert rank_documents(no_documents, items).count() == 0
    assert rank_documents(odd_documents, items.limit(0)).count() == 0
