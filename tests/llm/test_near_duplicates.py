"""Near-duplicate groups equal those of comparing every pair."""

import random

from tests.llm.conftest import SCHEMA, invented
from tradegraph.llm.near_duplicates import duplicate_groups, keep_first_copies, likely_shared


def brute_force(rows):
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {key: (len(sets[key]), root(key)) for key in keys}


def test_groups_equal_brute_force(spark):
    rng, rows = random.Random(5), []
    passage = invented(99, 60)
    for family in range(12):
        base = invented(family, 150) + passage * (family % 2)
        for copy in range(rng.choice([1, 2, 5, 40])):
            words = [*base]
            for _ in range(rng.randint(0, 9)):
                words[rng.randrange(len(words))] = f"edit{rng.randint(0, 10**6)}"
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_force(rows)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_odd_documents(odd_documents, no_documents):
    found = {(row.doc_id, row.n_shingles): (row.component_id, row.kept) for row in duplicate_groups(odd_documents).collect()}
    assert found[1, 196] == (1, True) and found[2, 196] == (1, False) and found[3, 196] == (1, False)
    assert found[4, 0] == (4, True) and found[5, 0] == (5, True) and found[6, 0] == (6, True)
    assert found[7, 1] == (7, True) and found[None, 1] == (None, True)
    kept = keep_first_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.count() - 3  # two near copies and a repeated row
    assert duplicate_groups(no_documents).count() == 0


def test_pairs_at_a_lower_threshold_are_found(spark):
    assert likely_shared(0.75) == 32
    rows = []
    for pair in range(40):
        words = invented(200 + pair, 154)  # 100 shingles each, 67 of them shared: just over 50 %
        rows += [(2 * pair, " ".join(words[:104])), (2 * pair + 1, " ".join(words[33:137]))]
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert {row.doc_id: row.component_id for row in found} == {n: n // 2 * 2 for n in range(80)}


def test_copies_go_whatever_their_keys(spark):
    one, two, three = (" ".join(invented(seed, 80)) for seed in (11, 12, 13))
    rows = [(1, one), (1, one), (None, one), (2, one), (2, two), (None, three), (None, three), (None, three + " end")]
    kept = keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.text[:80]) for row in kept) == sorted([(1, one[:80]), (2, two[:80]), (0, three[:80])])


def test_large_groups_are_split_into_blocks(spark, monkeypatch):
    from tradegraph.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "SKETCH_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 32)
    base, rows = invented(7, 120), []
    for copy in range(150):
        words = [*base]
        words[copy % 120] = f"edit{copy}"
        rows.append((copy, " ".join(words)))
    found = duplicate_groups(spark.createDataFrame(rows, SCHEMA.split(", lang")[0])).collect()
    assert {row.component_id for row in found} == {0}


def test_long_texts_are_split_by_their_shingles(spark, monkeypatch):
    from tradegraph.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "SHINGLES_IN_BLOCK", 1500)
    base = invented(8, 500)
    rows = [(copy, " ".join(base[:copy * 9] + [f"edit{copy}"] + base[copy * 9 + 1 :])) for copy in range(40)]
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.component_id for row in found} == {0}


def test_a_key_with_several_texts_links_their_copies(spark):
    one, two, three = (" ".join(invented(seed, 80)) for seed in (21, 22, 23))
    rows = [(5, one), (2, one), (5, two), (9, two), (9, two), (7, three), (9, "")]
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.component_id) for row in found) == [(2, 2), (5, 2), (5, 2), (7, 7), (9, 2), (9, 2), (9, 2)]
