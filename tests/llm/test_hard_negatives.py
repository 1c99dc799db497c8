"""Hard negatives equal those of scoring every row for every anchor."""

import numpy as np
import pytest

from tradegraph.llm import hard_negatives
from tradegraph.llm.hard_negatives import hilbert_keys, mine_hard_negatives
from tradegraph.llm.jobs import hard_negatives as standard_run


def brute_force(rows, every, positives=5, negatives=10):
    result = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-score(vector, other), key, own) for key, own, other in rows if key != anchor)
        for positive, key, _ in [row for row in scored if row[2] == label][:positives]:
            fitting = [row for row in scored if row[2] != label and -30 * positive <= -100 * row[0] <= -90 * positive]
            result |= {(anchor, key, rank, other, -positive, -value) for rank, (value, other, _) in enumerate(fitting[:negatives], 1)}
    return result


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((2, 3), (3, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        keys = hilbert_keys(grid, bits)
        assert len(set(keys)) == len(grid)
        walk = grid[sorted(range(len(grid)), key=keys.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("scale,rows_in_block,anchors_in_block", [(30, 4096, 512), (30, 40, 7), (10**7, 100, 512)])
def test_negatives_equal_brute_force(spark, monkeypatch, scale, rows_in_block, anchors_in_block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", rows_in_block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchors_in_block)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, scale, (6, 8))
    rows = [(n, int(rng.integers(0, 4)), (centres[n % 6] + rng.normal(0, scale / 3, 8)).astype(int).tolist()) for n in range(400)]
    rows[60:80] = [(n, n % 3, rows[50][2]) for n in range(60, 80)]
    odd = [(None, 1, [1] * 8), (500, None, [1] * 8), (501, 1, None), (30, 9, [9]), (600, 2, [5, 6])]
    found = mine_hard_negatives(spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>"), "vec_id % 20 = 0")
    assert {tuple(row) for row in found.collect()} == brute_force([*rows, odd[-1]], 20)


def test_far_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(5)
    rows = [(n, n % 3, (np.eye(8)[n % 8] * 1000 + rng.integers(-9, 9, 8)).astype(int).tolist()) for n in range(800)]
    read = []
    whole = hard_negatives.read_blocks
    monkeypatch.setattr(hard_negatives, "read_blocks", lambda table, anchors, pairs, *rest: read.append(pairs.count()) or whole(table, anchors, pairs, *rest))
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 1)
    found = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, vector array<long>"), "vec_id % 100 = 0")
    assert {tuple(row) for row in found.collect()} == brute_force(rows, 100)
    assert sum(read) < 8 * 16  # of 16 blocks for each of 8 anchors


def test_standard_tables(spark, sf001):
    found = standard_run(spark, sf001)
    rows = [(row.vec_id, (row.label + 1) % 10 if row.vec_id % 7 == 0 else row.label, [int(np.floor(256.0 * x)) for x in row.embedding]) for row in spark.read.parquet(f"{sf001}/embeddings.parquet").where("label is not null and embedding is not null").collect()]
    assert {tuple(row) for row in found.collect()} == brute_force(rows, 100)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert mine_hard_negatives(none, "vec_id = 0").count() == 0
