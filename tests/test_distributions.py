"""Tail probabilities, bucketed tails and distributed orderings against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from tradegraph.operators import distributions as dist


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(5)
    # a hot value holding a third of the rows, plus near-unique values
    rows = [(i, rng.choice(["g1", "g2"]), 7 if i % 3 == 0 else rng.randint(0, 5000)) for i in range(3000)]
    return rows, spark.createDataFrame(rows, "id INT, g STRING, v BIGINT")


def brute_tail(rows):
    out = {}
    for i, g, v in rows:
        group = [x for _, gg, x in rows if gg == g]
        out[(g, v)] = (sum(1 for x in group if x >= v), len(group))
    return out


@pytest.mark.parametrize("spread", [False, True])
def test_tail_counts(values, spread):
    rows, df = values
    got = {(r["g"], r["v"]): (r[dist.TAIL], r[dist.GROUP_ROWS]) for r in dist.tail_counts(df, "v", ["g"], spread).collect()}
    assert got == brute_tail(rows)


def test_tail_counts_log_buckets(values):
    rows, df = values
    got = {(r["g"], r["v"]): (r[dist.TAIL], r[dist.GROUP_ROWS]) for r in dist.tail_counts(df, "v", ["g"], bucket=dist.log_bucket).collect()}
    assert got == brute_tail(rows)
    signed = df.withColumn("v", F.col("v") - 2500)
    shifted = {(g, v - 2500) for g, v in brute_tail(rows)}
    got = {(r["g"], r["v"]) for r in dist.tail_counts(signed, "v", ["g"], bucket=dist.log_bucket).collect()}
    assert got == shifted


def test_tail_counts_whole_table_spread(values):
    rows, df = values
    got = {r["v"]: r[dist.TAIL] for r in dist.tail_counts(df, "v", [], spread=True).collect()}
    all_v = [v for _, _, v in rows]
    assert got == {v: sum(1 for x in all_v if x >= v) for v in set(all_v)}


def test_global_positions_and_lag(values):
    rows, df = values
    out = dist.global_positions(df, [F.col("v").desc(), F.col("id")], value="v", partitions=5).collect()
    ordered = sorted(rows, key=lambda r: (-r[2], r[0]))
    got = sorted(out, key=lambda r: r["position"])
    assert [r["id"] for r in got] == [r[0] for r in ordered]
    assert [r["position"] for r in got] == list(range(1, len(rows) + 1))
    assert [r["previous_value"] for r in got] == [None] + [r[2] for r in ordered[:-1]]
    running = 0
    for r, o in zip(got, ordered):
        running += o[2]
        assert r["running_sum"] == running


def test_lag_in_order_per_group(values):
    rows, df = values
    out = dist.lag_in_order(df, ["g"], [F.col("v"), F.col("id")], "v", partitions=6).collect()
    want = {}
    for g in ("g1", "g2"):
        ordered = sorted([r for r in rows if r[1] == g], key=lambda r: (r[2], r[0]))
        for prev, cur in zip([None] + ordered[:-1], ordered):
            want[cur[0]] = None if prev is None else prev[2]
    assert {r["id"]: r["previous_value"] for r in out} == want


def test_weight_concentration(spark):
    weights = [5, 5, 4, 3, 3, 3, 1, 1, 1, 1]
    edges = spark.createDataFrame([(str(i), "s", w) for i, w in enumerate(weights)], "buyer STRING, seller STRING, weight BIGINT")
    r = dist.weight_concentration(edges, top_n=3, max_probability=0.2).first()
    assert (r["edges"], r["total_weight"], r["top_weight"], r["rest_weight"]) == (10, 27, 14, 13)
    # tail probability of 5 is 0.2 and of 4 is 0.3: only the tie group of 5 is kept
    assert (r["tail_edges"], r["tail_weight"]) == (2, 10)


def test_tail_thresholds(spark):
    df = spark.createDataFrame([(float(v),) for v in [10, 20, 20, 30, 40]], "v DOUBLE")
    counts = dist.tail_counts(df.withColumn("s", F.lit("All")), "v", ["s"])
    got = {r["p"]: r["threshold"] for r in dist.tail_thresholds(counts, "v", ["s"], [0.2, 0.5, 1.0]).collect()}
    assert got == {0.2: 40.0, 0.5: 20.0, 1.0: 10.0}


def test_numbered_in_group(values):
    rows, df = values
    out = dist.numbered_in_group(df, ["g"], [F.col("v"), F.col("id")], partitions=7).collect()
    want = {}
    for g in ("g1", "g2"):
        for pos, r in enumerate(sorted([r for r in rows if r[1] == g], key=lambda r: (r[2], r[0])), start=1):
            want[r[0]] = pos
    assert {r["id"]: r["position"] for r in out} == want
