"""Runs of views against brute force over every single view."""

import statistics
from collections import Counter
from datetime import timedelta

import pytest

from tests.test_views import CASES, brute_views, random_times
from tradegraph.operators.distributions import histogram_stats
from tradegraph.plans.runs import count_runs, expand_runs, latest_runs, row_runs, values_per_view
from tradegraph.plans.views import VIEW_KEY


def rows_with_keys(seed):
    # one key has most of the rows; repeated times occur
    times = random_times(400, seed)
    return [(i, "hot" if i % 3 else f"k{i % 20}", t) for i, t in enumerate(times + times[:40])]


def place(row):
    return row["view_ts"].timestamp(), row["window_ms"]


@pytest.mark.parametrize("views", CASES)
def test_latest_row_per_key_and_view(spark, views):
    rows = rows_with_keys(5)
    want = {}
    for i, key, ts in rows:
        for t, w in brute_views(views, ts):
            want[t.timestamp(), w, key] = max(want.get((t.timestamp(), w, key), (ts, i)), (ts, i))
    runs = latest_runs(spark.createDataFrame(rows, "id INT, key STRING, ts TIMESTAMP"), ["key"], views, ["id"])
    found = expand_runs(runs, views).collect()
    assert len(found) == len(want)
    assert {(*place(row), row["key"]): row["id"] for row in found} == {where: last[1] for where, last in want.items()}


@pytest.mark.parametrize("views", CASES)
def test_counts_and_their_histograms_per_view(spark, views):
    rows = rows_with_keys(9)
    want = Counter((t.timestamp(), w, key) for _, key, ts in rows for t, w in brute_views(views, ts))
    counts = count_runs(row_runs(spark.createDataFrame(rows, "id INT, key STRING, ts TIMESTAMP"), views), ["key"], views, "n").cache()
    assert {(*place(row), row["key"]): row["n"] for row in expand_runs(counts, views).collect()} == want
    names = {"n": "n", "mean": "mean", "median": "median", "middle": "middle", "max": "max"}
    stats = {place(row): row for row in histogram_stats(values_per_view(counts, "n", views), "n", "rows", VIEW_KEY, names).collect()}
    per_view = {}
    for (t, w, _), n in want.items():
        per_view.setdefault((t, w), []).append(n)
    assert stats.keys() == per_view.keys()
    for where, values in per_view.items():
        got = stats[where]
        assert (got["n"], got["median"], got["middle"], got["max"]) == (len(values), statistics.median(values), statistics.median_low(values), max(values))
        assert got["mean"] == pytest.approx(statistics.mean(values))


def test_counts_that_stay_the_same_are_one_run(spark):
    views = CASES[0]
    start = views.start + timedelta(hours=1)
    rows = [(n, "a", start + timedelta(days=7 * n)) for n in range(3)]
    weekly = count_runs(row_runs(spark.createDataFrame(rows, "id INT, key STRING, ts TIMESTAMP"), views), ["key"], views, "n")
    assert [(row["lo"], row["hi"], row["n"]) for row in weekly.where("window_ms = 7 * 86400000").collect()] == [(1, 20, 1)]
