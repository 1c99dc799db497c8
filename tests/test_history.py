"""Answers from the stored ownership history equal the full computation."""

from datetime import timedelta

import pytest

from tests.fixtures import NINE_SALES, trades_frame, utc
from tradegraph.operators import graph
from tradegraph.operators.history import write_ownership_history
from tradegraph.plans.views import Views
from tradegraph.session import scratch_folder


def check(spark, ledger, period, instants):
    history = write_ownership_history(ledger, scratch_folder(spark, "history"), period)
    found = history.holdings_at(instants).collect()
    for at in instants:
        full = graph.holdings(ledger, Views.point(at)).select("trader", "asset", "acquired_ts").collect()
        assert sorted(tuple(row)[1:] for row in found if row.at.timestamp() == at.timestamp()) == sorted(map(tuple, full))
    return history


@pytest.mark.parametrize("days", [1, 7, 400])
def test_small_ledger(spark, days):
    # The first sale's own time, the seconds around others, and times outside the ledger.
    times = ["2019-11-20 15:59:32", "2019-11-20 15:59:33", "2019-11-21 15:59:33", "2019-11-21 23:59:33", "2019-12-05 23:59:32", "2019-12-10 23:59:33", "2025-01-01 00:00:00"]
    check(spark, trades_frame(spark, NINE_SALES), timedelta(days=days), [utc(time) for time in times])


def test_standard_ledger(spark, sf001):
    ledger = spark.read.parquet(f"{sf001}/trades.parquet")
    history = check(spark, ledger, timedelta(days=60), [utc("2019-03-01 00:00:00"), utc("2021-02-11 12:30:00")])
    plan = history.holdings_at([utc("2021-02-11 12:30:00")])._jdf.queryExecution().toString()
    assert plan.count("PartitionFilters: [isnotnull(period") == 2  # one period's files are read


def test_no_sales(spark):
    check(spark, trades_frame(spark, []), timedelta(days=60), [utc("2020-01-01 00:00:00")])
