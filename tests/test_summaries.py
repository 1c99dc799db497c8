"""Stored summaries answer like a computation over all sales."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.fixtures import NINE_SALES, trades_frame
from tradegraph.functions.time import utc_date
from tradegraph.operators import activity, market
from tradegraph.session import scratch_folder
from tradegraph.streaming.report import DailyReport


@pytest.mark.parametrize("start,end", [(date(2018, 1, 1), date(2021, 4, 30)), (date(2020, 6, 3), date(2020, 8, 30)), (date(2030, 1, 1), date(2030, 1, 2))])
def test_distinct_counts_of_any_dates(spark, sf001, start, end):
    trades = spark.read.parquet(f"{sf001}/trades.parquet")
    found = {row.kind: row["values"] for row in activity.counts_between(activity.daily_returns(trades), start, end).collect()}
    sales = trades.where(utc_date("ts").between(F.lit(start), F.lit(end)))
    count = lambda rows: rows.distinct().count()
    expected = {
        "transactions": sales.count(), "assets": count(sales.select("asset")), "collections": count(sales.select("collection")),
        "traders": count(sales.select("buyer").union(sales.select("seller"))),
    }
    assert found == {kind: value for kind, value in expected.items() if value}


def test_daily_report_does_not_depend_on_its_runs(spark):
    # Made-up arrivals: the sales come in reverse, two a day, so most are late.
    trades = trades_frame(spark, NINE_SALES)
    arrival = F.timestamp_seconds(F.lit(1_580_000_000) + F.floor((9 - F.col("seq")) / 2) * 86400)
    trades = trades.withColumn("ingested_at", arrival)
    first = trades.agg(F.min(utc_date("ingested_at"))).first()[0]
    results = []
    for runs in ([None], [first, first + timedelta(days=2), first + timedelta(days=2), None, None]):
        report = DailyReport(spark, scratch_folder(spark, "report"))
        for through in runs:
            report.refresh(trades, through)
        results.append((sorted(report.log().collect()), sorted(report.report().collect())))
    assert results[0] == results[1]
    expected = market.daily_volume(trades).select("date", "category", "daily_volume").collect()
    assert sorted((row.date, row.category, row.volume) for row in report.report().collect()) == sorted(map(tuple, expected))


def test_a_stopped_run_is_made_good(spark, monkeypatch):
    trades, root = trades_frame(spark, NINE_SALES), scratch_folder(spark, "report")
    report = DailyReport(spark, root)
    report.refresh(trades, date(2019, 11, 21))
    with monkeypatch.context() as stopping:
        stopping.setattr(report.days, "add", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            report.refresh(trades, date(2019, 12, 2))
    DailyReport(spark, root).refresh(trades)
    whole = DailyReport(spark, scratch_folder(spark, "report"))
    whole.refresh(trades)
    assert sorted(DailyReport(spark, root).log().collect()) == sorted(whole.log().collect())
