"""Physical plans: no Python UDFs, no Cartesian products, filters and columns pushed to scans."""

import pytest

from tests.conftest import data_root
from tradegraph.jobs import distributions, market, network, series

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "job",
    [
        network.trader_strength_windowed,
        network.edge_weight_windowed,
        network.mixed_degree,
        market.market_totals,
        market.top_buyer_daily_share,
        market.collection_daily_volume,
        market.share_of_volume,
        distributions.price_ccdf,
        distributions.price_tail_thresholds,
        distributions.weight_ccdf_per_view,
        series.period_summary,
        series.aligned_shares,
    ],
)
def test_no_python_or_cartesian_operators(spark, job):
    plan = plan_text(job(spark, data_root("sf0.001")))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_windowed_views_push_time_bounds_to_the_scan(spark):
    plan = plan_text(network.trader_strength_windowed(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(ts), LessThanOrEqual(ts,2019-12-20 00:00:00.0), GreaterThan(ts,2019-11-17 00:00:00.0)]" in plan
    assert "ReadSchema: struct<ts:timestamp,seller:string,buyer:string,price_usd:decimal(38,18)>" in plan


def test_reports_read_only_needed_columns(spark):
    plan = plan_text(market.daily_volume(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<ts:timestamp,price_usd:decimal(38,18),category:string>" in plan
