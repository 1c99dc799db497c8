"""Exact money, dirty lines and settings that once changed results.  All rows are made up."""

import datetime as dt
from decimal import Context, Decimal
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.test_plans import plan_text
from tradegraph.functions.numeric import combine_parts, decimal_parts
from tradegraph.functions.time import utc_text
from tradegraph.jobs import exports, network
from tradegraph.operators.components import connected_components
from tradegraph.operators.series import period_summary
from tradegraph.session import scratch_folder
from tradegraph.sources.exports import quoted_fields, read_ledger, read_quoted_sales, write_ledger
from tradegraph.sources.results import parse_results, read_result_parts
from tradegraph.streaming.changelog import require_own_checkpoint


def test_sums_of_parts_keep_every_digit(spark):
    amounts = [Decimal(x) for x in ("1.999999999999999999", "0.123456789012345678", "9999999.000000000000000001", "0", "-0.300000000000000007", "123456789012.987654321987654321")]
    df = spark.createDataFrame([(x,) for x in amounts], "x decimal(38,18)").select(*(p.alias(n) for p, n in zip(decimal_parts("x"), "wna")))
    assert df.agg(combine_parts(F.sum("w"), F.sum("n"), F.sum("a"))).first()[0] == reduce(Context(prec=60).add, amounts)


@pytest.mark.parametrize("line,fields", [(",b,c", ["", "b", "c"]), ("a,,c", ["a", "", "c"]), ('a,"b,""x""",c', ["a", 'b,"x"', "c"]), ('a,"open,b', ["a", '"open,b']), ("", [""])])
def test_quoted_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(quoted_fields()).first()[0] == fields


def test_load_without_a_valid_line(spark):
    lines = spark.createDataFrame([(1, "f", 1, "junk")], "line_id long, file_name string, line_no long, line string")
    path = scratch_folder(spark, "empty-load")
    write_ledger(*read_quoted_sales(lines), path)
    assert read_ledger(spark, path).count() == 0


def test_impossible_view_times_are_rejected(spark):
    row = (1, "results/edge_weight/w01d/chunk-1.csv", 1, f"{2**62},0,a,b,1")
    lines = spark.createDataFrame([row, (2, row[1], 2, "\r")], "result_line_id long, file_name string, line_no long, line string")
    rows, rejected = parse_results(lines, "edge_weight")
    assert rows.count() == 0 and [r.result_line_id for r in rejected.collect()] == [1]


def test_utc_text_in_a_zone_with_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark.range(1).select(utc_text(F.timestamp_seconds(F.lit(1615689000)))).first()[0] == "2021-03-14 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_period_that_ends_before_it_starts(spark, sf0001):
    trades = spark.read.parquet(f"{sf0001}/trades.parquet")
    periods = spark.createDataFrame([(1, "back", dt.date(2021, 3, 5), dt.date(2021, 3, 1))], "period_id long, period_name string, start_date date, end_date date")
    assert period_summary(trades, periods).first().active_days == 0


def test_written_parts_come_back_unchanged(spark, sf0001):
    path = scratch_folder(spark, "parts")
    written = exports.strength_range_run(spark, sf0001, path)
    rows, rejected = read_result_parts(spark, path, "trader_strength")
    names = ["window_ms", "trader", "spent", "gained", "purchased_info", "sold_info"]
    assert rejected.count() == 0
    assert sorted(map(tuple, rows.select(names).collect())) == sorted(map(tuple, written.select(names).collect()))
    assert rows.where("purchased_info = ''").count() > 0


def test_edge_weights_read_only_their_window(spark):
    plan = plan_text(network.edge_weight_windowed(spark, data_root("sf0.001")))
    filters = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert filters and all("GreaterThan(ts" in line and "LessThanOrEqual(ts" in line for line in filters)


def test_a_table_refuses_another_checkpoint(spark):
    table = scratch_folder(spark, "table")
    require_own_checkpoint(spark, table, scratch_folder(spark, "new"))
    spark.range(1).write.parquet(table)
    with pytest.raises(ValueError, match="another checkpoint"):
        require_own_checkpoint(spark, table, scratch_folder(spark, "new"))


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(50, 51), (3, 3)]
    found = {row.id: row.component for row in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)} | {50: 50, 51: 50}
