"""End-to-end runs over files, and the parts they leave.  All rows are made up."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tests.conftest import data_root
from tests.test_plans import plan_text
from tradegraph.jobs import distributions, exports, series
from tradegraph.session import scratch_folder


def sale_line(seller: str, buyer: str, time: str) -> str:
    return ",".join(["c", "asset", "t", seller, "", buyer, "", "", "", "", "", "1.5", "ETH", "2", "n", "d", time, "0", "l", "Cards", "Games"])


def test_study_reads_files_and_counts_repeated_sales(spark, tmp_path):
    sale = sale_line("ann", "bob", "2020-01-01 10:00:00")
    (tmp_path / "a.csv").write_text(f"{sale}\r\n\r\njunk\r\n")
    (tmp_path / "b.csv").write_text(f"{sale}\n" + sale_line("bob", "eve", "2020-01-01 11:00:00"))
    found = exports.export_study(spark, str(tmp_path), start="2020-01-02", end="2020-01-03", windows=(timedelta(days=1),)).collect()
    assert {row.trader: (row.strength, row.activity, row.strength_cumulative_probability, row.total_transactions) for row in found} == {
        "ann": (2, 1, 0.66666666667, 6), "bob": (3, 1, 0.33333333333, 6), "eve": (1, 1, 1.0, 6),
    }


def test_parts_keep_every_text_and_digit(spark):
    texts = [None, "", " ", "\\N", "\\n", "a,b", '"', 'say ""', " outer ", "two\nlines\r\n", "back\\slash\\", "naïve, “é”"]
    at, price = datetime(2020, 1, 1, tzinfo=timezone.utc), Decimal("12345678901234567890.000000000000000001")
    rows = [(at, 60000, f"asset {i}", text, text, price) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "view_ts timestamp, window_ms long, asset string, collection string, category string, price_usd decimal(38,18)")
    path = scratch_folder(spark, "snapshot-parts")
    exports.write_network_parts(df, path, exports.NETWORK_PARTS["asset_snapshot"])
    found = {row.subject: row for row in exports.read_network_parts(spark, path, "asset_snapshot").collect()}
    assert len(found) == len(texts)
    assert [(found[f"asset {i}"].collection, found[f"asset {i}"].category) for i in range(len(texts))] == [(text, text) for text in texts]
    assert {row.value for row in found.values()} == {price}


def test_deep_ranking_slice_continues_the_head(spark):
    root = data_root("sf0.001")
    head = distributions.strength_rank_slice(spark, root, 0, 30).collect()
    assert sorted(distributions.strength_rank_slice(spark, root, 10, 20).collect()) == sorted(head[10:])


def test_date_ranges_reach_the_scan(spark):
    filters = [line for line in plan_text(series.daily_volume_band(spark, data_root("sf0.001"))).splitlines() if "PushedFilters" in line]
    assert filters and all("GreaterThanOrEqual(ts" in line and "LessThan(ts" in line for line in filters)


def test_strength_statistics_read_no_prices(spark):
    assert "price_usd" not in plan_text(distributions.strength_stats_per_view(spark, data_root("sf0.001")))
