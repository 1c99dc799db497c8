"""Jobs without check SQL: approximate medians, report suites and rejection reports."""

import math

import duckdb
from pyspark.sql import functions as F

from tests.compare import duckdb_frame
from tests.conftest import data_root
from tradegraph.jobs import distributions, exports, results
from tradegraph.operators import metrics


def within_rank(weights, median, edges):
    ordered = sorted(weights)
    target = math.ceil(edges / 2)
    tolerance = max(1, edges / 10000)
    ranks = [i + 1 for i, w in enumerate(ordered) if w == median]
    return any(abs(r - target) <= tolerance for r in ranks)


def test_window_average_weight_median_is_an_observed_value(spark):
    root = data_root("sf0.01")
    stats = {(r["view_ts"], r["window_ms"]): r for r in distributions.window_average_weight(spark, root).collect()}
    edges = metrics.edge_weight(spark.read.parquet(f"{root}/trades.parquet"), distributions.year_views())
    weights = {}
    for r in edges.collect():
        weights.setdefault((r["view_ts"], r["window_ms"]), []).append(r["weight"])
    assert set(stats) == set(weights)
    for key, ws in weights.items():
        row = stats[key]
        assert row["edges"] == len(ws)
        assert math.isclose(row["mean_weight"], sum(ws) / len(ws))
        assert within_rank(ws, row["median_weight"], len(ws))


def test_view_average_weight_median_is_an_observed_value(spark):
    root = data_root("sf0.01")
    raw = duckdb_frame(root, "SELECT line FROM graph_result_lines WHERE file_name LIKE 'results/edge_weight/%'")
    weights = {}
    for line in raw["line"]:
        fields = line.split(",")
        if len(fields) == 5 and fields[4].strip().lstrip("-").isdigit():
            weights.setdefault((int(fields[0]), int(fields[1])), []).append(int(fields[4]))
    got = results.view_average_weight(spark, root).collect()
    assert len(got) == len(weights)
    for r in got:
        ws = weights[(int(r["view_ts"].timestamp() * 1000), r["window_ms"])]
        assert r["edges"] == len(ws) and math.isclose(r["mean_weight"], sum(ws) / len(ws))
        assert within_rank(ws, r["median_weight"], len(ws))


def test_market_report_suite_writes_every_report(spark):
    root = data_root("sf0.01")
    summary = {r["report"]: r["rows"] for r in exports.market_report_suite(spark, root).collect()}
    trades = spark.read.parquet(f"{root}/trades.parquet")
    assert len(summary) == 15
    for name, df in exports.market_reports(trades).items():
        assert summary[name] == df.count(), name


def test_window_cdf_postprocess_writes_every_report(spark):
    root = data_root("sf0.01")
    summary = {r["report"]: r["rows"] for r in results.window_cdf_postprocess(spark, root).collect()}
    assert summary["weight_ccdf"] == results.view_weight_ccdf(spark, root).count()
    assert summary["activity_lag"] == results.view_activity_lag(spark, root).count()
    assert summary["average_weight"] == results.view_average_weight(spark, root).count()
    assert set(summary) == {"weight_ccdf", "strength_ccdf", "degree_ccdf", "average_weight", "activity_lag"}


def test_every_export_line_is_a_sale_a_header_a_blank_or_quarantined(spark):
    root = data_root("odd")
    lines = spark.read.parquet(f"{root}/export_lines.parquet")
    quarantined = exports.quarantined_export_lines(spark, root).count()
    valid = exports.load_quoted_export(spark, root).count()
    con = duckdb.connect()
    con.register("l", lines.toPandas())
    blank = con.execute("SELECT count(*) FROM l WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') = ''").fetchone()[0]
    header = con.execute("SELECT count(*) FROM l WHERE line LIKE 'smart_contract,%'").fetchone()[0]
    assert valid + quarantined + blank + header == lines.count()


def test_every_edge_result_line_is_read_blank_or_rejected(spark):
    root = data_root("sf0.01")
    lines = spark.read.parquet(f"{root}/graph_result_lines.parquet").where(F.col("file_name").startswith("results/edge_weight/"))
    blank = lines.where(F.trim("line") == "").count()
    read = results.read_edge_weight_results(spark, root).count()
    rejected = results.rejected_edge_weight_lines(spark, root).count()
    assert read + rejected + blank == lines.count()
