"""Post-processing jobs over raw metric result parts (``graph_result_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tradegraph.functions.columns import try_cast
from tradegraph.functions.numeric import ratio_half_up
from tradegraph.functions.time import from_epoch_ms, is_view_time, utc_date, utc_text
from tradegraph.jobs.sqlparts import half_up_double
from tradegraph.operators import distributions as dist
from tradegraph.plans.views import VIEW_KEY
from tradegraph.session import read_table, scratch_folder
from tradegraph.sources import results
from tradegraph.sources.reports import read_report_csv, write_report_csv

VIEW = "view_ts, window_ms"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "graph_result_lines")


def _parsed_sql(kind: str, width: int, fields: dict[str, int]) -> str:
    cols = ", ".join(f"TRY_CAST(f[{i}] AS BIGINT) AS {n}" if n not in ("buyer", "seller", "trader") else f"f[{i}] AS {n}" for n, i in fields.items())
    return (
        f"p AS (SELECT result_line_id, epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS view_ts, TRY_CAST(f[2] AS BIGINT) AS window_ms, {cols} "
        f"FROM (SELECT result_line_id, string_split(line, ',') AS f FROM graph_result_lines "
        f"WHERE regexp_extract(file_name, '^results/([^/]+)/', 1) = '{kind}' AND trim(line) <> '') "
        f"WHERE len(f) = {width} AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)"
    )


EDGE_LINES = _parsed_sql("edge_weight", 5, {"buyer": 3, "seller": 4, "weight": 5})
STRENGTH_LINES = _parsed_sql("trader_strength", 11, {"trader": 3, "strength": 8, "activity": 9})
DEGREE_LINES = _parsed_sql("trader_degree", 6, {"trader": 3, "total_degree": 6})


def _tail(value: str) -> str:
    return f"count(*) OVER (PARTITION BY {VIEW} ORDER BY {value} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


READ_EDGE_WEIGHT_RESULTS_SQL = f"WITH {EDGE_LINES} SELECT result_line_id, view_ts, window_ms, buyer, seller, weight FROM p"


def read_edge_weight_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the edge-weight result parts, one per valid line."""
    return results.edge_weight_results(_lines(spark, root))


STRENGTH_ROW_LINES = (
    "p AS (SELECT result_line_id, epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS view_ts, TRY_CAST(f[2] AS BIGINT) AS window_ms, f[3] AS trader, "
    "TRY_CAST(f[4] AS DECIMAL(38,18)) AS spent, TRY_CAST(f[5] AS DECIMAL(38,18)) AS gained, TRY_CAST(f[6] AS BIGINT) AS purchased, "
    "TRY_CAST(f[7] AS BIGINT) AS sold, TRY_CAST(f[8] AS BIGINT) AS strength, TRY_CAST(f[9] AS BIGINT) AS activity, "
    "f[10] AS purchased_info, f[11] AS sold_info "
    "FROM (SELECT result_line_id, string_split(line, ',') AS f FROM graph_result_lines "
    "WHERE regexp_extract(file_name, '^results/([^/]+)/', 1) = 'trader_strength' AND trim(line) <> '') "
    "WHERE len(f) = 11 AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)"
)

READ_TRADER_STRENGTH_RESULTS_SQL = f"WITH {STRENGTH_ROW_LINES} SELECT * FROM p"


def read_trader_strength_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the trader-strength result parts, one per valid line."""
    return results.trader_strength_results(_lines(spark, root))


READ_TRADER_DEGREE_RESULTS_SQL = f"""
WITH {_parsed_sql("trader_degree", 6, {"trader": 3, "in_degree": 4, "out_degree": 5, "total_degree": 6})}
SELECT result_line_id, view_ts, window_ms, trader, in_degree, out_degree, total_degree FROM p
"""


def read_trader_degree_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the trader-degree result parts, one per valid line."""
    return results.trader_degree_results(_lines(spark, root))


def rejected_edge_weight_lines(spark: SparkSession, root: str) -> DataFrame:
    """Edge-weight result lines that could not be read, with their line id and a reason."""
    return results.parse_results(_lines(spark, root), "edge_weight")[1]


VIEW_WEIGHT_CCDF_SQL = f"""
WITH {EDGE_LINES}, w AS (SELECT * FROM p WHERE weight IS NOT NULL)
SELECT result_line_id, view_ts, window_ms, weight,
  {half_up_double(_tail('weight'), f'count(*) OVER (PARTITION BY {VIEW})', 2)} AS cumulative_probability,
  {half_up_double('weight * 100', f'sum(weight) OVER (PARTITION BY {VIEW})', 2)} AS percentage_of_total_weight
FROM w
"""


def view_weight_ccdf_table(edges: DataFrame) -> DataFrame:
    weighted = edges.where(F.col("weight").isNotNull())
    table = dist.with_tail_probability(weighted, "weight", VIEW_KEY, 2, "cumulative_probability")
    return table.select(
        "result_line_id",
        *VIEW_KEY,
        "weight",
        "cumulative_probability",
        ratio_half_up(F.col("weight") * F.lit(100), F.col("cumulative_probability_group_sum"), 2).alias("percentage_of_total_weight"),
    )


def view_weight_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Per view of the edge-weight parts: weight tail probability and share of total weight."""
    return view_weight_ccdf_table(results.edge_weight_results(_lines(spark, root)))


VIEW_STRENGTH_CCDF_SQL = f"""
WITH {STRENGTH_LINES}
SELECT result_line_id, view_ts, window_ms, strength, activity,
  {half_up_double(_tail('strength'), f'count(strength) OVER (PARTITION BY {VIEW})', 11)} AS strength_cumulative_probability,
  sum(strength) OVER (PARTITION BY {VIEW})::BIGINT AS total_transactions,
  {half_up_double(_tail('activity'), f'count(activity) OVER (PARTITION BY {VIEW})', 11)} AS activity_cumulative_probability,
  sum(activity) OVER (PARTITION BY {VIEW})::BIGINT AS total_activity_days
FROM p
"""


def view_strength_ccdf_table(rows: DataFrame) -> DataFrame:
    s = dist.with_tail_probability(rows.select("result_line_id", *VIEW_KEY, "strength", "activity"), "strength", VIEW_KEY, 11, "strength_cumulative_probability")
    a = dist.with_tail_probability(s, "activity", VIEW_KEY, 11, "activity_cumulative_probability")
    totals = a.groupBy(*VIEW_KEY).agg(F.sum("strength").alias("total_transactions"), F.sum("activity").alias("total_activity_days"))
    return a.join(totals, VIEW_KEY).select(
        "result_line_id",
        *VIEW_KEY,
        "strength",
        "activity",
        "strength_cumulative_probability",
        F.col("total_transactions").cast("long"),
        "activity_cumulative_probability",
        F.col("total_activity_days").cast("long"),
    )


def view_strength_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Per view of the trader-strength parts: strength and activity tail probabilities."""
    return view_strength_ccdf_table(results.trader_strength_results(_lines(spark, root)))


VIEW_DEGREE_CCDF_SQL = f"""
WITH {DEGREE_LINES}
SELECT result_line_id, view_ts, window_ms, total_degree,
  {half_up_double(_tail('total_degree'), f'count(total_degree) OVER (PARTITION BY {VIEW})', 11)} AS cumulative_probability,
  sum(total_degree) OVER (PARTITION BY {VIEW})::BIGINT AS total_connections
FROM p
"""


def view_degree_ccdf_table(rows: DataFrame) -> DataFrame:
    d = dist.with_tail_probability(rows.select("result_line_id", *VIEW_KEY, "total_degree"), "total_degree", VIEW_KEY, 11, "cumulative_probability")
    totals = d.groupBy(*VIEW_KEY).agg(F.sum("total_degree").alias("total_connections"))
    return d.join(totals, VIEW_KEY).select(
        "result_line_id", *VIEW_KEY, "total_degree", "cumulative_probability", F.col("total_connections").cast("long")
    )


def view_degree_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Per view of the trader-degree parts: tail probability of total degree."""
    return view_degree_ccdf_table(results.trader_degree_results(_lines(spark, root)))


def view_average_weight_table(edges: DataFrame) -> DataFrame:
    return dist.approx_median_stats(edges.where(F.col("weight").isNotNull()), "weight", VIEW_KEY)


def view_average_weight(spark: SparkSession, root: str) -> DataFrame:
    """Per view of the edge-weight parts: mean weight and an approximate median."""
    return view_average_weight_table(results.edge_weight_results(_lines(spark, root)))


VIEW_ACTIVITY_LAG_SQL = f"""
WITH {STRENGTH_LINES},
o AS (SELECT result_line_id, view_ts, window_ms, trader, activity, strength,
             lag(strength) OVER (PARTITION BY {VIEW} ORDER BY activity ASC NULLS FIRST, strength ASC NULLS FIRST,
                                 trader ASC NULLS FIRST, result_line_id) AS previous_strength FROM p)
SELECT *, strength - previous_strength AS difference FROM o
"""


def view_activity_lag_table(rows: DataFrame) -> DataFrame:
    order = [F.col("activity").asc_nulls_first(), F.col("strength").asc_nulls_first(), F.col("trader").asc_nulls_first(), F.col("result_line_id")]
    lagged = dist.lag_in_order(rows.select("result_line_id", *VIEW_KEY, "trader", "activity", "strength"), VIEW_KEY, order, "strength")
    return lagged.select(
        "result_line_id",
        *VIEW_KEY,
        "trader",
        "activity",
        "strength",
        F.col("previous_value").alias("previous_strength"),
        (F.col("strength") - F.col("previous_value")).alias("difference"),
    )


def view_activity_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per view of the trader-strength parts: rows by activity with the previous strength."""
    return view_activity_lag_table(results.trader_strength_results(_lines(spark, root)))


PAIR_MULTIPLICITY_SQL = f"""
WITH {EDGE_LINES}
SELECT window_ms, buyer, seller, count(*)::BIGINT AS lines, count(DISTINCT view_ts)::BIGINT AS views FROM p GROUP BY ALL
"""


def pair_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct views per (window, buyer, seller) in the edge-weight parts."""
    edges = results.edge_weight_results(_lines(spark, root))
    return edges.groupBy("window_ms", "buyer", "seller").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("view_ts").alias("views"))


VIEW_TIME_LABELS_SQL = """
WITH s AS (SELECT regexp_extract(file_name, '^results/([^/]+)/', 1) AS kind, string_split(line, ',') AS f
           FROM graph_result_lines WHERE trim(line) <> ''),
k AS (SELECT kind, TRY_CAST(f[1] AS BIGINT) AS view_ms, TRY_CAST(f[2] AS BIGINT) AS window_ms FROM s WHERE TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
SELECT kind, view_ms, window_ms, strftime(epoch_ms(view_ms), '%Y-%m-%d %H:%M:%S') AS view_time, CAST(epoch_ms(view_ms) AS DATE) AS view_date,
  count(*)::BIGINT AS lines
FROM k GROUP BY kind, view_ms, window_ms
"""


def view_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per result kind and view: the view time as text and as a calendar day."""
    split = results.split_result_lines(_lines(spark, root))
    keyed = split.select(
        "kind", try_cast(F.get("fields", 0), "bigint").alias("view_ms"), try_cast(F.get("fields", 1), "bigint").alias("window_ms")
    ).where(is_view_time("view_ms"))
    groups = keyed.groupBy("kind", "view_ms", "window_ms").agg(F.count(F.lit(1)).alias("lines"))
    ts = from_epoch_ms(F.col("view_ms"))
    return groups.select(
        "kind", "view_ms", "window_ms", utc_text(ts).alias("view_time"), utc_date(ts).alias("view_date"), "lines"
    )


def window_cdf_postprocess(spark: SparkSession, root: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """The whole post-processing run: five per-view reports written as CSV with a header.

    Returns one row per report with its folder and the number of rows read back.
    """
    target = target or scratch_folder(spark, "window-cdfs")
    lines = _lines(spark, root)
    edges = results.edge_weight_results(lines)
    strength = results.trader_strength_results(lines)
    degree = results.trader_degree_results(lines)
    reports = {
        "weight_ccdf": view_weight_ccdf_table(edges),
        "strength_ccdf": view_strength_ccdf_table(strength),
        "degree_ccdf": view_degree_ccdf_table(degree),
        "average_weight": view_average_weight_table(edges),
        "activity_lag": view_activity_lag_table(strength),
    }
    summary = None
    for name, df in reports.items():
        path = f"{target}/{name}"
        write_report_csv(df, path, overwrite=overwrite)
        counted = read_report_csv(spark, path, df.schema).groupBy().count().select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), F.col("count").alias("rows")
        )
        summary = counted if summary is None else summary.unionByName(counted)
    return summary
