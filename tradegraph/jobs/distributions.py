"""Distribution jobs: price tails, metric tails per view, summaries and orderings.

Per-view statistics use daily views over 2021-01-01 to 2021-04-30 with 1-, 7- and 30-day
windows; whole-history statistics use the point view at 2021-05-01 00:00 UTC.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tradegraph.functions.numeric import cents, cents_units, decimal_ratio_half_up, ratio_half_up
from tradegraph.jobs.sqlparts import (
    VIEW_DEGREE,
    VIEW_EDGE_WEIGHTS,
    VIEW_HOLDINGS,
    VIEW_LATEST,
    VIEW_ROLES,
    VIEW_SALES,
    VIEW_STRENGTH,
    half_up_decimal,
    half_up_double,
    point_cte,
    views_cte,
    with_clause,
)
from tradegraph.operators import distributions as dist
from tradegraph.operators import metrics
from tradegraph.plans.runs import expand_runs, values_per_view
from tradegraph.plans.views import VIEW_KEY, Views
from tradegraph.session import materialize, read_table, stored

DAY = timedelta(days=1)
WINDOWS = (timedelta(days=1), timedelta(days=7), timedelta(days=30))
YEAR_START = "2021-01-01 00:00:00"
YEAR_END = "2021-04-30 00:00:00"
WHOLE_AT = "2021-05-01 00:00:00"
THRESHOLD_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95)
STRENGTH_CUTOFFS = (2, 10, 100, 1000, 9000)


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades")


def year_views(windows=WINDOWS) -> Views:
    return Views.range(YEAR_START, YEAR_END, DAY, windows)


def whole_history() -> Views:
    return Views.point(WHOLE_AT)


def _tail(value: str, partition: str = "") -> str:
    part = f"PARTITION BY {partition} " if partition else ""
    return f"count(*) OVER ({part}ORDER BY {value} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _count(partition: str = "") -> str:
    return f"count(*) OVER ({'PARTITION BY ' + partition if partition else ''})"


def _sum(value: str, partition: str = "") -> str:
    return f"sum({value}) OVER ({'PARTITION BY ' + partition if partition else ''})"


YEAR_VIEWS_CTE = views_cte(YEAR_START, YEAR_END, DAY, WINDOWS)
DAY_VIEWS_CTE = views_cte(YEAR_START, YEAR_END, DAY, (DAY,))
WHOLE_CTE = point_cte(WHOLE_AT)
EDGE_PARTS = (VIEW_SALES, VIEW_HOLDINGS, VIEW_LATEST, VIEW_EDGE_WEIGHTS)
STRENGTH_PARTS = (VIEW_SALES, VIEW_ROLES, VIEW_STRENGTH)
DEGREE_PARTS = (VIEW_SALES, VIEW_DEGREE)

# ---------------------------------------------------------------- prices


def price_bucket(price):
    """Log-scale bucket of a cent price, for splitting price histograms over tasks."""
    return dist.log_bucket(price * F.lit(100))


def _priced(trades: DataFrame, *extra) -> DataFrame:
    return trades.where(F.col("price_usd").isNotNull()).select(*extra, "seq", cents("price_usd").alias("price_usd"))


def price_tail_table(priced: DataFrame, groups: list[str]) -> DataFrame:
    """Per priced row: tail probability (2 places), group total and percentage of it."""
    counts = dist.tail_counts(priced, "price_usd", groups, bucket=price_bucket)
    total = F.col(dist.GROUP_SUM).cast("decimal(38,2)")
    table = priced.join(counts.drop("rows"), [*groups, "price_usd"]).select(
        *groups,
        "seq",
        "price_usd",
        ratio_half_up(F.col(dist.TAIL), F.col(dist.GROUP_ROWS), 2).alias("cumulative_probability"),
        total.alias("total_price_sum"),
        decimal_ratio_half_up(cents_units(F.col("price_usd")) * F.lit(100), cents_units(total), 2).alias("percentage_of_total_price_sum"),
    )
    return table


PRICE_CCDF_BODY = """
SELECT {groups}seq, price AS price_usd, {prob} AS cumulative_probability, total::DECIMAL(38,2) AS total_price_sum,
  {pct} AS percentage_of_total_price_sum
FROM (SELECT *, {tail} AS tail, {n} AS n, {total} AS total FROM p)
"""


def _price_sql(groups: str, partition: str, source: str) -> str:
    body = PRICE_CCDF_BODY.format(
        groups=groups,
        prob=half_up_double("tail", "n", 2),
        pct=half_up_decimal("price * 100 * 100", "total * 100", 2),
        tail=_tail("price", partition),
        n=_count(partition),
        total=_sum("price", partition),
    )
    return f"WITH p AS ({source}) " + body


PRICE_CCDF_SQL = _price_sql("", "", "SELECT seq, round(price_usd, 2)::DECIMAL(38,2) AS price FROM trades WHERE price_usd IS NOT NULL")


def price_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Price tail distribution over all priced sales."""
    return price_tail_table(_priced(_trades(spark, root)), [])


PRICE_CCDF_WINDOWED_SQL = _price_sql(
    "window_start, window_end, ",
    "window_start",
    "SELECT seq, round(price_usd, 2)::DECIMAL(38,2) AS price, "
    "to_timestamp((epoch(ts)::BIGINT // 604800) * 604800) AS window_start, "
    "to_timestamp((epoch(ts)::BIGINT // 604800) * 604800 + 604800) AS window_end "
    "FROM trades WHERE price_usd IS NOT NULL",
)


def price_ccdf_windowed(spark: SparkSession, root: str, duration: str = "7 days") -> DataFrame:
    """Price tail distribution within tumbling windows aligned to the epoch."""
    trades = _trades(spark, root).withColumn("_w", F.window("ts", duration))
    priced = _priced(trades, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))
    return price_tail_table(priced, ["window_start", "window_end"])


PRICE_CCDF_PER_CATEGORY_SQL = _price_sql(
    "category, ", "category", "SELECT category, seq, round(price_usd, 2)::DECIMAL(38,2) AS price FROM trades WHERE price_usd IS NOT NULL"
)


def price_ccdf_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Price tail distribution within each category."""
    return price_tail_table(_priced(_trades(spark, root), "category"), ["category"])


def _scoped_prices(trades: DataFrame) -> DataFrame:
    """Each priced sale twice: in scope 'All' and in its category's scope."""
    priced = _priced(trades, "category")
    return priced.select(F.explode(F.array(F.lit("All"), F.col("category"))).alias("scope"), "seq", "price_usd")


SCOPED_PRICES_CTE = (
    "p AS (SELECT 'All' AS scope, round(price_usd, 2)::DECIMAL(38,2) AS price FROM trades WHERE price_usd IS NOT NULL "
    "UNION ALL SELECT category, round(price_usd, 2)::DECIMAL(38,2) FROM trades WHERE price_usd IS NOT NULL)"
)

PRICE_CCDF_CURVE_SQL = f"""
WITH {SCOPED_PRICES_CTE},
t AS (SELECT scope, price, {half_up_double(_tail('price', 'scope'), _count('scope'), 2)} AS probability FROM p),
g AS (SELECT scope, probability, sum(price)::DOUBLE / count(*) AS mean_price, count(*)::BIGINT AS row_count FROM t GROUP BY ALL)
SELECT scope, CASE WHEN scope = 'All' AND probability = 0 THEN 0.000001 ELSE probability END AS probability, mean_price, row_count
FROM g WHERE mean_price >= 0.01
"""


def price_ccdf_curve(spark: SparkSession, root: str) -> DataFrame:
    """One point per (scope, tail probability) at the mean price, overall and per category."""
    scoped = _scoped_prices(_trades(spark, root))
    counts = dist.tail_counts(scoped, "price_usd", ["scope"], bucket=price_bucket)
    prob = ratio_half_up(F.col(dist.TAIL), F.col(dist.GROUP_ROWS), 2)
    points = (
        counts.withColumn("probability", prob)
        .groupBy("scope", "probability")
        .agg(
            (F.sum(F.col("price_usd") * F.col("rows")).cast("double") / F.sum("rows")).alias("mean_price"),
            F.sum("rows").cast("long").alias("row_count"),
        )
        .where(F.col("mean_price") >= 0.01)
    )
    lifted = F.when((F.col("scope") == "All") & (F.col("probability") == 0), F.lit(0.000001)).otherwise(F.col("probability"))
    return points.select("scope", lifted.alias("probability"), "mean_price", "row_count")


PRICE_TAIL_THRESHOLDS_SQL = f"""
WITH {SCOPED_PRICES_CTE},
t AS (SELECT scope, price, {_tail('price', 'scope')} / {_count('scope')} AS prob FROM p),
ps AS (SELECT unnest([{', '.join(str(p) for p in THRESHOLD_PROBABILITIES)}]) AS p)
SELECT scope, p, max(price) FILTER (WHERE prob >= p)::DECIMAL(38,2) AS threshold FROM t, ps GROUP BY ALL
"""


def price_tail_thresholds(spark: SparkSession, root: str, probabilities=THRESHOLD_PROBABILITIES) -> DataFrame:
    """Prices marking the top 1, 5, 25, 50, 75 and 95 percent of sales, overall and per category."""
    scoped = _scoped_prices(_trades(spark, root))
    counts = dist.tail_counts(scoped, "price_usd", ["scope"], bucket=price_bucket)
    return dist.tail_thresholds(counts, "price_usd", ["scope"], probabilities).select(
        "scope", "p", F.col("threshold").cast("decimal(38,2)").alias("threshold")
    )


# ---------------------------------------------------------------- whole-history strength and degree


def whole_strength(trades: DataFrame) -> DataFrame:
    return metrics.trade_counts(trades, whole_history()).select("trader", "strength", "activity")


STRENGTH_TAIL_SHARE_SQL = f"""
WITH s AS (SELECT trader, count(*) AS strength FROM (SELECT buyer AS trader FROM trades UNION ALL SELECT seller FROM trades) GROUP BY trader),
c AS (SELECT unnest([{', '.join(str(c) for c in STRENGTH_CUTOFFS)}])::BIGINT AS cutoff)
SELECT cutoff, count(*)::BIGINT AS traders, count(*) FILTER (WHERE strength >= cutoff)::BIGINT AS at_or_above,
  (count(*) FILTER (WHERE strength >= cutoff))::DOUBLE / count(*) AS share_at_or_above,
  1 - (count(*) FILTER (WHERE strength >= cutoff))::DOUBLE / count(*) AS share_below
FROM s, c GROUP BY cutoff
"""


def strength_tail_share(spark: SparkSession, root: str, cutoffs=STRENGTH_CUTOFFS) -> DataFrame:
    """Share of traders whose whole-history strength reaches each cutoff."""
    trades = _trades(spark, root)
    ends = trades.select(F.explode(F.array("buyer", "seller")).alias("trader"))
    strength = ends.groupBy("trader").agg(F.count(F.lit(1)).alias("strength"))
    return dist.tail_share_at(strength, "strength", cutoffs)


WHOLE_HISTORY_STRENGTH_CCDF_SQL = with_clause(WHOLE_CTE, *STRENGTH_PARTS) + f"""
SELECT trader, strength, activity,
  {half_up_double(_tail('strength'), _count(), 11)} AS strength_cumulative_probability,
  {_sum('strength')}::BIGINT AS total_transactions,
  {half_up_double(_tail('activity'), _count(), 11)} AS activity_cumulative_probability,
  {_sum('activity')}::BIGINT AS total_activity_days
FROM view_strength
"""


def strength_ccdf_table(strength: DataFrame, groups: list[str]) -> DataFrame:
    """Strength and activity tail probabilities (11 places) and group totals."""
    strength = stored(strength, "strength")
    s = dist.with_tail_probability(strength, "strength", groups, 11, "strength_cumulative_probability")
    a = dist.with_tail_probability(s, "activity", groups, 11, "activity_cumulative_probability")
    return a.select(
        *groups,
        "trader",
        "strength",
        "activity",
        "strength_cumulative_probability",
        F.col("strength_cumulative_probability_group_sum").cast("long").alias("total_transactions"),
        "activity_cumulative_probability",
        F.col("activity_cumulative_probability_group_sum").cast("long").alias("total_activity_days"),
    )


def whole_history_strength_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history tail distribution of trader strength and of activity."""
    return strength_ccdf_table(whole_strength(_trades(spark, root)), [])


WHOLE_HISTORY_DEGREE_CCDF_SQL = with_clause(WHOLE_CTE, *DEGREE_PARTS) + f"""
SELECT trader, total_degree, {half_up_double(_tail('total_degree'), _count(), 11)} AS cumulative_probability,
  {_sum('total_degree')}::BIGINT AS total_connections
FROM view_degree
"""


def degree_ccdf_table(degree: DataFrame, groups: list[str]) -> DataFrame:
    d = dist.with_tail_probability(materialize(degree), "total_degree", groups, 11, "cumulative_probability")
    return d.select(
        *groups, "trader", "total_degree", "cumulative_probability", F.col("cumulative_probability_group_sum").cast("long").alias("total_connections")
    )


def whole_history_degree_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history tail distribution of trader total degree."""
    degree = metrics.trader_degree(_trades(spark, root), whole_history()).drop(*VIEW_KEY)
    return degree_ccdf_table(degree, [])


# ---------------------------------------------------------------- edge weights


def weight_table(edges: DataFrame, groups: list[str], digits: int, histogram: DataFrame | None = None) -> DataFrame:
    edges = materialize(edges) if histogram is None else edges
    w = dist.with_tail_probability(edges, "weight", groups, digits, "cumulative_probability", histogram=histogram)
    return w.withColumn("total_weight", F.col("cumulative_probability_group_sum").cast("long")).withColumn(
        "percentage_of_total_weight", ratio_half_up(F.col("weight") * F.lit(100), F.col("total_weight"), 2)
    )


WEIGHT_CCDF_SQL = with_clause(WHOLE_CTE, *EDGE_PARTS) + f"""
SELECT buyer, seller, weight, {half_up_double(_tail('weight'), _count(), 5)} AS cumulative_probability,
  {_sum('weight')}::BIGINT AS total_weight, {half_up_double('weight * 100', _sum('weight'), 2)} AS percentage_of_total_weight
FROM view_weights
"""


def weight_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Tail distribution of whole-history edge weights with each edge's share of the total."""
    edges = metrics.edge_weight(_trades(spark, root), whole_history()).drop(*VIEW_KEY)
    return weight_table(edges, [], 5).select(
        "buyer", "seller", "weight", "cumulative_probability", "total_weight", "percentage_of_total_weight"
    )


WEIGHT_CCDF_PER_VIEW_SQL = with_clause(YEAR_VIEWS_CTE, *EDGE_PARTS) + f"""
SELECT view_ts, window_ms, buyer, seller, weight,
  {half_up_double(_tail('weight', 'view_ts, window_ms'), _count('view_ts, window_ms'), 2)} AS cumulative_probability,
  {half_up_double('weight * 100', _sum('weight', 'view_ts, window_ms'), 2)} AS percentage_of_total_weight
FROM view_weights
"""


def weight_ccdf_per_view(spark: SparkSession, root: str) -> DataFrame:
    """Edge-weight tail distribution within each trailing-window view of early 2021."""
    views = year_views()
    runs = stored(metrics.weight_runs(_trades(spark, root), views), "weights")
    return weight_table(expand_runs(runs, views), VIEW_KEY, 2, values_per_view(runs, "weight", views)).select(
        *VIEW_KEY, "buyer", "seller", "weight", "cumulative_probability", "percentage_of_total_weight"
    )


STRENGTH_ACTIVITY_CCDF_SQL = with_clause(YEAR_VIEWS_CTE, *STRENGTH_PARTS) + f"""
SELECT view_ts, window_ms, trader, strength, activity,
  {half_up_double(_tail('strength', 'view_ts, window_ms'), _count('view_ts, window_ms'), 11)} AS strength_cumulative_probability,
  {_sum('strength', 'view_ts, window_ms')}::BIGINT AS total_transactions,
  {half_up_double(_tail('activity', 'view_ts, window_ms'), _count('view_ts, window_ms'), 11)} AS activity_cumulative_probability,
  {_sum('activity', 'view_ts, window_ms')}::BIGINT AS total_activity_days
FROM view_strength
"""


def strength_activity_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Per view: strength and activity tail probabilities and view totals."""
    return strength_ccdf_table(metrics.trade_counts(_trades(spark, root), year_views()), VIEW_KEY)


DEGREE_CCDF_SQL = with_clause(YEAR_VIEWS_CTE, *DEGREE_PARTS) + f"""
SELECT view_ts, window_ms, trader, total_degree,
  {half_up_double(_tail('total_degree', 'view_ts, window_ms'), _count('view_ts, window_ms'), 11)} AS cumulative_probability,
  {_sum('total_degree', 'view_ts, window_ms')}::BIGINT AS total_connections
FROM view_degree
"""


def degree_ccdf(spark: SparkSession, root: str) -> DataFrame:
    """Per view: tail probability of total degree and the view's total connections."""
    degree = metrics.trader_degree(_trades(spark, root), year_views()).select(*VIEW_KEY, "trader", "total_degree")
    return degree_ccdf_table(degree, VIEW_KEY)


def _per_view(metric, spark: SparkSession, root: str, value: str, views: Views) -> DataFrame:
    """How often each value of a metric occurs in each view."""
    return values_per_view(metric(_trades(spark, root), views), value, views)


def window_average_weight(spark: SparkSession, root: str) -> DataFrame:
    """Per view: mean edge weight and an approximate median weight."""
    weights = _per_view(metrics.weight_runs, spark, root, "weight", year_views())
    return dist.histogram_stats(weights, "weight", "rows", VIEW_KEY, {"n": "edges", "mean": "mean_weight", "middle": "median_weight"})


WEIGHT_STATS_PER_VIEW_SQL = with_clause(YEAR_VIEWS_CTE, *EDGE_PARTS) + """
SELECT view_ts, window_ms, count(*)::BIGINT AS edges, avg(weight)::DOUBLE AS mean_weight,
  median(weight)::DOUBLE AS median_weight, max(weight)::BIGINT AS max_weight
FROM view_weights GROUP BY ALL
"""


def weight_stats_per_view(spark: SparkSession, root: str) -> DataFrame:
    """Per view: mean, exact median and maximum edge weight."""
    weights = _per_view(metrics.weight_runs, spark, root, "weight", year_views())
    return dist.histogram_stats(weights, "weight", "rows", VIEW_KEY, {"n": "edges", "mean": "mean_weight", "median": "median_weight", "max": "max_weight"})


STRENGTH_STATS_PER_VIEW_SQL = with_clause(YEAR_VIEWS_CTE, *STRENGTH_PARTS) + """
SELECT view_ts, window_ms, count(*)::BIGINT AS traders, avg(strength)::DOUBLE AS mean_strength,
  median(strength)::DOUBLE AS median_strength, max(strength)::BIGINT AS max_strength
FROM view_strength GROUP BY ALL
"""


def strength_stats_per_view(spark: SparkSession, root: str) -> DataFrame:
    """Per view: mean, exact median and maximum trader strength."""
    strength = _per_view(metrics.strength_runs, spark, root, "strength", year_views())
    return dist.histogram_stats(
        strength, "strength", "rows", VIEW_KEY, {"n": "traders", "mean": "mean_strength", "median": "median_strength", "max": "max_strength"}
    )


DEGREE_STATS_PER_VIEW_SQL = with_clause(DAY_VIEWS_CTE, *DEGREE_PARTS) + """
SELECT view_ts, window_ms, count(*)::BIGINT AS traders, avg(total_degree)::DOUBLE AS mean_degree,
  median(total_degree)::DOUBLE AS median_degree, max(total_degree)::BIGINT AS max_degree
FROM view_degree GROUP BY ALL
"""


def degree_stats_per_view(spark: SparkSession, root: str) -> DataFrame:
    """Per one-day view: mean, exact median and maximum total degree."""
    degree = _per_view(metrics.degree_runs, spark, root, "total_degree", year_views((DAY,)))
    return dist.histogram_stats(
        degree, "total_degree", "rows", VIEW_KEY, {"n": "traders", "mean": "mean_degree", "median": "median_degree", "max": "max_degree"}
    )


METRIC_SUMMARY_SQL = with_clause(WHOLE_CTE, *EDGE_PARTS, VIEW_DEGREE) + """
SELECT 'edge_weight' AS metric, count(*)::BIGINT AS n, avg(weight)::DOUBLE AS mean_value, max(weight)::BIGINT AS max_value,
  median(weight)::DOUBLE AS median_value FROM view_weights
UNION ALL
SELECT 'total_degree', count(*)::BIGINT, avg(total_degree)::DOUBLE, max(total_degree)::BIGINT, median(total_degree)::DOUBLE FROM view_degree
"""


def metric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history count, mean, maximum and median of edge weight and total degree."""
    trades = _trades(spark, root)
    names = {"n": "n", "mean": "mean_value", "max": "max_value", "median": "median_value"}
    edges = metrics.edge_weight(trades, whole_history()).select(F.lit("edge_weight").alias("metric"), F.col("weight").alias("value"))
    degree = metrics.trader_degree(trades, whole_history()).select(F.lit("total_degree").alias("metric"), F.col("total_degree").alias("value"))
    return dist.summary_stats(edges.unionByName(degree), "value", ["metric"], names).select(
        "metric", "n", "mean_value", F.col("max_value").cast("long"), "median_value"
    )


MEDIAN_STRENGTH_BY_ACTIVITY_SQL = with_clause(WHOLE_CTE, *STRENGTH_PARTS) + """
SELECT activity, count(*)::BIGINT AS traders, median(strength)::DOUBLE AS median_strength FROM view_strength GROUP BY activity
"""


def median_strength_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history median strength for each number of active days."""
    strength = whole_strength(_trades(spark, root))
    return dist.summary_stats(strength, "strength", ["activity"], {"n": "traders", "median": "median_strength"})


MEDIAN_FREQUENCIES_SQL = with_clause(DAY_VIEWS_CTE, *EDGE_PARTS) + """,
m AS (SELECT view_ts, median(weight)::DOUBLE AS median FROM view_weights GROUP BY view_ts)
SELECT median, count(*)::BIGINT AS views, min(view_ts) AS first_view, max(view_ts) AS last_view FROM m GROUP BY median
"""


def median_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How many one-day views share each exact median edge weight."""
    weights = _per_view(metrics.weight_runs, spark, root, "weight", year_views((DAY,)))
    medians = dist.histogram_stats(weights, "weight", "rows", VIEW_KEY, {"median": "median"})
    return medians.groupBy("median").agg(
        F.count(F.lit(1)).alias("views"), F.min("view_ts").alias("first_view"), F.max("view_ts").alias("last_view")
    )


ACTIVITY_STRENGTH_LAG_SQL = with_clause(WHOLE_CTE, *STRENGTH_PARTS) + """,
o AS (SELECT row_number() OVER w AS position, trader, activity, strength, lag(strength) OVER w AS previous_strength
      FROM view_strength WINDOW w AS (ORDER BY activity, strength, trader))
SELECT position::BIGINT AS position, trader, activity, strength, previous_strength, strength - previous_strength AS difference FROM o
"""


def activity_strength_lag(spark: SparkSession, root: str) -> DataFrame:
    """Traders ordered by activity, strength and address, with the previous strength."""
    strength = whole_strength(_trades(spark, root))
    ordered = dist.global_positions(strength, [F.col("activity"), F.col("strength"), F.col("trader")], value="strength")
    return ordered.select(
        "position",
        "trader",
        "activity",
        "strength",
        F.col("previous_value").alias("previous_strength"),
        (F.col("strength") - F.col("previous_value")).alias("difference"),
    )


ACTIVITY_STRENGTH_RUNNING_MEAN_SQL = with_clause(WHOLE_CTE, *STRENGTH_PARTS) + """,
o AS (SELECT row_number() OVER w AS position, trader, activity, strength,
             sum(strength) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM view_strength WINDOW w AS (ORDER BY activity DESC, strength DESC, trader))
SELECT position::BIGINT AS position, trader, activity, strength, running::DOUBLE / position AS running_mean FROM o
"""


def activity_strength_running_mean(spark: SparkSession, root: str) -> DataFrame:
    """Expanding mean of strength in order of falling activity and strength."""
    strength = whole_strength(_trades(spark, root))
    ordered = dist.global_positions(strength, [F.col("activity").desc(), F.col("strength").desc(), F.col("trader")], value="strength")
    return ordered.select(
        "position", "trader", "activity", "strength", (F.col("running_sum").cast("double") / F.col("position")).alias("running_mean")
    )


WEIGHT_CONCENTRATION_SQL = with_clause(WHOLE_CTE, *EDGE_PARTS) + f""",
r AS (SELECT weight, row_number() OVER (ORDER BY weight DESC) AS rn, {_tail('weight')} / {_count()} AS prob FROM view_weights)
SELECT count(*)::BIGINT AS edges, sum(weight)::BIGINT AS total_weight,
  coalesce(sum(weight) FILTER (WHERE rn <= 100), 0)::BIGINT AS top_weight,
  (sum(weight) - coalesce(sum(weight) FILTER (WHERE rn <= 100), 0))::BIGINT AS rest_weight,
  coalesce(sum(weight) FILTER (WHERE rn <= 100), 0)::DOUBLE / sum(weight) AS top_share,
  count(*) FILTER (WHERE prob <= 0.01)::BIGINT AS tail_edges,
  coalesce(sum(weight) FILTER (WHERE prob <= 0.01), 0)::BIGINT AS tail_weight,
  coalesce(sum(weight) FILTER (WHERE prob <= 0.01), 0)::DOUBLE / sum(weight) AS tail_share
FROM r
"""


def weight_concentration(spark: SparkSession, root: str, top_n: int = 100, max_probability: float = 0.01) -> DataFrame:
    """Whole-history weight on the heaviest edges and on the tail of the weight distribution."""
    edges = metrics.edge_weight(_trades(spark, root), whole_history())
    return dist.weight_concentration(edges, top_n, max_probability)


STRENGTH_RANK_SLICE_SQL = with_clause(WHOLE_CTE, *STRENGTH_PARTS) + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY strength DESC, trader)::BIGINT AS position, trader, strength, activity
               FROM view_strength) WHERE position BETWEEN 1 AND 20
"""


def strength_rank_slice(spark: SparkSession, root: str, offset: int = 0, limit: int = 20) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of the whole-history strength ranking."""
    strength = whole_strength(_trades(spark, root))
    order = [F.col("strength").desc(), F.col("trader")]
    if offset:  # a limit would gather all earlier rows in one task
        ranked = dist.global_positions(strength, order, value="strength").where(F.col("position").between(offset + 1, offset + limit))
    else:
        ranked = strength.orderBy(*order).limit(limit).withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("position", "trader", "strength", "activity")
