"""Trade-network jobs: graph tables, holdings and per-view trader metrics.

Point views default to the instant 2021-05-01 00:00 UTC, after all sales.  Range views
default to daily views from 2019-11-19 to 2019-12-20 with a two-day window, the shape of
the network runs these metrics were designed for.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tradegraph.jobs.sqlparts import (
    VIEW_DEGREE,
    VIEW_EDGE_WEIGHTS,
    VIEW_HOLDINGS,
    VIEW_LATEST,
    VIEW_ROLES,
    VIEW_SALES,
    VIEW_STRENGTH,
    VIEW_TRADERS,
    point_cte,
    views_cte,
    with_clause,
)
from tradegraph.operators import graph, metrics
from tradegraph.plans.views import VIEW_KEY, VIEWS_COL, Views, assign_views, explode_views, with_view_set
from tradegraph.session import read_table

DAY = timedelta(days=1)
POINT_AT = "2021-05-01 00:00:00"
AS_OF_AT = "2020-01-01 00:00:00"
RANGE_START = "2019-11-19 00:00:00"
RANGE_END = "2019-12-20 00:00:00"
TWO_DAYS = (timedelta(days=2),)
MONTH_WINDOWS = (timedelta(days=1), timedelta(days=7), timedelta(days=30))


def point_views(at=POINT_AT) -> Views:
    return Views.point(at)


def range_views(windows=TWO_DAYS, start=RANGE_START, end=RANGE_END, step=DAY) -> Views:
    return Views.range(start, end, step, windows)


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades")


# ---------------------------------------------------------------- graph tables

ASSET_VERTICES_SQL = """
SELECT asset, f.collection, f.category, f.ts AS first_ts, sales FROM (
  SELECT asset, first({'collection': collection, 'category': category, 'ts': ts}
                       ORDER BY ts, seq, collection NULLS FIRST, category NULLS FIRST) AS f,
         count(*)::BIGINT AS sales
  FROM trades GROUP BY asset)
"""


def asset_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One row per asset with its first collection, category and sale time, and its sales."""
    return graph.asset_vertices(_trades(spark, root))


TRADER_VERTICES_SQL = """
WITH a AS (SELECT seller AS trader, seller_username AS username, ts, seq, 0 AS role FROM trades
           UNION ALL SELECT buyer, buyer_username, ts, seq, 1 FROM trades),
r AS (SELECT *, row_number() OVER (PARTITION BY trader ORDER BY ts, seq, role, username NULLS FIRST) AS rn FROM a)
SELECT trader, username, ts AS first_ts FROM r WHERE rn = 1
"""


def trader_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One row per address with its first recorded username and first trade time."""
    return graph.trader_vertices(_trades(spark, root))


TRADE_EDGES_SQL = with_clause(point_cte(POINT_AT), VIEW_SALES) + """
SELECT buyer, seller, count(*)::BIGINT AS trades, min(ts) AS first_ts, max(ts) AS last_ts
FROM view_sales GROUP BY ALL
"""


def trade_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyer-to-seller edges of the whole-history view with counts and times."""
    return graph.trade_edges(_trades(spark, root), point_views()).drop(*VIEW_KEY)


OWNERSHIP_EVENTS_SQL = """
SELECT seq, ts, asset, buyer AS trader, 0 AS step, true AS held FROM trades
UNION ALL SELECT seq, ts, asset, seller, 1, false FROM trades
"""


def ownership_events(spark: SparkSession, root: str) -> DataFrame:
    """Acquire and release events, two per sale."""
    return graph.ownership_events(_trades(spark, root))


OWNERSHIP_INTERVALS_SQL = """
WITH e AS (SELECT seq, ts, asset, buyer AS trader, 0 AS step FROM trades
           UNION ALL SELECT seq, ts, asset, seller, 1 FROM trades),
n AS (SELECT *, lead(ts) OVER (PARTITION BY trader, asset ORDER BY ts, seq, step) AS valid_to FROM e)
SELECT trader, asset, seq, ts AS valid_from, valid_to FROM n WHERE step = 0
"""


def ownership_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Holding intervals: each acquire until the trader's next event on the asset."""
    return graph.ownership_intervals(_trades(spark, root)).drop("run_start")


ASSET_HISTORY_SQL = """
WITH r AS (SELECT asset, row_number() OVER w AS position, seq, ts, seller, buyer, price_usd,
                  lag(buyer) OVER w AS previous_buyer
           FROM trades WINDOW w AS (PARTITION BY asset ORDER BY ts, seq))
SELECT asset, position::BIGINT AS position, seq, ts, seller, buyer, price_usd, previous_buyer,
       (previous_buyer IS NOT NULL AND previous_buyer <> seller) AS chain_broken
FROM r
"""


def asset_history(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's sales in order, with the previous buyer and broken ownership chains."""
    return graph.asset_history(_trades(spark, root))


TRADER_HISTORY_SQL = """
WITH e AS (SELECT seq, ts, asset, price_usd, buyer AS trader, 0 AS step, 'bought' AS role FROM trades
           UNION ALL SELECT seq, ts, asset, price_usd, seller, 1, 'sold' FROM trades)
SELECT trader, row_number() OVER (PARTITION BY trader ORDER BY ts, seq, step)::BIGINT AS position, seq, ts, asset, role, price_usd
FROM e
"""


def trader_history(spark: SparkSession, root: str) -> DataFrame:
    """Each trader's purchases and sales in order."""
    return graph.trader_history(_trades(spark, root))


LEDGER_AS_OF_SQL = with_clause(point_cte(AS_OF_AT)) + """
SELECT v.view_ts, v.window_ms, t.* FROM views v JOIN trades t ON t.ts <= v.view_ts
"""


def ledger_as_of(spark: SparkSession, root: str, at=AS_OF_AT) -> DataFrame:
    """Every sale up to and including an instant, tagged with the point view."""
    trades = _trades(spark, root)
    return assign_views(trades, point_views(at))


RANGE_VIEW_ASSIGNMENT_SQL = with_clause(views_cte(RANGE_START, RANGE_END, DAY, MONTH_WINDOWS), VIEW_SALES) + """
SELECT view_ts, window_ms, seq, ts FROM view_sales
"""


def range_view_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each sale once per trailing-window view that holds it."""
    trades = _trades(spark, root).select("seq", "ts")
    return assign_views(trades, range_views(MONTH_WINDOWS)).select(*VIEW_KEY, "seq", "ts")


# ---------------------------------------------------------------- holdings

HOLDINGS_SQL = with_clause(point_cte(POINT_AT), VIEW_HOLDINGS) + """,
rel AS (SELECT view_ts, window_ms, trader, asset, max((ts, seq)) AS last_rel
        FROM view_events WHERE step = 1 GROUP BY ALL)
SELECT h.view_ts, h.window_ms, h.trader, h.asset, min(e.ts) AS acquired_ts
FROM view_holdings h JOIN view_events e USING (view_ts, window_ms, trader, asset)
LEFT JOIN rel r USING (view_ts, window_ms, trader, asset)
WHERE e.step = 0 AND (r.last_rel IS NULL OR (e.ts, e.seq) > r.last_rel)
GROUP BY ALL
"""


def holdings(spark: SparkSession, root: str) -> DataFrame:
    """Who holds which asset at the whole-history view, with when the holding began."""
    return graph.holdings(_trades(spark, root), point_views())


HOLDINGS_WINDOWED_SQL = with_clause(views_cte(RANGE_START, RANGE_END, DAY, TWO_DAYS), VIEW_HOLDINGS) + """
SELECT view_ts, window_ms, trader, asset FROM view_holdings
"""


def holdings_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Per trailing-window view, assets bought in the window and still held at its end."""
    return graph.held_pairs(_trades(spark, root), range_views())


# ---------------------------------------------------------------- metrics

ASSET_SNAPSHOT_SQL_BODY = """,
firsts AS (SELECT asset, f.collection, f.category FROM (
             SELECT asset, first({'collection': collection, 'category': category}
                                 ORDER BY ts, seq, collection NULLS FIRST, category NULLS FIRST) AS f
             FROM trades GROUP BY asset))
SELECT l.view_ts, l.window_ms, l.asset, f.collection, f.category,
       coalesce(l.price_usd, 0)::DECIMAL(38,18) AS price_usd
FROM view_latest l JOIN firsts f USING (asset)
"""

ASSET_SNAPSHOT_SQL = with_clause(point_cte(POINT_AT), VIEW_SALES, VIEW_LATEST) + ASSET_SNAPSHOT_SQL_BODY


def asset_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per asset at the whole-history view: first collection and category, latest price."""
    return metrics.asset_snapshot(_trades(spark, root), point_views())


ASSET_SNAPSHOT_WINDOWED_SQL = with_clause(views_cte(RANGE_START, RANGE_END, DAY, TWO_DAYS), VIEW_SALES, VIEW_LATEST) + ASSET_SNAPSHOT_SQL_BODY


def asset_snapshot_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Per trailing-window view: each asset sold in it with its last price there."""
    return metrics.asset_snapshot(_trades(spark, root), range_views())


EDGE_WEIGHT_SQL = with_clause(point_cte(POINT_AT), VIEW_SALES, VIEW_HOLDINGS, VIEW_LATEST, VIEW_EDGE_WEIGHTS) + """
SELECT * FROM view_weights
"""


def edge_weight(spark: SparkSession, root: str) -> DataFrame:
    """Weighted trader network at the whole-history view."""
    return metrics.edge_weight(_trades(spark, root), point_views())


EDGE_WEIGHT_WINDOWED_SQL = with_clause(
    views_cte(RANGE_START, RANGE_END, DAY, MONTH_WINDOWS), VIEW_SALES, VIEW_HOLDINGS, VIEW_LATEST, VIEW_EDGE_WEIGHTS
) + """
SELECT * FROM view_weights
"""


def edge_weight_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Weighted trader network per trailing 1-, 7- and 30-day view."""
    return metrics.edge_weight(_trades(spark, root), range_views(MONTH_WINDOWS))


TRADER_DEGREE_SQL = with_clause(point_cte(POINT_AT), VIEW_SALES, VIEW_DEGREE) + "SELECT * FROM view_degree"


def trader_degree(spark: SparkSession, root: str) -> DataFrame:
    """Trading partners per trader at the whole-history view."""
    return metrics.trader_degree(_trades(spark, root), point_views())


TRADER_DEGREE_WINDOWED_SQL = with_clause(views_cte(RANGE_START, RANGE_END, DAY, (DAY,)), VIEW_SALES, VIEW_DEGREE) + "SELECT * FROM view_degree"


def trader_degree_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Trading partners per trader in each one-day view."""
    return metrics.trader_degree(_trades(spark, root), range_views((DAY,)))


HOLDING_DEGREE_SQL_BODY = """
SELECT t.view_ts, t.window_ms, t.trader, count(h.asset)::BIGINT AS degree
FROM view_traders t LEFT JOIN view_holdings h USING (view_ts, window_ms, trader) GROUP BY ALL
"""

HOLDING_DEGREE_SQL = with_clause(point_cte(POINT_AT), VIEW_SALES, VIEW_TRADERS, VIEW_HOLDINGS) + HOLDING_DEGREE_SQL_BODY


def holding_degree(spark: SparkSession, root: str) -> DataFrame:
    """Number of assets each trader holds at the whole-history view."""
    return metrics.holding_degree(_trades(spark, root), point_views())


HOLDING_DEGREE_WINDOWED_SQL = with_clause(views_cte(RANGE_START, RANGE_END, DAY, TWO_DAYS), VIEW_SALES, VIEW_TRADERS, VIEW_HOLDINGS) + HOLDING_DEGREE_SQL_BODY


def holding_degree_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Assets bought in each trailing window and still held at its end, per trader."""
    return metrics.holding_degree(_trades(spark, root), range_views())


MIXED_DEGREE_SQL = with_clause(point_cte(POINT_AT), VIEW_SALES, VIEW_TRADERS, VIEW_HOLDINGS) + """,
nb AS (SELECT view_ts, window_ms, seller AS trader, 'T' AS kind, buyer AS neighbour, 1 AS is_in, 0 AS is_out FROM view_sales
       UNION ALL SELECT view_ts, window_ms, buyer, 'T', seller, 0, 1 FROM view_sales
       UNION ALL SELECT view_ts, window_ms, trader, 'A', asset, 0, 1 FROM view_holdings),
d AS (SELECT view_ts, window_ms, trader, kind, neighbour, max(is_in) AS is_in, max(is_out) AS is_out FROM nb GROUP BY ALL)
SELECT t.view_ts, t.window_ms, t.trader, coalesce(sum(d.is_in), 0)::BIGINT AS in_degree,
       coalesce(sum(d.is_out), 0)::BIGINT AS out_degree, count(d.neighbour)::BIGINT AS total_degree
FROM view_traders t LEFT JOIN d USING (view_ts, window_ms, trader) GROUP BY ALL
"""


def mixed_degree(spark: SparkSession, root: str) -> DataFrame:
    """Degrees in the network of traders and assets at the whole-history view."""
    return metrics.mixed_degree(_trades(spark, root), point_views())


MIXED_DEGREE_WINDOWED_SQL = MIXED_DEGREE_SQL.replace(point_cte(POINT_AT), views_cte(RANGE_START, RANGE_END, DAY, TWO_DAYS))


def mixed_degree_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Degrees in the network of traders and assets per trailing two-day view."""
    return metrics.mixed_degree(_trades(spark, root), range_views())


TRADER_STRENGTH_SQL = with_clause(point_cte(POINT_AT), VIEW_SALES, VIEW_ROLES, VIEW_STRENGTH) + "SELECT * FROM view_strength"


def trader_strength(spark: SparkSession, root: str) -> DataFrame:
    """USD spent and gained, purchases, sales, strength and active days per trader."""
    return metrics.trader_strength(_trades(spark, root), point_views())


TRADER_STRENGTH_WINDOWED_SQL = with_clause(views_cte(RANGE_START, RANGE_END, DAY, TWO_DAYS), VIEW_SALES, VIEW_ROLES, VIEW_STRENGTH) + "SELECT * FROM view_strength"


def trader_strength_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Trader strength per trailing two-day view, the network run's headline metric."""
    return metrics.trader_strength(_trades(spark, root), range_views())


ACTIVITY_DAYS_SQL = with_clause(point_cte(POINT_AT), VIEW_SALES) + """,
d AS (SELECT view_ts, window_ms, buyer AS trader, CAST(timezone('UTC', ts) AS DATE) AS date FROM view_sales
      UNION ALL SELECT view_ts, window_ms, seller, CAST(timezone('UTC', ts) AS DATE) FROM view_sales)
SELECT view_ts, window_ms, trader, count(DISTINCT date)::BIGINT AS activity, min(date) AS first_date, max(date) AS last_date
FROM d GROUP BY ALL
"""


def activity_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trading days per trader at the whole-history view."""
    return metrics.activity_days(_trades(spark, root), point_views())


PORTFOLIO_CTE = """,
firsts AS (SELECT asset, f.collection, f.category FROM (
             SELECT asset, first({'collection': collection, 'category': category}
                                 ORDER BY ts, seq, collection NULLS FIRST, category NULLS FIRST) AS f
             FROM trades GROUP BY asset)),
portfolio AS (SELECT view_ts, window_ms, trader, role, f.collection, f.category, count(*)::BIGINT AS trades FROM (
    SELECT view_ts, window_ms, asset, buyer AS trader, 'bought' AS role FROM view_sales
    UNION ALL SELECT view_ts, window_ms, asset, seller, 'sold' FROM view_sales) s
  JOIN firsts f USING (asset) GROUP BY ALL)
"""

TRADER_PORTFOLIO_SQL = with_clause(point_cte(POINT_AT), VIEW_SALES) + PORTFOLIO_CTE + "SELECT * FROM portfolio"


def trader_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Trades per trader, role and the asset's first collection and category."""
    return metrics.trader_portfolio(_trades(spark, root), point_views())


TRADER_PORTFOLIO_WINDOWED_SQL = with_clause(views_cte(RANGE_START, RANGE_END, DAY, TWO_DAYS), VIEW_SALES) + PORTFOLIO_CTE + "SELECT * FROM portfolio"


def trader_portfolio_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Trades per trader, role, first collection and category in each trailing two-day view."""
    return metrics.trader_portfolio(_trades(spark, root), range_views())


PORTFOLIO_STRINGS_BODY = """,
entries AS (SELECT view_ts, window_ms, trader, role,
   replace('(' || replace(coalesce(collection, ''), '_', '') || '_' || coalesce(category, '') || '_' || trades::VARCHAR || ')', ',', '_') AS entry
   FROM portfolio)
SELECT view_ts, window_ms, trader,
  coalesce(array_to_string(list_sort(list(entry) FILTER (WHERE role = 'bought')), ';'), '') AS purchased_info,
  coalesce(array_to_string(list_sort(list(entry) FILTER (WHERE role = 'sold')), ';'), '') AS sold_info
FROM entries GROUP BY ALL
"""

PORTFOLIO_STRINGS_SQL = with_clause(point_cte(POINT_AT), VIEW_SALES) + PORTFOLIO_CTE + PORTFOLIO_STRINGS_BODY


def portfolio_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each trader's bought and sold portfolios encoded as sorted strings."""
    return metrics.portfolio_strings(_trades(spark, root), point_views())


WEEKLY_START = "2021-01-01 00:00:00"
WEEKLY_END = "2021-04-30 00:00:00"

WEEKLY_TOP_TRADERS_SQL = with_clause(views_cte(WEEKLY_START, WEEKLY_END, DAY, (timedelta(days=7),)), VIEW_SALES, VIEW_ROLES, VIEW_STRENGTH) + """,
r AS (SELECT view_ts, row_number() OVER (PARTITION BY view_ts ORDER BY strength DESC, trader) AS rank, trader, strength, spent
      FROM view_strength)
SELECT view_ts, rank::INTEGER AS rank, trader, strength, spent FROM r WHERE rank <= 10
"""


def weekly_top_traders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten strongest traders of each trailing week, one view per day of early 2021."""
    views = Views.range(WEEKLY_START, WEEKLY_END, DAY, (timedelta(days=7),))
    strength = metrics.trader_strength(_trades(spark, root), views)
    return top_per_view(strength, k)


def top_per_view(strength: DataFrame, k: int) -> DataFrame:
    """The ``k`` strongest traders per view, ties broken by address."""
    order = Window.partitionBy(*VIEW_KEY).orderBy(F.col("strength").desc(), F.col("trader"))
    return (
        strength.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("view_ts", F.col("rank").cast("int"), "trader", "strength", "spent")
    )


WEEKLY_COLLECTION_LEADERS_SQL = with_clause(views_cte(WEEKLY_START, WEEKLY_END, DAY, (timedelta(days=7),)), VIEW_SALES) + """,
c AS (SELECT view_ts, collection, count(*)::BIGINT AS sales FROM view_sales GROUP BY ALL),
r AS (SELECT view_ts, row_number() OVER (PARTITION BY view_ts ORDER BY sales DESC, collection ASC NULLS LAST) AS rank, collection, sales FROM c)
SELECT view_ts, rank::INTEGER AS rank, collection, sales FROM r WHERE rank <= 5
"""


def weekly_collection_leaders(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The collections with the most sales in each trailing week of early 2021."""
    views = Views.range(WEEKLY_START, WEEKLY_END, DAY, (timedelta(days=7),))
    tagged = with_view_set(_trades(spark, root).select("ts", "collection"), views)
    per_set = tagged.groupBy(VIEWS_COL, "collection").agg(F.count(F.lit(1)).alias("sales"))
    per_view = explode_views(per_set, views).groupBy("view_ts", "collection").agg(F.sum("sales").cast("long").alias("sales"))
    order = Window.partitionBy("view_ts").orderBy(F.col("sales").desc(), F.col("collection").asc_nulls_last())
    return (
        per_view.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("view_ts", "rank", "collection", "sales")
    )
