"""Jobs on trading behaviour: clean sales, buy-backs, resale profit, influence and network peaks."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tradegraph.functions.numeric import ratio_half_up
from tradegraph.functions.time import utc
from tradegraph.jobs.network import POINT_AT, TWO_DAYS, point_views, range_views
from tradegraph.jobs.sqlparts import (
    IN_VIEW, VIEW_DEGREE, VIEW_EDGE_WEIGHTS, VIEW_HOLDINGS, VIEW_LATEST, VIEW_ROLES, VIEW_SALES, VIEW_STRENGTH,
    half_up_double, point_cte, views_cte, with_clause,
)
from tradegraph.operators import distributions as dist, influence, metrics, rings, trading
from tradegraph.plans.views import VIEW_KEY
from tradegraph.session import read_table, stored

HISTORY_START = "2018-01-01 00:00:00"
WEEK = (timedelta(days=7),)
FORECAST_FROM = "2021-04-01 00:00:00"
TAIL_MARKS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95)


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades")


_KEY = ", ".join(trading.SALE_KEY)
_FIRST = "first({0} ORDER BY ingested_at, {0}) FILTER (WHERE {0} IS NOT NULL) AS {0}"
CONSOLIDATED_LEDGER_SQL = f"""
WITH s AS (SELECT {_KEY}, {', '.join(_FIRST.format(name) for name in trading.FILLED)}, count(*)::BIGINT AS deliveries,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at FROM trades GROUP BY {_KEY})
SELECT seq, ts, asset, seller, seller_username, buyer, buyer_username, price_crypto, currency, price_usd, collection, category, tx_hash,
  deliveries, first_ingested_at, last_ingested_at, count(*) OVER (PARTITION BY seq) > 1 AS seq_conflict FROM s
"""


def consolidated_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every sale once, with gaps filled from its repeated deliveries."""
    return trading.consolidated_ledger(_trades(spark, root))


_SALES = """s AS (SELECT *, row_number() OVER (PARTITION BY asset ORDER BY ts, seq) AS place FROM (
  SELECT asset, ts, seq, min(seller) AS seller, min(buyer) AS buyer, max(price_usd) AS usd FROM trades GROUP BY ALL))"""
ASSET_ROUND_TRIPS_SQL = with_clause(_SALES) + """
SELECT b.asset, b.buyer AS trader, o.seq AS sold_seq, o.ts AS sold_ts, o.usd AS sold_usd, b.seq AS bought_seq, b.ts AS bought_ts,
  b.usd AS bought_usd, (b.place - o.place + 1)::BIGINT AS sales
FROM s b JOIN s o ON o.asset = b.asset AND o.seller = b.buyer AND o.place <= b.place
QUALIFY row_number() OVER (PARTITION BY b.asset, b.place ORDER BY o.place DESC) = 1
"""


def asset_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Assets that come back to a trader who had sold them, the mark of wash trading."""
    return trading.asset_round_trips(_trades(spark, root))


TRADER_RESALE_PROFIT_SQL = with_clause(_SALES) + """, r AS (
  SELECT o.seller AS trader, b.usd AS paid, o.usd AS got, epoch_us(o.ts) - epoch_us(b.ts) AS held
  FROM s o JOIN s b ON o.asset = b.asset AND o.seller = b.buyer AND b.place < o.place
  QUALIFY row_number() OVER (PARTITION BY o.asset, o.place ORDER BY b.place DESC) = 1),
t AS (SELECT trader, count(*)::BIGINT AS resales, count(paid + got)::BIGINT AS priced_resales,
  coalesce(sum(paid) FILTER (WHERE got IS NOT NULL), 0)::DECIMAL(38,18) AS cost,
  coalesce(sum(got) FILTER (WHERE paid IS NOT NULL), 0)::DECIMAL(38,18) AS proceeds,
  median(held) / 86400000000 AS median_days_held FROM r GROUP BY trader)
SELECT trader, resales, priced_resales, cost, proceeds, (proceeds - cost)::DECIMAL(38,18) AS profit, median_days_held FROM t
"""


def trader_resale_profit(spark: SparkSession, root: str) -> DataFrame:
    """What each trader earned by reselling assets, and how long they held them."""
    return trading.trader_resale_profit(_trades(spark, root))


TRADER_COMPONENTS_SQL = "WITH RECURSIVE " + views_cte(HISTORY_START, POINT_AT, windows=TWO_DAYS) + f""", 
e AS (SELECT DISTINCT v.view_ts, v.window_ms, x.buyer, x.seller FROM views v JOIN trades x ON {IN_VIEW}),
l AS (SELECT view_ts, window_ms, buyer AS a, seller AS b FROM e UNION SELECT view_ts, window_ms, seller, buyer FROM e),
reach AS (SELECT view_ts, window_ms, a AS trader, a AS other FROM l
  UNION SELECT r.view_ts, r.window_ms, r.trader, l.b FROM reach r JOIN l ON l.view_ts = r.view_ts AND l.window_ms = r.window_ms AND l.a = r.other)
SELECT view_ts, window_ms, trader, min(other) AS component, count(*)::BIGINT AS traders FROM reach GROUP BY ALL
"""


def trader_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of traders in every trailing two-day view."""
    return influence.trader_components(_trades(spark, root), range_views(TWO_DAYS, HISTORY_START, POINT_AT))


def trader_influence(spark: SparkSession, root: str) -> DataFrame:
    """Traders by influence: a trader matters when buyers who matter buy from them."""
    return influence.trader_influence(_trades(spark, root))


def trader_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of traders who deal mostly with each other."""
    return influence.trader_communities(_trades(spark, root))


def sale_price_forecast(spark: SparkSession, root: str, cutoff: str = FORECAST_FROM) -> DataFrame:
    """Predicted prices of the last month's sales; the error is logged beside the category mean's."""
    forecast = stored(trading.forecast_prices(_trades(spark, root), utc(cutoff)), "forecast")
    logging.getLogger(__name__).info("price forecast: %s", trading.forecast_errors(forecast).first().asDict())
    return forecast.select("seq", "ts", "price_usd", "predicted_usd")


def price_forecast_errors(spark: SparkSession, root: str, cutoff: str = FORECAST_FROM) -> DataFrame:
    """Mean squared log error of the price forecast and of plain category means."""
    return trading.forecast_errors(trading.forecast_prices(_trades(spark, root), utc(cutoff)))


def whole_history_metrics(trades: DataFrame) -> DataFrame:
    """``metric`` and ``value`` of every edge and trader over the whole history."""
    views = point_views()
    named = lambda df, name, column: df.select(F.lit(name).alias("metric"), F.col(column).cast("long").alias("value"))
    counts = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in ("strength", "activity")])
    return (
        named(metrics.edge_weight(trades, views), "edge_weight", "weight")
        .union(metrics.trader_strength(trades, views).select(F.inline(counts)))
        .union(named(metrics.trader_degree(trades, views), "total_degree", "total_degree"))
    )


_METRICS = with_clause(point_cte(POINT_AT), VIEW_SALES, VIEW_HOLDINGS, VIEW_LATEST, VIEW_EDGE_WEIGHTS, VIEW_ROLES, VIEW_STRENGTH, VIEW_DEGREE) + """,
m AS (SELECT 'edge_weight' AS metric, weight AS value FROM view_weights UNION ALL SELECT 'strength', strength FROM view_strength
  UNION ALL SELECT 'activity', activity FROM view_strength UNION ALL SELECT 'total_degree', total_degree FROM view_degree),
t AS (SELECT metric, value, count(*) OVER (PARTITION BY metric ORDER BY value DESC) AS tail, count(*) OVER (PARTITION BY metric) AS n FROM m)
"""
METRIC_TAIL_THRESHOLDS_SQL = _METRICS + f"""
SELECT metric, p, max(value)::BIGINT AS threshold FROM t JOIN (SELECT unnest({list(TAIL_MARKS)}::DOUBLE[]) AS p) ON tail::DOUBLE / n >= p GROUP BY ALL
"""


def metric_tail_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Levels of each network metric that mark the top 1 to 95 percent of edges or traders."""
    tails = stored(dist.tail_counts(whole_history_metrics(_trades(spark, root)), "value", ["metric"]), "tails")
    return dist.tail_thresholds(tails, "value", ["metric"], TAIL_MARKS)


METRIC_TAIL_CURVES_SQL = _METRICS + f"""
SELECT metric, CASE WHEN metric = 'edge_weight' THEN {half_up_double('tail', 'n', 5)} ELSE {half_up_double('tail', 'n', 11)} END AS probability,
  avg(value)::DOUBLE AS mean_value, count(*)::BIGINT AS row_count FROM t GROUP BY ALL
"""


def metric_tail_curves(spark: SparkSession, root: str) -> DataFrame:
    """Tail curves of each network metric: one point per rounded tail probability."""
    tails = dist.tail_counts(whole_history_metrics(_trades(spark, root)), "value", ["metric"])
    rounded = {digits: ratio_half_up(F.col(dist.TAIL), F.col(dist.GROUP_ROWS), digits) for digits in (5, 11)}
    probability = F.when(F.col("metric") == "edge_weight", rounded[5]).otherwise(rounded[11])
    points = tails.groupBy("metric", probability.alias("probability"))
    return points.agg((F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("mean_value"), F.sum("rows").alias("row_count"))


PEAK_METRIC_VIEWS_SQL = with_clause(
    views_cte(HISTORY_START, POINT_AT, windows=WEEK), VIEW_SALES, VIEW_HOLDINGS, VIEW_LATEST, VIEW_EDGE_WEIGHTS, VIEW_ROLES, VIEW_STRENGTH
) + """, m AS (SELECT 'mean_weight' AS metric, view_ts, window_ms, avg(weight)::DOUBLE AS value FROM view_weights GROUP BY ALL
  UNION ALL SELECT 'max_strength', view_ts, window_ms, max(strength)::DOUBLE FROM view_strength GROUP BY ALL)
SELECT metric, (row_number() OVER (PARTITION BY metric ORDER BY value DESC, view_ts))::INTEGER AS rank, view_ts, window_ms, value FROM m QUALIFY rank <= 10
"""


def peak_metric_views(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The weeks with the highest mean edge weight and the highest trader strength."""
    trades, views = _trades(spark, root), range_views(WEEK, HISTORY_START, POINT_AT)
    peak = lambda df, name, value: df.groupBy(*VIEW_KEY).agg(value.cast("double").alias("value")).select(F.lit(name).alias("metric"), *VIEW_KEY, "value")
    values = peak(metrics.edge_weight(trades, views), "mean_weight", F.avg("weight")).union(
        peak(metrics.trader_strength(trades, views), "max_strength", F.max("strength"))
    )
    rank = F.row_number().over(Window.partitionBy("metric").orderBy(F.col("value").desc(), "view_ts"))
    return values.withColumn("rank", rank).where(F.col("rank") <= k).select("metric", "rank", *VIEW_KEY, "value")


WASH_TRADING_RINGS_SQL = """
WITH RECURSIVE s AS (SELECT asset, ts, seq, seller, buyer, coalesce(max(price_usd), 0) AS usd FROM trades GROUP BY ALL),
e AS (SELECT DISTINCT asset, seller AS a, buyer AS b FROM s WHERE seller <> buyer),
r AS (SELECT asset, a, b FROM e UNION SELECT r.asset, r.a, e.b FROM r JOIN e ON r.asset = e.asset AND r.b = e.a),
m AS (SELECT x.asset, x.a AS trader, string_agg(x.b, ';' ORDER BY x.b) AS ring, count(*) AS traders
  FROM r x JOIN r y ON x.asset = y.asset AND x.a = y.b AND x.b = y.a GROUP BY ALL)
SELECT p.ring, p.traders::BIGINT AS traders, count(DISTINCT s.asset)::BIGINT AS assets, count(*)::BIGINT AS sales,
  sum(usd)::DECIMAL(38,18) AS volume, min(ts) AS first_ts, max(ts) AS last_ts
FROM s JOIN m p ON p.asset = s.asset AND p.trader = s.seller JOIN m q ON q.asset = s.asset AND q.trader = s.buyer AND q.ring = p.ring GROUP BY p.ring, p.traders
"""


def wash_trading_rings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of traders who pass assets round among themselves, with the sales made that way."""
    return rings.wash_trading_rings(_trades(spark, root))
