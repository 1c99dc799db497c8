"""Jobs on what sales are worth and on who keeps trading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradegraph.jobs.sqlparts import UTC_DATE
from tradegraph.operators import cohorts, valuation
from tradegraph.session import read_table

USD_PRICE_BACKFILL_SQL = """
WITH r AS (SELECT *, CASE WHEN price_usd >= 0.01 AND price_crypto > 0 THEN price_usd::DOUBLE / price_crypto::DOUBLE END AS rate FROM trades),
c AS (SELECT *, max({'ts': ts, 'seq': seq, 'rate': rate}) FILTER (WHERE rate IS NOT NULL) OVER (PARTITION BY currency ORDER BY ts, seq) AS latest FROM r)
SELECT seq, ts, asset, currency, price_usd, coalesce(price_usd::DOUBLE, price_crypto::DOUBLE * latest.rate) AS filled_usd,
  CASE WHEN price_usd IS NULL THEN latest.ts END AS rate_ts FROM c
"""


def usd_price_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its USD price, or an estimate from its currency's latest known rate."""
    return valuation.fill_usd_prices(read_table(spark, root, "trades"))


def resale_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index from assets sold more than once, overall and per category."""
    return valuation.resale_price_index(read_table(spark, root, "trades"))


TRADER_RETENTION_SQL = f"""
WITH t AS (SELECT date_trunc('month', {UTC_DATE.format('ts')})::DATE AS month, unnest([buyer, seller]) AS trader FROM trades),
f AS (SELECT DISTINCT trader, month, min(month) OVER (PARTITION BY trader) AS cohort FROM t),
s AS (SELECT cohort, count(DISTINCT trader) AS traders FROM f GROUP BY cohort),
g AS (SELECT cohort, traders, unnest(generate_series(cohort, (SELECT max(month) FROM f), INTERVAL 1 MONTH))::DATE AS month FROM s)
SELECT cohort, month, traders::BIGINT AS traders, count(f.trader)::BIGINT AS active, count(f.trader) / traders AS retention
FROM g LEFT JOIN f USING (cohort, month) GROUP BY cohort, month, traders
"""


def trader_retention(spark: SparkSession, root: str) -> DataFrame:
    """For each month's new traders, the share that trades again in every later month."""
    return cohorts.trader_retention(read_table(spark, root, "trades"))
