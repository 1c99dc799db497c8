"""Jobs that store a summary of the ledger once and answer many questions from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradegraph.jobs.sqlparts import UTC_DATE
from tradegraph.operators import activity, history, prices
from tradegraph.session import read_table, scratch_folder, stored
from tradegraph.streaming.report import DailyReport

GROWTH_WINDOWS = (1, 7, 30, 0)
PRICE_DAYS = 30
SALE_DATE = UTC_DATE.format("ts")
FIRST_SITTING = date(2020, 12, 31)

PERIOD_HOLDINGS_CHANGE_SQL = """
WITH i AS (SELECT period_id, start_date::TIMESTAMP AS at, 1 AS opens, 0 AS closes FROM market_periods
           UNION ALL SELECT period_id, end_date::TIMESTAMP + INTERVAL 1 DAY, 0, 1 FROM market_periods),
e AS (SELECT buyer AS trader, asset, timezone('UTC', ts) AS ts, seq, 0 AS step FROM trades
      UNION ALL SELECT seller, asset, timezone('UTC', ts), seq, 1 FROM trades),
h AS (SELECT period_id, opens, closes, trader, asset, max({'ts': ts, 'seq': seq, 'step': step}) AS last FROM i JOIN e ON e.ts <= i.at GROUP BY ALL),
a AS (SELECT period_id, trader, asset, max(opens) AS opens, max(closes) AS closes FROM h WHERE last.step = 0 GROUP BY ALL)
SELECT period_id, trader, sum(opens)::BIGINT AS opening, sum(closes)::BIGINT AS closing,
  count(*) FILTER (closes > opens)::BIGINT AS gained, count(*) FILTER (opens > closes)::BIGINT AS lost FROM a GROUP BY ALL
"""


def period_holdings_change(spark: SparkSession, root: str) -> DataFrame:
    """How each trader's holdings changed over the named periods, from a stored ownership history."""
    past = history.write_ownership_history(read_table(spark, root, "trades"), scratch_folder(spark, "ownership-history"))
    return history.holdings_changes(past, read_table(spark, root, "market_periods"))


MARKET_GROWTH_SQL = f"""
WITH t AS (SELECT {SALE_DATE} AS d, asset, collection, buyer, seller FROM trades),
g AS (SELECT date::DATE AS date, window_days FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS date FROM t), (VALUES (1), (7), (30), (0)) w(window_days)),
s AS (SELECT date, window_days, count(t.d) AS transactions, count(DISTINCT asset) AS assets, count(DISTINCT collection) + count(DISTINCT CASE WHEN t.d IS NOT NULL AND collection IS NULL THEN 1 END) AS collections
      FROM g LEFT JOIN t ON t.d <= date AND (window_days = 0 OR t.d > date - window_days) GROUP BY ALL),
r AS (SELECT d, trader, min(d) OVER (PARTITION BY trader) AS first FROM (SELECT d, buyer AS trader FROM t UNION SELECT d, seller FROM t)),
p AS (SELECT date, window_days, count(DISTINCT trader) AS traders, count(DISTINCT CASE WHEN window_days = 0 OR first > date - window_days THEN trader END) AS new_traders
      FROM g LEFT JOIN r ON r.d <= date AND (window_days = 0 OR r.d > date - window_days) GROUP BY ALL)
SELECT date, window_days::INTEGER AS window_days, transactions::BIGINT AS transactions, assets::BIGINT AS assets, traders::BIGINT AS traders, collections::BIGINT AS collections, new_traders::BIGINT AS new_traders
FROM s JOIN p USING (date, window_days)
"""


def market_growth(spark: SparkSession, root: str) -> DataFrame:
    """Sales, assets, traders, collections and new traders per day, week, month and to date."""
    return activity.rolling_counts(stored(activity.daily_returns(read_table(spark, root, "trades")), "daily-returns"), GROWTH_WINDOWS)


COLLECTION_PRICE_LEVELS_SQL = f"""
WITH t AS (SELECT {SALE_DATE} AS date, category, collection, round(price_usd, 2)::DECIMAL(38,2) AS price FROM trades WHERE round(price_usd, 2) >= 0.01),
g AS (SELECT DISTINCT date, category, collection FROM t),
r AS (SELECT g.*, price, row_number() OVER w AS place, count(*) OVER (PARTITION BY g.date, g.category, g.collection) AS sales
      FROM g JOIN t ON t.category = g.category AND t.collection IS NOT DISTINCT FROM g.collection AND t.date BETWEEN g.date - {PRICE_DAYS - 1} AND g.date
      WINDOW w AS (PARTITION BY g.date, g.category, g.collection ORDER BY price DESC))
SELECT date, category, collection, any_value(sales)::BIGINT AS sales, min(price) AS floor,
  avg(price::DOUBLE) FILTER (place IN ((sales + 1) // 2, sales // 2 + 1)) AS median, min(price) FILTER (place = (sales + 9) // 10) AS top_tenth
FROM r GROUP BY date, category, collection
"""


def collection_price_levels(spark: SparkSession, root: str) -> DataFrame:
    """What an asset of each collection costs: floor, median and top price over the trailing 30 days."""
    return prices.price_levels(stored(prices.daily_price_counts(read_table(spark, root, "trades")), "price-counts"), PRICE_DAYS)


DAILY_REPORT_REFRESH_SQL = f"""
WITH i AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date, {SALE_DATE} AS date, category, count(*) AS sales, sum(round(price_usd, 2)) AS volume FROM trades GROUP BY ALL)
SELECT arrival_date, date, category, coalesce(sum(sales) OVER earlier, 0)::BIGINT AS sales_before, (sum(sales) OVER so_far)::BIGINT AS sales_after,
  (sum(volume) OVER earlier)::DECIMAL(38,2) AS volume_before, (sum(volume) OVER so_far)::DECIMAL(38,2) AS volume_after
FROM i WINDOW earlier AS (PARTITION BY date, category ORDER BY arrival_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  so_far AS (PARTITION BY date, category ORDER BY arrival_date)
"""


def daily_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the daily report in two runs, as sales arrived, and list every figure that changed."""
    trades, report = read_table(spark, root, "trades"), DailyReport(spark, scratch_folder(spark, "daily-report"))
    report.refresh(trades, FIRST_SITTING)
    report.refresh(trades)
    return report.log()
