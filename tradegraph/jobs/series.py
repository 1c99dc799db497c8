"""Daily series and ranking jobs over the ``trades`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradegraph.jobs.sqlparts import half_up_decimal
from tradegraph.operators import market, ranking, series
from tradegraph.session import read_table

UTC_DATE = "CAST(timezone('UTC', ts) AS DATE)"
SIX = "('Art', 'Collectible', 'Games', 'Metaverse', 'Other', 'Utility')"
DAILY_CTE = f"d AS (SELECT {UTC_DATE} AS date, category, sum(round(price_usd, 2)) AS v, count(*) AS n FROM trades GROUP BY ALL)"
SIX_GRID_CTE = (
    f"{DAILY_CTE}, dates AS (SELECT DISTINCT date FROM d WHERE category IN {SIX}), "
    "cats AS (SELECT unnest(['Art', 'Collectible', 'Games', 'Metaverse', 'Other', 'Utility']) AS category), "
    "g AS (SELECT dates.date, cats.category, coalesce(d.v, 0) AS v, coalesce(d.n, 0) AS n FROM dates, cats "
    "LEFT JOIN d ON d.date = dates.date AND d.category = cats.category), "
    "gt AS (SELECT *, sum(v) OVER (PARTITION BY date) AS tv, sum(n) OVER (PARTITION BY date) AS tn FROM g), "
    "shares AS (SELECT date, category, CASE WHEN tv > 0 THEN (v * 100)::DOUBLE / (tv * 100)::DOUBLE ELSE 0 END AS sv, "
    "CASE WHEN tn > 0 THEN n::DOUBLE / tn ELSE 0 END AS sn FROM gt)"
)
TRAILING = "OVER (PARTITION BY category ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)"


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades")


VOLUME_PIVOT_SQL = f"""
WITH {DAILY_CTE}, p AS (
  SELECT date,
    coalesce(sum(v) FILTER (WHERE category = 'Art'), 0)::DECIMAL(38,2) AS art,
    coalesce(sum(v) FILTER (WHERE category = 'Collectible'), 0)::DECIMAL(38,2) AS collectible,
    coalesce(sum(v) FILTER (WHERE category = 'Games'), 0)::DECIMAL(38,2) AS games,
    coalesce(sum(v) FILTER (WHERE category = 'Metaverse'), 0)::DECIMAL(38,2) AS metaverse,
    coalesce(sum(v) FILTER (WHERE category = 'Other'), 0)::DECIMAL(38,2) AS other,
    coalesce(sum(v) FILTER (WHERE category = 'Utility'), 0)::DECIMAL(38,2) AS utility
  FROM d WHERE category IN {SIX} GROUP BY date)
SELECT *, (art + collectible + games + metaverse + other + utility)::DECIMAL(38,2) AS total FROM p
"""


def volume_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Date by category matrix of USD volume with a daily total."""
    return series.volume_pivot(_trades(spark, root))


TOTAL_DAILY_VOLUME_SQL = f"""
WITH {DAILY_CTE}
SELECT date, coalesce(sum(v), 0)::DECIMAL(38,2) AS total_volume, count(*)::BIGINT AS categories FROM d GROUP BY date
"""


def total_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total USD volume per day across categories."""
    return series.total_daily_volume(market.daily_volume(_trades(spark, root)))


ALIGNED_SHARES_SQL = f"WITH {SIX_GRID_CTE} SELECT date, category, sv AS share_of_volume, sn AS share_of_transactions FROM shares"


def aligned_shares(spark: SparkSession, root: str) -> DataFrame:
    """Daily shares of volume and of sales on one zero-filled date-by-category grid."""
    return series.aligned_shares(_trades(spark, root))


ROLLING_CATEGORY_VOLUME_SQL = f"""
WITH {DAILY_CTE}
SELECT date, category, sum(v) {TRAILING}::DOUBLE / count(v) {TRAILING} AS rolling_volume FROM d
"""


def rolling_category_volume(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Trailing 30-day mean volume per category over its trading days."""
    return series.rolling_category_volume(market.daily_volume(_trades(spark, root)), days)


ROLLING_TOTAL_VOLUME_SQL = f"""
WITH {DAILY_CTE}, r AS (SELECT date, sum(v) {TRAILING}::DOUBLE / count(v) {TRAILING} AS m FROM d)
SELECT date, coalesce(sum(m), 0)::DOUBLE AS rolling_total FROM r GROUP BY date
"""


def rolling_total_volume(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per day, the sum of the categories' trailing mean volumes."""
    return series.rolling_total_volume(market.daily_volume(_trades(spark, root)), days)


ROLLING_SHARE_OF_VOLUME_SQL = f"WITH {SIX_GRID_CTE} SELECT date, category, avg(sv) {TRAILING} AS rolling_share FROM shares"


def rolling_share_of_volume(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Trailing mean of each category's zero-filled daily volume share."""
    return series.rolling_share(series.aligned_shares(_trades(spark, root)), "share_of_volume", days)


ROLLING_SHARE_OF_TRANSACTIONS_SQL = f"WITH {SIX_GRID_CTE} SELECT date, category, avg(sn) {TRAILING} AS rolling_share FROM shares"


def rolling_share_of_transactions(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Trailing mean of each category's zero-filled daily share of sales."""
    return series.rolling_share(series.aligned_shares(_trades(spark, root)), "share_of_transactions", days)


ROLLING_TRANSACTIONS_SQL = f"""
WITH c AS (SELECT {UTC_DATE} AS date, count(*)::BIGINT AS transactions FROM trades GROUP BY ALL)
SELECT date, transactions,
  sum(transactions) OVER (ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)::DOUBLE /
  count(*) OVER (ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS rolling_transactions
FROM c
"""


def rolling_transactions(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Trailing 30-day mean of daily sales over days with sales."""
    return series.rolling_transactions(market.transactions_per_day(_trades(spark, root)), days)


SLIDING_AVERAGE_VOLUME_SQL = f"""
WITH {DAILY_CTE}, s AS (SELECT unnest(generate_series(date - 29, date, INTERVAL 1 DAY))::DATE AS window_start, v FROM d),
a AS (SELECT window_start, count(*) AS row_count, sum(v) AS sv, count(v) AS nv FROM s GROUP BY window_start)
SELECT window_start, (window_start + 30)::DATE AS window_end, row_count::BIGINT AS row_count,
  {half_up_decimal('sv * 100', 'nv * 100', 6)} AS average_volume FROM a
"""


def sliding_average_volume(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Mean daily category volume in 30-day windows sliding by a day."""
    return series.sliding_average_volume(market.daily_volume(_trades(spark, root)), days)


CATEGORY_DOMINANCE_DAYS_SQL = f"""
WITH {DAILY_CTE}, w AS (SELECT date,
  coalesce(sum(v) FILTER (WHERE category = 'Games'), 0)::DECIMAL(38,2) AS leader_volume,
  greatest(coalesce(sum(v) FILTER (WHERE category = 'Art'), 0), coalesce(sum(v) FILTER (WHERE category = 'Collectible'), 0))::DECIMAL(38,2) AS top_rival_volume
  FROM d GROUP BY date)
SELECT * FROM w WHERE leader_volume >= top_rival_volume
"""


def category_dominance_days(spark: SparkSession, root: str, leader: str = "Games", rivals=("Art", "Collectible")) -> DataFrame:
    """Days on which the leader category's volume is at least each rival's."""
    return series.category_dominance_days(_trades(spark, root), leader, list(rivals))


DAILY_VOLUME_BAND_SQL = f"""
SELECT * FROM (SELECT {UTC_DATE} AS date, category, sum(round(price_usd, 2))::DECIMAL(38,2) AS daily_volume FROM trades GROUP BY ALL) d
WHERE d.category = 'Art' AND d.date BETWEEN DATE '2021-01-01' AND DATE '2021-04-30' AND d.daily_volume IS NOT NULL AND d.daily_volume >= 0
"""


def daily_volume_band(spark: SparkSession, root: str, start="2021-01-01", end="2021-04-30", category="Art", low=0, high=None) -> DataFrame:
    """Daily category volumes inside a date range and a value band."""
    trades = series.within_dates(_trades(spark, root), start, end)
    return series.slice_series(market.daily_volume(trades), start, end, category, low, high)


PERIOD_SUMMARY_SQL = f"""
WITH c AS (SELECT {UTC_DATE} AS date, count(*) AS sales, coalesce(sum(round(price_usd, 2)), 0) AS volume FROM trades GROUP BY ALL)
SELECT p.period_id, p.period_name, count(c.date)::BIGINT AS active_days, sum(c.sales)::BIGINT AS sales_sum,
  sum(c.sales)::DOUBLE / count(c.sales) AS sales_mean, max(c.sales)::BIGINT AS sales_max,
  sum(c.volume)::DECIMAL(38,2) AS volume_sum, sum(c.volume)::DOUBLE / count(c.volume) AS volume_mean,
  max(c.volume)::DECIMAL(38,2) AS volume_max
FROM market_periods p LEFT JOIN c ON c.date BETWEEN p.start_date AND p.end_date GROUP BY ALL
"""


def period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales and volume summarised within named date ranges."""
    return series.period_summary(_trades(spark, root), read_table(spark, root, "market_periods"))


TOP_COLLECTIONS_SQL = """
WITH c AS (SELECT category, collection, count(DISTINCT asset)::BIGINT AS distinct_assets FROM trades GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY distinct_assets DESC, collection ASC NULLS LAST) AS rank,
             max(distinct_assets) OVER (PARTITION BY category) AS largest FROM c)
SELECT category, rank::INTEGER AS rank, collection, distinct_assets, distinct_assets::DOUBLE / largest AS scaled FROM r WHERE rank <= 5
"""


def top_collections(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The largest collections per category by distinct assets."""
    return ranking.top_collections(_trades(spark, root), k)


TOP_COLLECTION_SHARES_SQL = """
WITH c AS (SELECT category, collection, count(DISTINCT asset)::BIGINT AS distinct_assets FROM trades GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY distinct_assets DESC, collection ASC NULLS LAST) AS rank FROM c),
k AS (SELECT *, sum(distinct_assets) OVER (PARTITION BY category) AS kept FROM r WHERE rank <= 5)
SELECT category, rank::INTEGER AS rank, collection, distinct_assets, distinct_assets::DOUBLE / kept AS share FROM k
"""


def top_collection_shares(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each top collection's share of its category's top-five total."""
    return ranking.top_collection_shares(_trades(spark, root), k)


TOP_CURRENCIES_WITH_OTHER_SQL = """
WITH per AS (SELECT currency, count(*) AS sales, count(DISTINCT asset) AS assets FROM trades GROUP BY currency),
m AS (SELECT 'sales' AS measure, currency, sales AS v FROM per UNION ALL SELECT 'assets', currency, assets FROM per),
r AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY v DESC, currency) AS rn FROM m)
SELECT measure, CASE WHEN rn <= 3 THEN currency ELSE 'Other' END AS label, sum(v)::BIGINT AS value, count(*)::BIGINT AS currencies
FROM r GROUP BY ALL
"""


def top_currencies_with_other(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three leading currencies by sales and by assets, the rest as 'Other'."""
    return ranking.top_currencies_with_other(_trades(spark, root), k)


PEAK_VOLUME_DAYS_SQL = f"""
WITH c AS (SELECT {UTC_DATE} AS date, coalesce(sum(round(price_usd, 2)), 0)::DECIMAL(38,2) AS total_volume, count(*)::BIGINT AS transactions
           FROM trades GROUP BY ALL),
r AS (SELECT row_number() OVER (ORDER BY total_volume DESC, date) AS rank, * FROM c)
SELECT rank::INTEGER AS rank, date, total_volume, transactions FROM r WHERE rank <= 10
"""


def peak_volume_days(spark: SparkSession, root: str, k: int = 10, start=None, end=None) -> DataFrame:
    """The days with the highest total USD volume in a date range."""
    totals = series.daily_totals(series.within_dates(_trades(spark, root), start, end))
    return ranking.peak_days(totals, "total_volume", k, start, end).select("rank", "date", "total_volume", "transactions")


FIRST_THRESHOLD_DAYS_SQL = f"""
WITH c AS (SELECT {UTC_DATE} AS date, count(*)::BIGINT AS transactions FROM trades GROUP BY ALL),
r AS (SELECT row_number() OVER (ORDER BY date) AS rank, * FROM c WHERE transactions > 100)
SELECT rank::INTEGER AS rank, date, transactions FROM r WHERE rank <= 5
"""


def first_threshold_days(spark: SparkSession, root: str, threshold: int = 100, k: int = 5) -> DataFrame:
    """The earliest days whose sale count exceeds a threshold."""
    return ranking.first_threshold_days(market.transactions_per_day(_trades(spark, root)), threshold, k)
