"""Market report jobs over the ``trades`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradegraph.jobs.sqlparts import half_up_decimal
from tradegraph.operators import market
from tradegraph.session import read_table, scratch_folder
from tradegraph.sources.reports import read_report_csv, write_report_csv, write_sorted

HIGH_VALUE_FLOOR = 100000
UTC_DATE = "CAST(timezone('UTC', ts) AS DATE)"


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades")


MARKET_TOTALS_SQL = """
SELECT count(*)::BIGINT AS transactions, count(DISTINCT asset)::BIGINT AS assets,
  (SELECT count(*) FROM (SELECT buyer FROM trades UNION SELECT seller FROM trades))::BIGINT AS traders,
  (count(DISTINCT collection) + max(CASE WHEN collection IS NULL THEN 1 ELSE 0 END))::BIGINT AS collections
FROM trades
"""


def market_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline market size: sales, assets, traders and collections."""
    return market.market_totals(_trades(spark, root))


ASSETS_PER_CURRENCY_SQL = "SELECT currency, count(DISTINCT asset)::BIGINT AS assets FROM trades GROUP BY currency"


def assets_per_currency(spark: SparkSession, root: str) -> DataFrame:
    """Distinct assets traded in each currency."""
    return market.distinct_assets_by(_trades(spark, root), "currency")


TRANSACTIONS_PER_CURRENCY_SQL = "SELECT currency, count(*)::BIGINT AS transactions FROM trades GROUP BY currency"


def transactions_per_currency(spark: SparkSession, root: str) -> DataFrame:
    """Sales per currency."""
    return market.sales_by(_trades(spark, root), "currency")


ASSETS_PER_CATEGORY_SQL = "SELECT category, count(DISTINCT asset)::BIGINT AS assets FROM trades GROUP BY category"


def assets_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct assets per category as recorded on each sale."""
    return market.distinct_assets_by(_trades(spark, root), "category")


ASSETS_PER_COLLECTION_SQL = (
    "SELECT category, collection, count(DISTINCT asset)::BIGINT AS distinct_assets FROM trades GROUP BY category, collection"
)


def assets_per_collection(spark: SparkSession, root: str) -> DataFrame:
    """Distinct assets per (category, collection)."""
    return market.distinct_assets_by(_trades(spark, root), "category", "collection", name="distinct_assets")


TRANSACTIONS_PER_CATEGORY_SQL = "SELECT category, count(*)::BIGINT AS transactions FROM trades GROUP BY category"


def transactions_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category."""
    return market.sales_by(_trades(spark, root), "category")


DAILY_VOLUME_SQL = f"""
SELECT {UTC_DATE} AS date, category, sum(round(price_usd, 2))::DECIMAL(38,2) AS daily_volume
FROM trades GROUP BY ALL
"""


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """USD volume per day and category, prices rounded to cents before summing."""
    return market.daily_volume(_trades(spark, root))


COLLECTION_DAILY_VOLUME_SQL = f"""
SELECT {UTC_DATE} AS date, category, collection, count(*)::BIGINT AS sales,
  sum(round(price_usd, 2))::DECIMAL(38,2) AS volume, count(DISTINCT buyer)::BIGINT AS buyers
FROM trades GROUP BY ALL
"""


def collection_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Sales, USD volume and distinct buyers per day and collection."""
    return market.collection_daily_volume(_trades(spark, root))


TOP_BUYER_DAILY_SHARE_SQL = f"""
WITH top AS (SELECT buyer FROM trades GROUP BY buyer ORDER BY count(*) DESC, buyer LIMIT 1)
SELECT {UTC_DATE} AS date, (SELECT buyer FROM top) AS top_buyer, count(*)::BIGINT AS sales,
  count(*) FILTER (WHERE buyer = (SELECT buyer FROM top))::BIGINT AS top_buyer_sales,
  (count(*) FILTER (WHERE buyer = (SELECT buyer FROM top)))::DOUBLE / count(*) AS share
FROM trades GROUP BY ALL
"""


def top_buyer_daily_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of sales bought by the most frequent buyer."""
    return market.top_buyer_daily_share(_trades(spark, root))


TRANSACTIONS_PER_DAY_SQL = f"SELECT {UTC_DATE} AS date, count(*)::BIGINT AS transactions FROM trades GROUP BY ALL"


def transactions_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Sales per day."""
    return market.transactions_per_day(_trades(spark, root))


TRANSACTIONS_PER_DAY_CATEGORY_SQL = (
    f"SELECT {UTC_DATE} AS date, category, count(*)::BIGINT AS transactions FROM trades GROUP BY ALL"
)


def transactions_per_day_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales per day and category."""
    return market.transactions_per_day_category(_trades(spark, root))


SHARE_OF_VOLUME_SQL = f"""
WITH d AS (SELECT {UTC_DATE} AS date, category, sum(round(price_usd, 2)) AS v FROM trades GROUP BY ALL),
t AS (SELECT *, sum(v) OVER (PARTITION BY date) AS total FROM d)
SELECT date, category,
  CASE WHEN v IS NOT NULL THEN {half_up_decimal("v * 100", "total * 100", 6)} END AS share_of_volume
FROM t
"""


def share_of_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of the day's USD volume."""
    return market.share_of_volume(_trades(spark, root))


SHARE_OF_TRANSACTIONS_SQL = f"""
WITH d AS (SELECT {UTC_DATE} AS date, category, count(*) AS n FROM trades GROUP BY ALL)
SELECT date, category, (n / sum(n) OVER (PARTITION BY date))::DOUBLE AS share_of_transactions FROM d
"""


def share_of_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of the day's sales."""
    return market.share_of_transactions(_trades(spark, root))


MARKET_COMPOSITION_SQL = """
WITH g AS (SELECT 'category' AS dimension, category AS value, count(*) AS sales, count(DISTINCT asset) AS assets FROM trades GROUP BY ALL
           UNION ALL SELECT 'currency', currency, count(*), count(DISTINCT asset) FROM trades GROUP BY ALL)
SELECT dimension, value, sales::BIGINT AS sales, assets::BIGINT AS assets,
  (sales * 100 / sum(sales) OVER (PARTITION BY dimension))::DOUBLE AS sales_pct,
  (assets * 100 / sum(assets) OVER (PARTITION BY dimension))::DOUBLE AS assets_pct
FROM g
"""


def market_composition(spark: SparkSession, root: str) -> DataFrame:
    """Percentages of sales and assets by category and by currency."""
    return market.market_composition(_trades(spark, root))


RELABEL_CATEGORIES_SQL = """
WITH l AS (SELECT DISTINCT category, label FROM category_labels WHERE lang = 'es')
SELECT c.category, l.label, c.transactions FROM
  (SELECT category, count(*)::BIGINT AS transactions FROM trades GROUP BY category) c LEFT JOIN l USING (category)
"""


def relabel_categories(spark: SparkSession, root: str, lang: str = "es") -> DataFrame:
    """Sales per category with display labels in one language."""
    return market.relabel_categories(_trades(spark, root), read_table(spark, root, "category_labels"), lang)


HIGH_VALUE_SALES_SQL = f"""
SELECT seq, ts, asset, seller, buyer, price_usd, currency, collection, category FROM trades
WHERE price_usd IS NOT NULL AND price_usd >= {HIGH_VALUE_FLOOR}
"""


def high_value_sales(spark: SparkSession, root: str, minimum=HIGH_VALUE_FLOOR, category: str | None = None) -> DataFrame:
    """Priced sales at or above a USD floor."""
    return market.filter_prices(_trades(spark, root), minimum, category).select(
        "seq", "ts", "asset", "seller", "buyer", "price_usd", "currency", "collection", "category"
    )


CLEAN_DATASET_EXPORT_SQL = f"""
SELECT seq, ts, {UTC_DATE} AS date, asset, seller, seller_username, buyer, buyer_username,
  round(price_crypto, 2)::DECIMAL(38,2) AS price_crypto, currency, round(price_usd, 2)::DECIMAL(38,2) AS price_usd,
  collection, category FROM trades
"""


def clean_dataset_export(spark: SparkSession, root: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the clean dataset sorted by time, category and collection; return what was written."""
    target = target or scratch_folder(spark, "clean-dataset")
    write_sorted(market.clean_dataset(_trades(spark, root)), target, market.clean_order(), overwrite)
    return spark.read.parquet(target)


DAILY_VOLUME_REPORT_ROUNDTRIP_SQL = DAILY_VOLUME_SQL
DAILY_VOLUME_SCHEMA = "date DATE, category STRING, daily_volume DECIMAL(38,2)"


def daily_volume_report_roundtrip(spark: SparkSession, root: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the daily volume report as CSV with a header and read it back with its schema."""
    target = target or scratch_folder(spark, "daily-volume")
    write_report_csv(market.daily_volume(_trades(spark, root)), target, overwrite=overwrite)
    return read_report_csv(spark, target, DAILY_VOLUME_SCHEMA)
