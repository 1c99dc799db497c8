"""Market reports: counts, distinct counts, daily volume and daily shares.

Reports round each USD price half up to cents before summing, while the network metrics
keep every digit.  Grouping keys are compared exactly as stored; a null collection is a
value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tradegraph.functions.numeric import cents, cents_units, decimal_ratio_half_up
from tradegraph.functions.time import utc_date


def with_date(ledger: DataFrame) -> DataFrame:
    """The ledger with the UTC calendar ``date`` of each sale."""
    return ledger.withColumn("date", utc_date("ts"))


def _tagged(kind: str, value) -> F.Column:
    return F.struct(F.lit(kind).alias("kind"), F.struct(value.isNull().alias("missing"), value.alias("value")).alias("key"))


def market_totals(ledger: DataFrame) -> DataFrame:
    """One row: sales, distinct assets, distinct traders (buyers and sellers), collections."""
    keys = (
        ledger.select(
            F.inline(
                F.array(
                    _tagged("assets", F.col("asset")),
                    _tagged("traders", F.col("buyer")),
                    _tagged("traders", F.col("seller")),
                    _tagged("collections", F.col("collection")),
                )
            )
        )
        .distinct()
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = ledger.agg(F.count(F.lit(1)).alias("n")).select(F.lit("transactions").alias("kind"), "n")
    both = rows.unionByName(keys)
    return both.agg(
        *[
            F.coalesce(F.max(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("long").alias(k)
            for k in ("transactions", "assets", "traders", "collections")
        ]
    )


def distinct_assets_by(ledger: DataFrame, *keys: str, name: str = "assets") -> DataFrame:
    """Distinct assets per group; an asset can count in several groups."""
    return ledger.groupBy(*keys).agg(F.count_distinct("asset").alias(name))


def sales_by(ledger: DataFrame, *keys: str, name: str = "transactions") -> DataFrame:
    """Sales per group, unpriced sales and repeated deliveries included."""
    return ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def daily_volume(ledger: DataFrame) -> DataFrame:
    """USD volume per (date, category), prices rounded to cents first; null if none priced."""
    return (
        with_date(ledger)
        .groupBy("date", "category")
        .agg(F.sum(cents("price_usd")).cast("decimal(38,2)").alias("daily_volume"))
    )


def collection_daily_volume(ledger: DataFrame) -> DataFrame:
    """Per (date, category, collection): sales, cent-rounded USD volume and distinct buyers.

    A hot collection is one group per day; its sales combine map-side before the shuffle.
    """
    return (
        with_date(ledger)
        .groupBy("date", "category", "collection")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum(cents("price_usd")).cast("decimal(38,2)").alias("volume"),
            F.count_distinct("buyer").alias("buyers"),
        )
    )


def top_buyer_daily_share(ledger: DataFrame) -> DataFrame:
    """Per date: the share of sales bought by the address that buys most often overall.

    The top buyer (most purchases, ties by address) is one value, evaluated once as a scalar
    subquery; each day then counts the sales it bought.  A high share marks automated buying.
    """
    purchases = ledger.groupBy("buyer").agg(F.count(F.lit(1)).alias("n"))
    top = purchases.select(F.min_by("buyer", F.struct((-F.col("n")).alias("m"), F.col("buyer").alias("b")))).scalar()
    daily = with_date(ledger).groupBy("date").agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(F.col("buyer") == top).alias("top_buyer_sales")
    )
    return daily.select(
        "date",
        top.alias("top_buyer"),
        "sales",
        "top_buyer_sales",
        (F.col("top_buyer_sales") / F.col("sales")).cast("double").alias("share"),
    )


def transactions_per_day(ledger: DataFrame) -> DataFrame:
    return sales_by(with_date(ledger), "date")


def transactions_per_day_category(ledger: DataFrame) -> DataFrame:
    return sales_by(with_date(ledger), "date", "category")


def share_of_volume(ledger: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Each category's share of the day's USD volume, half up to 6 places."""
    daily = daily if daily is not None else daily_volume(ledger)
    total = F.sum("daily_volume").over(Window.partitionBy("date"))
    share = decimal_ratio_half_up(cents_units(F.col("daily_volume")), cents_units(total), 6)
    return daily.select("date", "category", share.alias("share_of_volume"))


def share_of_transactions(ledger: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Each category's share of the day's sales, as a double."""
    daily = daily if daily is not None else transactions_per_day_category(ledger)
    total = F.sum("transactions").over(Window.partitionBy("date"))
    return daily.select("date", "category", (F.col("transactions") / total).cast("double").alias("share_of_transactions"))


def market_composition(ledger: DataFrame) -> DataFrame:
    """Percentage of sales and of assets per category and per currency."""
    tagged = ledger.select(
        "asset",
        F.inline(
            F.array(
                F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
                F.struct(F.lit("currency").alias("dimension"), F.col("currency").alias("value")),
            )
        ),
    )
    groups = tagged.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("sales"), F.count_distinct("asset").alias("assets"))
    dim = Window.partitionBy("dimension")
    return groups.select(
        "dimension",
        "value",
        "sales",
        "assets",
        ((F.col("sales") * 100) / F.sum("sales").over(dim)).cast("double").alias("sales_pct"),
        ((F.col("assets") * 100) / F.sum("assets").over(dim)).cast("double").alias("assets_pct"),
    )


def relabel_categories(ledger: DataFrame, labels: DataFrame, lang: str = "es") -> DataFrame:
    """Sales per category with its display label in ``lang``, matched by key."""
    chosen = labels.where(F.col("lang") == F.lit(lang)).select("category", "label").distinct()
    return sales_by(ledger, "category").join(chosen, "category", "left").select("category", "label", "transactions")


def filter_prices(ledger: DataFrame, minimum, category: str | None = None) -> DataFrame:
    """Priced sales at or above a USD floor, optionally in one category."""
    cond = F.col("price_usd").isNotNull() & (F.col("price_usd") >= F.lit(minimum).cast("decimal(38,18)"))
    if category is not None:
        cond = cond & (F.col("category") == F.lit(category))
    return ledger.where(cond)


def clean_dataset(ledger: DataFrame) -> DataFrame:
    """The typed ledger with its sale date and both prices rounded half up to cents."""
    return ledger.select(
        "seq",
        "ts",
        utc_date("ts").alias("date"),
        "asset",
        "seller",
        "seller_username",
        "buyer",
        "buyer_username",
        cents("price_crypto").alias("price_crypto"),
        "currency",
        cents("price_usd").alias("price_usd"),
        "collection",
        "category",
    )


def clean_order() -> list:
    """Sort order of the clean dataset: time, then category, then collection, nulls first."""
    return [F.col("ts").asc_nulls_first(), F.col("category").asc_nulls_first(), F.col("collection").asc_nulls_first()]
