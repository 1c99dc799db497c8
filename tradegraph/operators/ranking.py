"""Rankings and top-k reports.  Every ranking breaks ties on its key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tradegraph.operators.market import distinct_assets_by


def ranked_collections(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest collections per category by distinct assets, with their rank."""
    counts = distinct_assets_by(ledger, "category", "collection", name="distinct_assets")
    order = Window.partitionBy("category").orderBy(F.col("distinct_assets").desc(), F.col("collection").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def top_collections(ledger: DataFrame, k: int = 5) -> DataFrame:
    """Top collections per category scaled by the category's largest."""
    top = ranked_collections(ledger, k)
    largest = F.max("distinct_assets").over(Window.partitionBy("category"))
    return top.select("category", "rank", "collection", "distinct_assets", (F.col("distinct_assets") / largest).cast("double").alias("scaled"))


def top_collection_shares(ledger: DataFrame, k: int = 5) -> DataFrame:
    """Each top collection's share of its category's top-``k`` asset total."""
    top = ranked_collections(ledger, k)
    kept = F.sum("distinct_assets").over(Window.partitionBy("category"))
    return top.select("category", "rank", "collection", "distinct_assets", (F.col("distinct_assets") / kept).cast("double").alias("share"))


def top_with_other(values: DataFrame, label: str, value: str, k: int, other: str = "Other") -> DataFrame:
    """Keep the ``k`` largest rows by ``value`` (ties by label) and fold the rest into one row."""
    order = Window.orderBy(F.col(value).desc(), F.col(label))
    ranked = values.withColumn("_rank", F.row_number().over(order))
    folded = F.when(F.col("_rank") <= k, F.col(label)).otherwise(F.lit(other))
    return ranked.groupBy(folded.alias("label")).agg(F.sum(value).cast("long").alias("value"), F.count(F.lit(1)).alias("currencies"))


def top_currencies_with_other(ledger: DataFrame, k: int = 3) -> DataFrame:
    """The leading currencies by sales and by assets, the rest folded into 'Other'."""
    per = ledger.groupBy("currency").agg(F.count(F.lit(1)).alias("sales"), F.count_distinct("asset").alias("assets"))
    sales = top_with_other(per.select("currency", F.col("sales").alias("v")), "currency", "v", k).withColumn("measure", F.lit("sales"))
    assets = top_with_other(per.select("currency", F.col("assets").alias("v")), "currency", "v", k).withColumn("measure", F.lit("assets"))
    return sales.unionByName(assets).select("measure", "label", "value", "currencies")


def peak_days(daily_totals: DataFrame, value: str, k: int = 10, start=None, end=None) -> DataFrame:
    """The ``k`` days with the highest ``value`` in an inclusive date range."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.to_date(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col("date") <= F.to_date(F.lit(str(end))))
    order = Window.orderBy(F.col(value).desc(), F.col("date"))
    return daily_totals.where(cond).withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def first_threshold_days(per_day: DataFrame, threshold: int = 100, k: int = 5) -> DataFrame:
    """The ``k`` earliest days whose sale count is strictly above ``threshold``."""
    order = Window.orderBy("date")
    return (
        per_day.where(F.col("transactions") > F.lit(threshold))
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "date", "transactions")
    )
