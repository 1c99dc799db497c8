"""Exact distinct counts for any range of dates from a small table of returns.

A value (an asset, a trader, a collection) that is active on several days of a range must count
once.  So for each day of activity we note the value's next one: a value counts in a range
exactly on its last day there, the one whose next day lies beyond the range.  Summed over
values, this gives one number per pair of days, whatever the number of sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, functions as F

from tradegraph.functions.time import utc_date

KINDS = ("assets", "traders", "collections")


def daily_returns(ledger: DataFrame) -> DataFrame:
    """Values per kind, day of activity and next such day (null if none); ``new`` marks the first.

    The kind ``transactions`` counts sales, none of which returns.
    """
    day = utc_date("ts").alias("date")
    seen = ledger.select(day, F.inline(F.array(
        *(F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, column in (("assets", "asset"), ("traders", "buyer"), ("traders", "seller"), ("collections", "collection")))
    ))).distinct()
    own = Window.partitionBy("kind", "value").orderBy("date")  # at most one row a day
    returns = seen.select("kind", "date", F.lead("date").over(own).alias("next_date"), F.lag("date").over(own).isNull().alias("new"))
    sales = ledger.select(F.lit("transactions").alias("kind"), day, F.lit(None).cast("date").alias("next_date"), F.lit(True).alias("new"))
    return returns.union(sales).groupBy("kind", "date", "next_date", "new").agg(F.count("*").alias("values"))


def counts_between(returns: DataFrame, start: date, end: date) -> DataFrame:
    """Sales and distinct values per kind from ``start`` to ``end``, both included."""
    last = F.col("next_date").isNull() | (F.col("next_date") > F.lit(end))
    return returns.where(F.col("date").between(F.lit(start), F.lit(end)) & last).groupBy("kind").agg(F.sum("values").alias("values"))


def rolling_counts(returns: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Per date and window of days (0 for all days so far): sales, distinct values and new traders.

    A value enters a window's count on a day of activity and leaves it with the next one, or
    when the window has passed; running sums of both give every date's count.
    """
    new_traders = returns.where("kind = 'traders' and new").select(F.lit("new_traders").alias("kind"), "date", F.lit(None).cast("date").alias("next_date"), "values")
    entries = returns.select("kind", "date", "next_date", "values").union(new_traders).withColumn("window_days", F.explode(F.array(*map(F.lit, windows))))
    passed = F.when(F.col("window_days") > 0, F.date_add("date", F.col("window_days")))
    steps = entries.select("kind", "window_days", F.inline(F.array(
        F.struct(F.col("date").alias("date"), F.col("values").alias("change")),
        F.struct(F.least("next_date", passed).alias("date"), (-F.col("values")).alias("change")),
    )))
    span = returns.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    grid = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("date"), "last").withColumn("window_days", F.explode(F.array(*map(F.lit, windows))))
    names = ("transactions", *KINDS, "new_traders")
    changes = steps.where("date is not null").groupBy("date", "window_days").agg(*(F.sum(F.when(F.col("kind") == name, F.col("change"))).alias(name) for name in names))
    so_far = Window.partitionBy("window_days").orderBy("date")
    return grid.join(changes, ["date", "window_days"], "left").select(
        "date", "window_days", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in ("transactions", "assets", "traders", "collections", "new_traders"))
    )
