"""Daily time series: pivots, aligned shares, rolling means and period summaries.

All inputs here are daily aggregates (dates x categories), whose size is bounded by the
time span and the category set rather than by the number of sales.  Rolling means use
range frames over the UNIX day number, so only dates present in the series count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

from tradegraph.functions.numeric import cents, cents_units, decimal_ratio_half_up
from tradegraph.functions.time import ts_literal, utc, utc_date

# The six market categories, in display order, as recorded on sales.
CATEGORIES = ("Art", "Collectible", "Games", "Metaverse", "Other", "Utility")


def _dated(ledger: DataFrame) -> DataFrame:
    return ledger.select(utc_date("ts").alias("date"), "category", cents("price_usd").alias("price"))


def within_dates(ledger: DataFrame, start=None, end=None) -> DataFrame:
    """Sales of the UTC dates ``start`` to ``end``, both included, by time bounds that reach the scan."""
    if start is not None:
        ledger = ledger.where(F.col("ts") >= ts_literal(utc(str(start)[:10])))
    if end is not None:
        ledger = ledger.where(F.col("ts") < ts_literal(utc(str(end)[:10]) + timedelta(days=1)))
    return ledger


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Per date: USD volume over all categories (unpriced sales as 0) and number of sales."""
    volume = F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)")
    return _dated(ledger).groupBy("date").agg(volume.alias("total_volume"), F.count(F.lit(1)).alias("transactions"))


def _trailing(partition: Sequence[str], days: int) -> Window:
    return Window.partitionBy(*partition).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)


def _mean(value) -> F.Column:
    """Mean of non-null decimals as a double: exact sum divided by the count."""
    return F.sum(value).cast("double") / F.count(value)


def category_day_matrix(ledger: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """One row per date with a sale of the given categories: volume and sales per category.

    Columns ``date``, ``v_<i>`` (volume, null when unpriced or absent) and ``n_<i>`` (sales).
    """
    dated = _dated(ledger).where(F.col("category").isin(*categories))
    aggs = []
    for i, c in enumerate(categories):
        hit = F.col("category") == F.lit(c)
        aggs.append(F.sum(F.when(hit, F.col("price"))).cast("decimal(38,2)").alias(f"v_{i}"))
        aggs.append(F.count_if(hit).alias(f"n_{i}"))
    return dated.groupBy("date").agg(*aggs)


def volume_pivot(ledger: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Date by category matrix of USD volume, zero for gaps, plus the daily total."""
    wide = category_day_matrix(ledger, categories)
    vols = [F.coalesce(F.col(f"v_{i}"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)") for i in range(len(categories))]
    total = vols[0]
    for v in vols[1:]:
        total = total + v
    return wide.select("date", *[v.alias(c.lower()) for v, c in zip(vols, categories)], total.cast("decimal(38,2)").alias("total"))


def aligned_shares(ledger: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Per active date and category: share of the day's volume and of its sales, zero-filled."""
    wide = category_day_matrix(ledger, categories)
    k = len(categories)
    vol = [F.coalesce(cents_units(F.col(f"v_{i}")), F.lit(0).cast("decimal(38,0)")) for i in range(k)]
    total_v = vol[0]
    for v in vol[1:]:
        total_v = total_v + v
    total_n = F.col("n_0")
    for i in range(1, k):
        total_n = total_n + F.col(f"n_{i}")
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("category"),
                F.when(total_v > 0, vol[i].cast("double") / total_v.cast("double")).otherwise(F.lit(0.0)).alias("share_of_volume"),
                F.when(total_n > 0, F.col(f"n_{i}").cast("double") / total_n.cast("double")).otherwise(F.lit(0.0)).alias("share_of_transactions"),
            )
            for i, c in enumerate(categories)
        ]
    )
    return wide.select("date", F.inline(rows))


def total_daily_volume(daily: DataFrame) -> DataFrame:
    """Per date: the sum of its category volumes (null as 0) and the categories traded."""
    return daily.groupBy("date").agg(
        F.coalesce(F.sum("daily_volume"), F.lit(0)).cast("decimal(38,2)").alias("total_volume"),
        F.count(F.lit(1)).alias("categories"),
    )


def rolling_category_volume(daily: DataFrame, days: int = 30) -> DataFrame:
    """Trailing mean of each category's non-null daily volumes over its own trading days."""
    w = _trailing(["category"], days)
    return daily.select(
        "date", "category", (F.sum("daily_volume").over(w).cast("double") / F.count("daily_volume").over(w)).alias("rolling_volume")
    )


def rolling_total_volume(daily: DataFrame, days: int = 30) -> DataFrame:
    """Per date: the sum over categories of their trailing mean volumes (absent or null as 0)."""
    return (
        rolling_category_volume(daily, days)
        .groupBy("date")
        .agg(F.coalesce(F.sum("rolling_volume"), F.lit(0.0)).alias("rolling_total"))
    )


def rolling_share(shares: DataFrame, share: str, days: int = 30) -> DataFrame:
    """Trailing mean of a zero-filled daily share over active dates."""
    w = _trailing(["category"], days)
    return shares.select("date", "category", F.avg(share).over(w).alias("rolling_share"))


def rolling_transactions(per_day: DataFrame, days: int = 30) -> DataFrame:
    """Trailing mean of daily sale counts over dates with sales."""
    w = _trailing([], days)
    return per_day.select("date", "transactions", (F.sum("transactions").over(w).cast("double") / F.count("transactions").over(w)).alias("rolling_transactions"))


def sliding_average_volume(daily: DataFrame, days: int = 30) -> DataFrame:
    """Mean of (date, category) volumes in windows of ``days`` starting on every date."""
    starts = daily.select(
        F.explode(F.sequence(F.date_sub("date", days - 1), F.col("date"))).alias("window_start"), "daily_volume"
    )
    agg = starts.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("daily_volume").alias("_sum"), F.count("daily_volume").alias("_n")
    )
    return agg.select(
        "window_start",
        F.date_add("window_start", days).alias("window_end"),
        "row_count",
        decimal_ratio_half_up(cents_units(F.col("_sum")), F.col("_n") * F.lit(100), 6).alias("average_volume"),
    )


def category_dominance_days(ledger: DataFrame, leader: str = "Games", rivals: Sequence[str] = ("Art", "Collectible")) -> DataFrame:
    """Dates on which the leader's volume is at least every rival's (no priced sale = 0)."""
    dated = _dated(ledger)
    zero = F.lit(0).cast("decimal(38,2)")

    def vol(c):
        return F.coalesce(F.sum(F.when(F.col("category") == F.lit(c), F.col("price"))), zero).cast("decimal(38,2)")

    wide = dated.groupBy("date").agg(vol(leader).alias("leader_volume"), *[vol(r).alias(f"r_{i}") for i, r in enumerate(rivals)])
    top = F.greatest(*[F.col(f"r_{i}") for i in range(len(rivals))]) if len(rivals) > 1 else F.col("r_0")
    return wide.select("date", "leader_volume", top.cast("decimal(38,2)").alias("top_rival_volume")).where(
        F.col("leader_volume") >= F.col("top_rival_volume")
    )


def slice_series(daily: DataFrame, start=None, end=None, category: str | None = None, low=None, high=None, value: str = "daily_volume") -> DataFrame:
    """Rows of a daily series inside a date range, one category and a value band (inclusive)."""
    cond = F.col(value).isNotNull()
    if start is not None:
        cond = cond & (F.col("date") >= F.to_date(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col("date") <= F.to_date(F.lit(str(end))))
    if category is not None:
        cond = cond & (F.col("category") == F.lit(category))
    if low is not None:
        cond = cond & (F.col(value) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(value) <= F.lit(high))
    return daily.where(cond)


def period_summary(ledger: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum, mean and maximum of daily sales and volume within named date ranges.

    A day whose sales are all unpriced has volume 0 and counts in the means.  Each period is
    expanded to its dates and equi-joined with the daily series, so no range join is needed; a
    period that ends before it starts has no days.  The expansion grows with the periods'
    length, not with sales.
    """
    daily = daily_totals(ledger).select("date", F.col("transactions").alias("sales"), F.col("total_volume").alias("volume"))
    days = periods.select(
        "period_id", "period_name", F.explode_outer(F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))).alias("date")
    )
    joined = days.join(daily, "date", "left")
    return joined.groupBy("period_id", "period_name").agg(
        F.count("sales").alias("active_days"),
        F.sum("sales").cast("long").alias("sales_sum"),
        (F.sum("sales").cast("double") / F.count("sales")).alias("sales_mean"),
        F.max("sales").cast("long").alias("sales_max"),
        F.sum("volume").cast("decimal(38,2)").alias("volume_sum"),
        _mean(F.col("volume")).alias("volume_mean"),
        F.max("volume").cast("decimal(38,2)").alias("volume_max"),
    )
