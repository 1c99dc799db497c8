"""A daily volume report that is kept current as sales arrive, with a log of what changed.

Sales arrive by date and may be months late.  The report adds each run's figures to the days
they belong to and leaves the other days' files alone.  The log says, for each arrival date,
what the report showed before and after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tradegraph.functions.numeric import cents
from tradegraph.functions.time import ts_literal, utc, utc_date
from tradegraph.streaming.keyed import KeyedTable

DAY_KEY = ["date", "category"]
BEFORE_AND_AFTER = ["sales_before", "sales_after", "volume_before", "volume_after"]
EPOCH = date(1970, 1, 1)
BUCKETS = 8  # a report has few rows


def added(one: Column, other: Column) -> Column:
    """The sum of two amounts, either of which may be missing."""
    return F.coalesce(one + other, one, other)


class DailyReport:
    """The report and its log under ``root``; a batch's number is its last arrival date."""

    def __init__(self, spark: SparkSession, root: str):
        self.days = KeyedTable(spark, f"{root}/report", DAY_KEY, {"sales": F.sum, "volume": F.sum}, BUCKETS)
        self.changes = KeyedTable(spark, f"{root}/log", ["arrival_date", *DAY_KEY], {"figures": F.max}, BUCKETS)

    def refresh(self, ledger: DataFrame, through: date | None = None) -> None:
        """Take in the sales that arrived since the last run, up to the date ``through``.

        The log is written first.  A run that stops in between is made good by the next one:
        it finds the same figures for the same arrival dates, so nothing is lost or counted twice.
        """
        known = self.days.newest()[0]
        if known is not None:
            ledger = ledger.where(F.col("ingested_at") >= ts_literal(utc(EPOCH + timedelta(days=known + 1))))
        if through is not None:
            ledger = ledger.where(F.col("ingested_at") < ts_literal(utc(through + timedelta(days=1))))
        last = ledger.agg(F.max(F.unix_date(utc_date("ingested_at")))).first()[0]
        if last is None:
            return
        arrived = ledger.select(utc_date("ingested_at").alias("arrival_date"), utc_date("ts").alias("date"), "category", cents("price_usd").alias("price"))
        arrived = arrived.groupBy("arrival_date", *DAY_KEY).agg(F.count("*").alias("sales"), F.sum("price").cast("decimal(38,2)").alias("volume"))

        so_far = Window.partitionBy(*DAY_KEY).orderBy("arrival_date")
        earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
        log = arrived.select("arrival_date", *DAY_KEY, *(F.sum(name).over(frame).alias(f"{name}_{side}") for name in ("sales", "volume") for side, frame in (("before", earlier), ("after", so_far))))
        if known is not None:
            log = log.join(self.days.rows(), DAY_KEY, "left").withColumns({name: added(F.col(name), F.col(name.split("_")[0])) for name in BEFORE_AND_AFTER})
        log = log.withColumn("sales_before", F.coalesce("sales_before", F.lit(0).cast("long")))
        amounts = [F.col(name).cast("decimal(38,2)" if name.startswith("volume") else "long").alias(name) for name in BEFORE_AND_AFTER]
        self.changes.add(log.select("arrival_date", *DAY_KEY, F.struct(*amounts).alias("figures")), last)
        self.days.add(arrived.select(*DAY_KEY, "sales", "volume"), last)

    def report(self) -> DataFrame:
        """Sales and volume per date and category; the volume is null where no sale is priced."""
        return self.days.rows()

    def log(self) -> DataFrame:
        """The report's figures before and after each arrival date, where sales arrived."""
        return self.changes.rows().select("arrival_date", *DAY_KEY, "figures.*")
