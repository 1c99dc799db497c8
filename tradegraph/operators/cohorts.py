"""Whether new traders stay: activity of each month's newcomers in every later month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tradegraph.functions.time import utc_date
from tradegraph.session import stored


def trader_retention(ledger: DataFrame) -> DataFrame:
    """Per cohort (month of the first trade) and month up to the last sale: traders and active ones.

    A trader's months are gathered as a set, combined before the shuffle, so an address with
    very many sales sends each task's months once.
    """
    months = ledger.select(F.trunc(utc_date("ts"), "month").alias("month"), F.explode(F.array("buyer", "seller")).alias("trader"))
    seen = months.groupBy("trader").agg(F.collect_set("month").alias("months"))
    active = seen.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    active = stored(active, "cohorts")  # one row per pair of months
    last = F.max("month").over(Window.partitionBy(F.lit(0)))
    every = F.explode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month")
    grid = active.withColumn("last", last).where("cohort = month").select("cohort", every, F.col("active").alias("traders"))
    filled = grid.join(active, ["cohort", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return filled.select("cohort", "month", "traders", "active", (F.col("active") / F.col("traders")).alias("retention"))
