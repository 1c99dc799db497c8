"""A stored ownership history that answers who held what at any instant.

Time is cut into periods.  Each has a snapshot of the holdings at its start and the ownership
events within it, stored as Parquet by period.  An instant is answered from its period's
snapshot and the events up to the instant: earlier sales are not replayed, and the files of
other periods are not read.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tradegraph.functions.time import micros, utc
from tradegraph.operators.graph import EVENT_ORDER, holdings, ownership_events
from tradegraph.plans.views import Views

PERIOD = timedelta(days=90)
EPOCH = utc("1970-01-01")


def write_ownership_history(ledger: DataFrame, root: str, period: timedelta = PERIOD) -> OwnershipHistory:
    """Store the history of a ledger, with a snapshot every ``period`` from its first sale on."""
    spark, step = ledger.sparkSession, period // timedelta(microseconds=1)
    first, last = ledger.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    start, periods = first or 0, ((last or 0) - (first or 0)) // step
    begin = EPOCH + timedelta(microseconds=start)
    starts = Views.range(begin, begin + periods * period, period, (timedelta(0),))
    since_start = lambda ts: (F.unix_micros(ts) - F.lit(start)) / F.lit(step)
    snapshots = holdings(ledger, starts).select(F.round(since_start("view_ts")).cast("int").alias("period"), "trader", "asset", "acquired_ts")
    # A sale at the very start of a period is in its snapshot, so its events end the period before.
    events = ownership_events(ledger).drop("held").withColumn("period", (F.ceil(since_start("ts")) - 1).cast("int"))
    for name, rows in (("snapshots", snapshots), ("events", events)):
        rows.repartitionByRange("period", "trader").write.partitionBy("period").parquet(f"{root}/{name}")
    spark.createDataFrame([(start, step, periods)], "start long, step long, last long").coalesce(1).write.parquet(f"{root}/periods")
    return OwnershipHistory(spark, root)


class OwnershipHistory:
    """The history stored at ``root``; it covers the sales that it was written from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.start, self.step, self.last = spark.read.parquet(f"{root}/periods").first()

    def period_of(self, at: datetime) -> int:
        return min((micros(at) - self.start) // self.step, self.last)

    def holdings_at(self, instants: list[datetime]) -> DataFrame:
        """Holdings at each instant: ``at, trader, asset, acquired_ts`` (the start of the unbroken holding)."""
        asked = {utc(at): self.period_of(at) for at in instants}
        times = F.broadcast(self.spark.createDataFrame(list(asked.items()), "at timestamp, period int"))
        read = lambda name, columns: self.spark.read.schema(f"trader string, asset string, {columns}, period int").parquet(f"{self.root}/{name}").where(F.col("period").isin(*asked.values()))
        held_before = read("snapshots", "acquired_ts timestamp").join(times, "period").select("at", "trader", "asset", F.col("acquired_ts").alias("ts"), F.lit(0).cast("long").alias("seq"), F.lit(0).alias("step"))
        since = read("events", "ts timestamp, seq long, step int").join(times, "period").where("ts <= at").select("at", "trader", "asset", *EVENT_ORDER)
        # An acquire counts if no release follows it; the first such began the holding.
        latest_first = Window.partitionBy("at", "trader", "asset").orderBy(*(F.desc(name) for name in EVENT_ORDER))
        released = F.sum("step").over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        kept = held_before.union(since).withColumn("released", released).where("released = 0")
        return kept.groupBy("at", "trader", "asset").agg(F.min("ts").alias("acquired_ts"))


def holdings_changes(history: OwnershipHistory, periods: DataFrame) -> DataFrame:
    """Assets per trader at both ends of each named period, and how many were gained and lost.

    A period runs from the midnight (UTC) that begins its ``start_date`` to the one that ends
    its ``end_date``.  ``periods`` is a short list, and its dates are read by the caller's program.
    """
    ends = []
    for row in periods.select("period_id", "start_date", "end_date").collect():
        ends += [(row.period_id, utc(row.start_date), 1, 0), (row.period_id, utc(row.end_date) + timedelta(days=1), 0, 1)]
    sides = history.spark.createDataFrame(ends, "period_id long, at timestamp, opens int, closes int")
    held = history.holdings_at([at for _, at, *_ in ends]).join(F.broadcast(sides), "at")
    assets = held.groupBy("period_id", "trader", "asset").agg(F.max("opens").alias("opens"), F.max("closes").alias("closes"))
    total = lambda value, name: F.sum(value).cast("long").alias(name)
    return assets.groupBy("period_id", "trader").agg(
        total("opens", "opening"), total("closes", "closing"), total(F.greatest(F.col("closes") - F.col("opens"), F.lit(0)), "gained"), total(F.greatest(F.col("opens") - F.col("closes"), F.lit(0)), "lost")
    )
