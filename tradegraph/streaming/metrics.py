"""Continuously maintained trader strength and holdings.

* :func:`strength_updates` keeps two-day trader strength per daily view current as sales
  arrive out of order.  Views end at UTC midnights and hold ``T - 2 days < ts <= T``; the
  event time is shifted back by one microsecond so Spark's ``[start, end)`` windows give
  that ``(T - w, T]`` view.  A watermark bounds the state by a lateness allowance.
* :func:`holding_updates` keeps, per (trader, asset), whether the trader's latest ownership
  event by (ts, seq, step) is an acquire.  Released pairs stay in state, so a late acquire
  older than the release cannot revive them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from tradegraph.functions.time import to_ms, utc_date
from tradegraph.streaming.changelog import require_own_checkpoint, write_batch

STRENGTH_KEY = ["view_ts", "window_ms", "trader"]
HOLDING_KEY = ["trader", "asset"]

TRADES_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, asset STRING, seller STRING, seller_username STRING, buyer STRING, buyer_username STRING, "
    "price_crypto DECIMAL(38,18), currency STRING, price_usd DECIMAL(38,18), collection STRING, category STRING, "
    "tx_hash STRING, ingested_at TIMESTAMP"
)


def strength_updates(trades: DataFrame, window: timedelta = timedelta(days=2), step: timedelta = timedelta(days=1), lateness: str = "180 days") -> DataFrame:
    """Streaming aggregate of strength per (view, trader), for update-mode output."""
    zero = F.lit(0).cast("decimal(38,18)")
    price = F.coalesce(F.col("price_usd"), zero)
    events = (
        trades.select("ts", "buyer", "seller", "price_usd")
        .withColumn("event_ts", F.timestamp_micros(F.unix_micros("ts") - F.lit(1)))
        .withWatermark("event_ts", lateness)
        .withColumn("date", utc_date("ts"))
    )
    roles = events.select(
        "event_ts",
        "date",
        F.inline(
            F.array(
                F.struct(F.col("buyer").alias("trader"), price.alias("spent"), zero.alias("gained"), F.lit(1).alias("purchased"), F.lit(0).alias("sold")),
                F.struct(F.col("seller").alias("trader"), zero.alias("spent"), price.alias("gained"), F.lit(0).alias("purchased"), F.lit(1).alias("sold")),
            )
        ),
    )
    seconds = int(window.total_seconds())
    step_seconds = int(step.total_seconds())
    agg = roles.groupBy(F.window("event_ts", f"{seconds} seconds", f"{step_seconds} seconds").alias("w"), "trader").agg(
        F.sum("spent").alias("spent"),
        F.sum("gained").alias("gained"),
        F.sum("purchased").alias("purchased"),
        F.sum("sold").alias("sold"),
        F.collect_set("date").alias("dates"),
    )
    return agg.select(
        F.col("w.end").alias("view_ts"),
        F.lit(to_ms(window)).cast("long").alias("window_ms"),
        "trader",
        F.col("spent").cast("decimal(38,18)").alias("spent"),
        F.col("gained").cast("decimal(38,18)").alias("gained"),
        F.col("purchased").cast("long").alias("purchased"),
        F.col("sold").cast("long").alias("sold"),
        (F.col("purchased") + F.col("sold")).cast("long").alias("strength"),
        F.size("dates").cast("long").alias("activity"),
    )


def holding_updates(trades: DataFrame) -> DataFrame:
    """Streaming aggregate of the latest ownership event per (trader, asset)."""
    events = trades.select(
        F.inline(
            F.array(
                F.struct(F.col("buyer").alias("trader"), "asset", "ts", "seq", F.lit(0).alias("step"), F.lit(True).alias("held")),
                F.struct(F.col("seller").alias("trader"), "asset", "ts", "seq", F.lit(1).alias("step"), F.lit(False).alias("held")),
            )
        )
    )
    latest = events.groupBy("trader", "asset").agg(F.max(F.struct("ts", "seq", "step", "held")).alias("last"))
    return latest.select("trader", "asset", F.col("last.held").alias("held"), F.col("last.ts").alias("last_ts"))


def start_changelog(updates: DataFrame, key: list[str], target: str, checkpoint: str) -> StreamingQuery:
    """Keep the table at ``target`` current with an update-mode aggregate until input is exhausted."""
    require_own_checkpoint(updates.sparkSession, target, checkpoint)
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, target, key))
        .trigger(availableNow=True)
        .start()
    )
