"""One current-state row per asset, merged batch by batch as trades arrive.

All fields merge in any order: the earliest sale by (ts, seq) gives the immutable collection
and category, the latest gives the mutable fields, and sale counts add.  So the state is kept
in a :class:`~tradegraph.streaming.keyed.KeyedTable`: a batch writes only the assets it brings,
and rerunning it leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tradegraph.streaming.changelog import require_own_checkpoint
from tradegraph.streaming.keyed import KeyedTable


def asset_table(spark: SparkSession, root: str) -> KeyedTable:
    """The stored asset states under ``root``."""
    return KeyedTable(spark, root, ["asset"], {"first": F.min, "last": F.max, "sales": F.sum})


def batch_state(trades: DataFrame) -> DataFrame:
    """Per-asset state of one batch of trades."""
    zero = F.lit(0).cast("decimal(38,18)")
    return trades.groupBy("asset").agg(
        F.min(F.struct("ts", "seq", "collection", "category")).alias("first"),
        F.max(
            F.struct("ts", "seq", "seller", "buyer", "currency", "price_crypto", F.coalesce(F.col("price_usd"), zero).alias("price_usd"))
        ).alias("last"),
        F.count(F.lit(1)).alias("sales"),
    )


def upsert_batch(trades: DataFrame, root: str, batch_id: int) -> None:
    """Merge one batch of trades into the asset table under ``root``."""
    asset_table(trades.sparkSession, root).add(batch_state(trades), batch_id)


def current_assets(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every asset, flattened."""
    return asset_rows(asset_table(spark, root).rows())


def asset_rows(state: DataFrame) -> DataFrame:
    return state.select(
        "asset",
        F.col("first.collection").alias("collection"),
        F.col("first.category").alias("category"),
        F.col("last.ts").alias("last_ts"),
        F.col("last.seq").alias("last_seq"),
        F.col("last.seller").alias("seller"),
        F.col("last.buyer").alias("buyer"),
        F.col("last.currency").alias("currency"),
        F.col("last.price_crypto").alias("price_crypto"),
        F.col("last.price_usd").alias("price_usd"),
        F.col("sales").cast("long").alias("sales"),
    )


def start_asset_upsert(trades: DataFrame, root: str, checkpoint: str):
    """Run the merge over a stream of trades until available input is exhausted."""
    require_own_checkpoint(trades.sparkSession, root, checkpoint)
    return (
        trades.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: upsert_batch(batch, root, batch_id))
        .trigger(availableNow=True)
        .start()
    )
