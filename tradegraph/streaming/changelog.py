"""An idempotent sink for update-mode streams.

Every micro-batch brings the new rows of the keys it changed.  They go to a
:class:`~tradegraph.streaming.keyed.KeyedTable` together with the batch's number, and the row
of the latest batch counts.  A batch replayed after a failure changes nothing, and the current
rows are read from a few files per bucket, however many batches there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tradegraph.streaming.keyed import KeyedTable


def latest_table(spark: SparkSession, path: str, key: list[str]) -> KeyedTable:
    """The stored rows at ``path``, of which the latest batch's counts for each key."""
    return KeyedTable(spark, path, key, {"latest": F.max})


def require_own_checkpoint(spark: SparkSession, target: str, checkpoint: str) -> None:
    """Refuse to continue a table under a new checkpoint.

    Batch numbers start again at 0 with a new checkpoint, so its batches would be taken for
    repeats of earlier ones and lost.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    exists = lambda path: hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop(path))
    if exists(target) and not exists(checkpoint):
        raise ValueError(f"{target} was written under another checkpoint than {checkpoint}")


def write_batch(batch: DataFrame, batch_id: int, path: str, key: list[str]) -> None:
    """Add one micro-batch of updated rows."""
    values = [name for name in batch.columns if name not in key]
    latest = F.struct(F.lit(batch_id).cast("long").alias("batch"), *values).alias("latest")
    latest_table(batch.sparkSession, path, key).add(batch.select(*key, latest), batch_id)


def current_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The latest version of every key."""
    return latest_table(spark, path, key).rows().select(*key, "latest.*").drop("batch")
