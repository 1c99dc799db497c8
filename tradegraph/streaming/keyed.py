"""A stored table with one row per key that many small batches are merged into.

Rows are dealt to a fixed number of buckets by their key.  A batch adds a small *piece* to each
bucket it has rows for and reads nothing.  A bucket with too many pieces has them merged into
one, so reading the table never means reading every batch ever written.  Merging takes
aggregates that may be applied in any order and grouping (least, greatest, sum).

Each batch ends with a new version of the list of pieces.  What a failed batch wrote is in no
list, so it is never read, and a batch that is already in a version is skipped when it is
replayed.  Nothing is deleted: :meth:`KeyedTable.paths` names the folders in use, so that a
clean-up can tell which others are old.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

BUCKETS, PIECES = 64, 8


def folder_names(spark: SparkSession, path: str, done_only: bool = False) -> list[str]:
    """Names of the folders in ``path``, if asked only those that Spark finished writing."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    return [folder.getName() for folder in found if not done_only or fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))]


class KeyedTable:
    """The table at ``root``: ``merge`` names the aggregate that combines each column's values.

    Batches come in ascending order of their numbers; one not above the newest is a repeat.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], merge: dict[str, Callable[[str], Column]], buckets: int = BUCKETS, pieces: int = PIECES):
        self.spark, self.root, self.key, self.merge, self.buckets, self.limit = spark, root, key, merge, buckets, pieces

    def versions(self) -> dict[int, str]:
        """Folder of the list of pieces after each batch."""
        found: dict[int, str] = {}
        for name in sorted(folder_names(self.spark, f"{self.root}/versions", done_only=True), reverse=True):
            found[int(name.split("-")[0])] = f"{self.root}/versions/{name}"
        return found

    def newest(self) -> tuple[int | None, StructType | None, dict[int, list[str]]]:
        """The newest batch, the table's columns, and the pieces of each bucket."""
        versions = self.versions()
        if not versions:
            return None, None, {}
        row = self.spark.read.parquet(versions[max(versions)]).first()
        self.buckets = row.buckets  # a table keeps the number it began with
        return max(versions), StructType.fromJson(json.loads(row.columns)), row.pieces

    def paths(self, pieces: dict[int, list[str]] | None = None) -> list[str]:
        """Every folder that the newest version reads."""
        pieces = self.newest()[2] if pieces is None else pieces
        return [f"{self.root}/pieces/{piece}/bucket={bucket}" for bucket, own in pieces.items() for piece in own]

    def combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*(merge(name).alias(name) for name, merge in self.merge.items()))

    def write_piece(self, rows: DataFrame, batch_id: int) -> tuple[str, list[int]]:
        """Write rows as one file per bucket; the piece's name and the buckets it has rows for."""
        name = f"{batch_id:012d}-{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/pieces/{name}")
        return name, [int(folder.split("=")[1]) for folder in folder_names(self.spark, f"{self.root}/pieces/{name}") if folder.startswith("bucket=")]

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one batch into the table."""
        newest, _, pieces = self.newest()
        if newest is not None and batch_id <= newest:
            return
        rows = self.combined(rows)
        name, touched = self.write_piece(rows, batch_id)
        for bucket in touched:
            pieces.setdefault(bucket, []).append(name)
        # Limits differ by bucket, so that not all buckets fill up with the same batch.
        full = {bucket: pieces[bucket] for bucket in touched if len(pieces[bucket]) > self.limit + bucket % self.limit}
        if full:
            name, _ = self.write_piece(self.combined(self.spark.read.schema(rows.schema).parquet(*self.paths(full))), batch_id)
            pieces |= {bucket: [name] for bucket in full}
        version = self.spark.createDataFrame([(self.buckets, rows.schema.json(), pieces)], "buckets int, columns string, pieces map<int, array<string>>")
        version.coalesce(1).write.parquet(f"{self.root}/versions/{batch_id:012d}-{uuid.uuid4().hex}")

    def rows(self) -> DataFrame:
        """The current row of every key."""
        newest, schema, pieces = self.newest()
        if newest is None:
            raise FileNotFoundError(f"no table under {self.root}")
        paths = self.paths(pieces)
        return self.combined(self.spark.read.schema(schema).parquet(*paths)) if paths else self.spark.createDataFrame([], schema)
