"""Shard a corpus through a fixed number of virtual slots.

A record's key decides its slot for good; a small versioned table says which shard holds each
slot.  Rebalancing edits that table and moves whole slots, so records never have to be hashed
again and most of them stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradegraph.session import materialize

SLOTS = 4096


def virtual_slot(key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> Column:
    """The slot of a record: by its key, or by its text where the key is null."""
    return F.pmod(F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key)), F.lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotMap:
    """Version ``version`` of the table from slot to shard."""

    version: int
    shards: tuple[int, ...]

    @classmethod
    def even(cls, shards: int, slots: int = SLOTS) -> SlotMap:
        return cls(1, tuple(slot % shards for slot in range(slots)))

    def rebalanced(self, sizes: np.ndarray, shards: int) -> SlotMap:
        """The next version, edited until the shards' sizes are as near as moves can bring them.

        Each edit moves one slot from the fullest shard, or swaps it for a smaller one, so
        that the two shards come as close together as possible.  New shards start empty; the
        slots of shards that are no more go to the emptiest of the others first.
        """
        owner = np.array(self.shards)
        homeless = np.flatnonzero(owner >= shards)
        held = np.bincount(owner[owner < shards], sizes[owner < shards], shards)
        for slot in homeless[np.argsort(-sizes[homeless], kind="stable")]:
            owner[slot] = int(np.argmin(held))
            held[owner[slot]] += sizes[slot] + 1  # so that empty slots are spread too
        for _ in range(4 * len(owner)):
            held = np.bincount(owner, sizes, shards)
            full = int(np.argmax(held))
            if not any(self.even_out(owner, sizes, full, int(other), held[full] - held[other]) for other in np.argsort(held, kind="stable") if other != full):
                break
        return SlotMap(self.version + 1, tuple(owner.tolist()))

    def grown(self, sizes: np.ndarray) -> SlotMap:
        """The next version with one more shard, which takes slots and gives none."""
        owner, new = np.array(self.shards), max(self.shards) + 1
        fair = sizes.sum() / (new + 1)
        for slot in np.argsort(-sizes, kind="stable"):
            held = np.bincount(owner, sizes, new + 1)
            if held[owner[slot]] - sizes[slot] >= fair and held[new] + sizes[slot] <= fair:
                owner[slot] = new
        return SlotMap(self.version + 1, tuple(owner.tolist()))

    @staticmethod
    def even_out(owner: np.ndarray, sizes: np.ndarray, full: int, other: int, gap: float) -> bool:
        """Move or swap so that ``gap`` shrinks the most; False if nothing shrinks it."""
        ours = np.flatnonzero((owner == full) & (sizes > 0))
        theirs = np.flatnonzero(owner == other)
        theirs = theirs[np.argsort(sizes[theirs], kind="stable")]
        # Slot ``-1`` stands for taking nothing back.
        given = np.concatenate([[-1], theirs])
        given_sizes = np.concatenate([[0], sizes[theirs]])
        if not len(ours) or gap <= 0:
            return False
        order = np.argsort(given_sizes, kind="stable")
        given, given_sizes = given[order], given_sizes[order]
        at = np.clip(np.searchsorted(given_sizes, sizes[ours] - gap / 2), 1, len(given)) - 1
        options = [(abs(gap - 2 * (sizes[ours] - given_sizes[place])), place) for place in (at, np.minimum(at + 1, len(given) - 1))]
        left, place = min(((left.min(), (int(ours[left.argmin()]), int(given[place[left.argmin()]]))) for left, place in options), key=lambda x: x[0])
        if left >= gap:
            return False
        owner[place[0]] = other
        if place[1] >= 0:
            owner[place[1]] = full
        return True


def save_map(spark: SparkSession, path: str, slot_map: SlotMap) -> None:
    """Add one version to the table of maps at ``path``; earlier versions stay readable."""
    rows = [(slot_map.version, slot, shard) for slot, shard in enumerate(slot_map.shards)]
    spark.createDataFrame(rows, "version int, slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """One version of the map, by default the newest."""
    table = spark.read.parquet(path)
    version = version or table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).orderBy("slot").collect()  # one row per slot
    return SlotMap(version, tuple(row.shard for row in rows))


def shard_documents(docs: DataFrame, shards: int, path: str, slots: int = SLOTS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    The map is kept at ``path``: its newest version is edited for the sizes found, or an even
    map is if there is none.  A document's size is its UTF-8 bytes plus one, so null and empty
    texts count too.  ``place`` numbers the rows of a shard from 0 without a gap.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), virtual_slot(slots=slots).alias("virtual_slot"),
    ))
    sizes, counts = np.zeros(slots), np.zeros(slots, np.int64)
    for slot, size, count in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():  # one row per slot
        sizes[slot], counts[slot] = size, count
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    known = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    slot_map = (load_map(spark, path) if known else SlotMap.even(shards, slots)).rebalanced(sizes, shards)
    save_map(spark, path, slot_map)
    before, placed = np.zeros(shards, np.int64), []
    for slot, shard in enumerate(slot_map.shards):
        placed.append((slot, shard, int(before[shard])))
        before[shard] += counts[slot]
    table = spark.createDataFrame(placed, "virtual_slot int, shard int, rows_before long")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("within", within).join(F.broadcast(table), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") + F.col("within") - 1).alias("place"), "virtual_slot"
    )
