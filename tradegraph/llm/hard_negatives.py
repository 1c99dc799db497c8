"""Hard negatives for contrastive training: near rows of another label, within a band of scores.

The vectors lie in Parquet in the order of a Hilbert curve, so neighbours on disk are
neighbours in space.  Each block of rows has a zone map: the least and the greatest value of
every dimension.  Interval arithmetic on zone maps bounds every score between two blocks
without reading them, and only blocks whose bounds can hold a wanted score are read.

An anchor first finds its positives (its best rows of the same label); each positive's score
opens a window, and the negatives are the best rows of other labels inside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tradegraph.llm.search import EXACT_FLOAT, best_of
from tradegraph.operators.distributions import numbered_in_group
from tradegraph.session import stored

CURVE_BITS = 3
BLOCK_ROWS, ANCHOR_ROWS = 4096, 512


def padded(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists as rows of a matrix, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(column), int(sizes.max()) if len(sizes) else 0), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def hilbert_keys(levels: np.ndarray, bits: int) -> list[bytes]:
    """Each row's place on a Hilbert curve through a grid of 2**bits levels per dimension.

    From the highest bit down, the half that a point lies in decides how the curve turns in the
    cube below it; the turned bits, read dimension by dimension in Gray code, are the place.
    """
    turned = levels.T.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        below = np.uint32((1 << bit) - 1)
        for own in turned:
            upper = (own >> np.uint32(bit)) & np.uint32(1) == 1
            swapped = np.where(upper, 0, (turned[0] ^ own) & below).astype(np.uint32)
            turned[0] ^= np.where(upper, below, swapped).astype(np.uint32)
            own ^= swapped
    planes = np.concatenate([(turned >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)])
    places = np.bitwise_xor.accumulate(planes, axis=0)
    return [row.tobytes() for row in np.packbits(places.T.astype(np.uint8), axis=1)]


def along_curve(vectors: DataFrame) -> DataFrame:
    """``vectors`` in blocks of neighbours, with the anchors in blocks of their own, written as Parquet."""
    low, high = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    length = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = StructType([*vectors.schema.fields, StructField("place", BinaryType())])
    arrow = to_arrow_schema(schema)

    def place(batches):
        for batch in batches:
            own = padded(batch.column("vector"))
            levels = np.zeros((len(own), length), np.int64)
            levels[:, : own.shape[1]] = np.clip((own - float(low)) / (float(high) - low + 1) * 2**CURVE_BITS, 0, 2**CURVE_BITS - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(levels, CURVE_BITS), pa.binary())], schema=arrow)

    # Anchors come once more, for they are both asked and searched.
    both = vectors.mapInArrow(place, schema).withColumn("asked", F.explode(F.when(F.col("is_anchor"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    numbered = numbered_in_group(both, ["asked"], [F.col("place"), F.col("vec_id")])
    size = F.when(F.col("asked"), ANCHOR_ROWS).otherwise(BLOCK_ROWS)
    return stored(numbered.select("asked", F.floor((F.col("position") - 1) / size).alias("block"), "vec_id", "label", "vector"), "curve")


def zone_maps(table: DataFrame) -> DataFrame:
    """The least and the greatest value of each dimension in every block."""
    schema = StructType([*(table.schema[name] for name in ("asked", "block")), StructField("low", ArrayType(LongType())), StructField("high", ArrayType(LongType()))])
    arrow = to_arrow_schema(schema)

    def zone(key: tuple, rows: pa.Table) -> pa.Table:
        values = padded(rows["vector"])
        return pa.Table.from_pylist([{"asked": key[0].as_py(), "block": key[1].as_py(), "low": values.min(axis=0).tolist(), "high": values.max(axis=0).tolist()}], schema=arrow)

    return table.groupBy("asked", "block").applyInArrow(zone, schema)


def block_pairs(zones: DataFrame) -> DataFrame:
    """Every anchor block with every block, and the bounds of the inner products between them."""
    blocks = zones.where("not asked").count()
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long")))
    anchors = zones.where("asked").select(F.col("block").alias("anchor_block"), F.struct("low", "high").alias("anchor"), other.alias("block"))
    pairs = anchors.join(zones.where("not asked").select("block", "low", "high"), "block")
    by_dimension = lambda pick: F.aggregate(
        F.zip_with(
            F.zip_with("anchor.low", "anchor.high", lambda low, high: F.struct(low.alias("low"), high.alias("high"))),
            F.zip_with("low", "high", lambda low, high: F.struct(low.alias("low"), high.alias("high"))),
            lambda a, b: F.coalesce(pick(*(a[x] * b[y] for x in ("low", "high") for y in ("low", "high"))), F.lit(0).cast("long")),
        ),
        F.lit(0).cast("long"), lambda total, value: total + value,
    )
    return pairs.select("anchor_block", "block", by_dimension(F.least).alias("lower"), by_dimension(F.greatest).alias("upper"))


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all rows."""
    length = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :length], rows[:, :length]
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0))
    if largest * max(length, 1) < EXACT_FLOAT:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)  # exact, and much faster
    return anchors @ rows.T


def read_blocks(table: DataFrame, anchors: DataFrame, pairs: DataFrame, schema: StructType, pick) -> DataFrame:
    """Run ``pick(anchor row, scores, rows' ids, rows' labels)`` for every anchor in each pair of blocks.

    ``anchors`` holds the anchors' rows and what else ``pick`` needs in ``wanted``.
    """
    rows = table.where("not asked").join(pairs, "block").select("anchor_block", "block", "vec_id", "label", "vector", F.lit(None).cast(anchors.schema["wanted"].dataType).alias("wanted"), F.lit(False).alias("asked"))
    asked = anchors.join(pairs, "anchor_block").select("anchor_block", "block", "vec_id", "label", "vector", "wanted", F.lit(True).alias("asked"))
    arrow = to_arrow_schema(schema)

    def search(group: pa.Table) -> pa.Table:
        asked = group["asked"].combine_chunks()
        anchors, rows = group.filter(asked), group.filter(pa.compute.invert(asked))
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        found = []
        for row, scores in zip(anchors.select(["vec_id", "label", "wanted"]).to_pylist(), inner_products(padded(anchors["vector"]), padded(rows["vector"]))):
            found += pick(row, scores, ids, labels)
        return pa.Table.from_pydict(dict(zip(schema.names, zip(*found))) if found else {name: [] for name in schema.names}, schema=arrow)

    return rows.union(asked).groupBy("anchor_block", "block").applyInArrow(search, schema)


def best_positives(table: DataFrame, pairs: DataFrame, count: int) -> DataFrame:
    """The ``count`` best other rows of each anchor's label.

    The most promising block of each anchor block is read first; its scores show which of the
    other blocks can still hold a better row.
    """
    schema = StructType([StructField(name, LongType()) for name in ("anchor_block", "anchor_id", "positive_id", "positive_score")])
    anchors = table.where("asked").select(F.col("block").alias("anchor_block"), "vec_id", "label", "vector", F.col("block").alias("wanted"))

    def pick(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        best = same[best_of(scores[same], ids[same], count)]
        return [(anchor["wanted"], anchor["vec_id"], int(ids[row]), int(scores[row])) for row in best]

    order = F.row_number().over(Window.partitionBy("anchor_block").orderBy(F.desc("upper"), "block"))
    ordered = pairs.withColumn("order", order)
    first = stored(read_blocks(table, anchors, ordered.where(F.col("order") == 1), schema, pick), "positives")
    # An anchor without enough positives yet makes its whole block read on.
    enough = first.groupBy("anchor_block", "anchor_id").agg(F.count("*").alias("found"), F.min("positive_score").alias("least")).where(F.col("found") == count)
    full = table.where("asked").groupBy(F.col("block").alias("anchor_block")).agg(F.count("*").alias("anchors"))
    floors = enough.groupBy("anchor_block").agg(F.count("*").alias("anchors"), F.min("least").alias("least")).join(full, ["anchor_block", "anchors"])
    others = ordered.where(F.col("order") > 1).join(floors.select("anchor_block", "least"), "anchor_block", "left").where("least is null or upper >= least")
    rest = read_blocks(table, anchors, others, schema, pick)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    return first.union(rest).withColumn("place", place).where(F.col("place") <= count).drop("place")


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within the positive's window.

    ``vectors`` has ``vec_id``, an integer ``label`` and an integer array ``vector``; ``anchors``
    is the SQL condition on ``vec_id`` that makes a row an anchor.  A score is an inner product,
    and a negative's lies between ``low_percent`` and ``high_percent`` of the positive's.  Ties
    go to the smaller id.  Rows with a null take no part, of rows sharing an id the least
    counts, and shorter vectors are filled up with zeros.
    """
    rows = vectors.where("vec_id is not null and label is not null and vector is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    rows = rows.agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"))).alias("row"))
    table = along_curve(rows.select("vec_id", "row.*", F.expr(f"coalesce({anchors}, false)").alias("is_anchor")))
    pairs = stored(block_pairs(stored(zone_maps(table), "zones")), "block-pairs")
    found = stored(best_positives(table, pairs, positives), "positives")

    # Windows in whole scores; a negative positive score leaves an empty one.
    window = F.struct("positive_id", "positive_score", F.ceil(F.col("positive_score") * low_percent / 100).alias("from"), F.floor(F.col("positive_score") * high_percent / 100).alias("to"))
    wanted = found.withColumn("window", window).where("window.from <= window.to")
    reach = wanted.groupBy("anchor_block").agg(F.min("window.from").alias("from"), F.max("window.to").alias("to"))
    read = pairs.join(reach, "anchor_block").where("upper >= from and lower <= to")
    wanted = wanted.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("window").alias("wanted"))  # at most ``positives``
    asked = table.where("asked").select(F.col("block").alias("anchor_block"), "vec_id", "label", "vector").join(wanted, "vec_id")
    schema = StructType([StructField(name, LongType()) for name in ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")])

    def pick(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        other, found = np.flatnonzero(labels != anchor["label"]), []
        for window in anchor["wanted"]:
            inside = other[(scores[other] >= window["from"]) & (scores[other] <= window["to"])]
            best = inside[best_of(scores[inside], ids[inside], negatives)]
            found += [(anchor["vec_id"], window["positive_id"], int(ids[row]), window["positive_score"], int(scores[row])) for row in best]
        return found

    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = read_blocks(table, asked, read, schema, pick).withColumn("rank", place).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
