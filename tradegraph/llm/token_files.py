"""Write a corpus as concatenated token ids with compact document boundaries, and read it.

The table written holds one row per block of whole documents, in document order:

* ``part`` and ``block`` give the order of blocks, ``before`` the ids in earlier blocks of the part;
* ``doc_ids`` names the block's documents;
* ``ends`` is the Elias-Fano code of each document's end within the block;
* ``ids`` holds all ids, little-endian, in ``width`` bytes each.

A reader maps ``ids`` as one array and asks ``ends`` for any document's place in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from tradegraph.llm import elias_fano
from tradegraph.llm.encoding import WordEncoder
from tradegraph.llm.text import SharedFile, key_field, map_columns

BLOCK_IDS = 1_000_000


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, add ``end_id`` to each, and write blocks in ascending doc_id order.

    A null or empty text becomes its end id alone.  Null keys come first; rows that share a
    key are ordered by their text.  A document is never cut, so a block ends with the
    document that fills it.
    """
    vocabulary = SharedFile(docs.sparkSession, tokenizer_file)
    key = key_field(docs)
    schema = StructType([
        StructField("part", IntegerType()), StructField("block", IntegerType()), StructField("before", LongType()),
        StructField("n_ids", LongType()), StructField("width", IntegerType()), StructField("doc_ids", ArrayType(key.dataType)),
        StructField("ends", BinaryType()), StructField("ids", BinaryType()),
    ])
    arrow = to_arrow_schema(schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.build(WordEncoder)
        kind = "<u2" if max(encoder.size - 1, end_id) < 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        keys, coded, size, block, before, part = [], [], 0, 0, 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4").astype(kind)
            ends = elias_fano.encode(np.cumsum([len(one) // 4 for one in coded]))
            row = {"part": part, "block": block, "before": before, "n_ids": size, "width": ids.itemsize, "doc_ids": keys, "ends": ends, "ids": ids.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for part, name, text in zip(*(column.to_pylist() for column in batch.columns)):
                keys.append(name)
                coded.append(encoder.ids(text) + end)
                size += len(coded[-1]) // 4
                if size >= block_ids:
                    yield close()
                    before, block, keys, coded, size = before + size, block + 1, [], [], 0
        if keys:
            yield close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order, "text")
    rows.select(F.spark_partition_id(), "doc_id", "text").mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: its start among all ids, its length and a checksum.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One row per written part, so the running total over all parts is a small window.
    earlier = blocks.groupBy("part").agg(F.sum("n_ids").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("parts_before")
    )
    placed = blocks.join(F.broadcast(earlier), "part").withColumn("first", F.col("parts_before") + F.col("before"))
    key = StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType)
    schema = StructType([key, StructField("start", LongType()), StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())])

    def step(first: pa.Array, width: pa.Array, doc_ids: pa.Array, ends: pa.Array, ids: pa.Array) -> dict:
        out = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
        for begin, size, names, coded, body in zip(first.to_pylist(), width.to_pylist(), doc_ids.to_pylist(), ends, ids):
            bounds = np.concatenate([[0], elias_fano.Offsets(coded.as_py()).all()])
            values = np.frombuffer(body.as_buffer(), f"<u{size}").astype("<u4")
            out["doc_id"] += names
            out["start"] += (bounds[:-1] + begin).tolist()
            out["n_tokens"] += np.diff(bounds).tolist()
            out["ids_crc32"] += [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
        return out

    return map_columns(placed, ["first", "width", "doc_ids", "ends", "ids"], schema, lambda: step)


def read_document_ids(spark: SparkSession, path: str, doc_ids: Collection) -> DataFrame:
    """The ids of some documents, each cut out of its block without decoding the others' places.

    Returns ``doc_id`` and ``ids`` (with the end id), one row for each row written under a wanted
    key; unknown keys give none.  Only blocks that hold a wanted document are handed on.
    """
    blocks = spark.read.parquet(path)
    key = StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType)
    wanted = frozenset(doc_ids)
    schema = StructType([key, StructField("ids", ArrayType(LongType()))])
    keys = F.array(*(F.lit(one) for one in wanted)).cast(ArrayType(key.dataType))

    def step(width: pa.Array, names: pa.Array, ends: pa.Array, ids: pa.Array) -> dict:
        out = {"doc_id": [], "ids": []}
        for size, held, coded, body in zip(width.to_pylist(), names.to_pylist(), ends, ids):
            offsets = elias_fano.Offsets(coded.as_py())
            values = np.frombuffer(body.as_buffer(), f"<u{size}")
            for at, name in enumerate(held):
                if name in wanted:
                    first = offsets.select(at - 1) if at else 0
                    out["doc_id"].append(name)
                    out["ids"].append(values[first : offsets.select(at)].tolist())
        return out

    return map_columns(blocks.where(F.arrays_overlap("doc_ids", keys)), ["width", "doc_ids", "ends", "ids"], schema, lambda: step)
