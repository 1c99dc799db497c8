"""Exact top-k search by inner product with a pivot table.

The distance of every vector to a set of pivots is computed once.  By the triangle
inequality, the largest difference between a query's and a candidate's pivot distances is a
lower bound of their distance, which bounds their inner product from above.  Candidates are
scored in order of that bound until none left can enter the best k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType

from tradegraph.session import materialize

EXACT_FLOAT = 2**53
SCORED_AT_ONCE = 1024


def matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def choose_pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """Rows far from each other: each next one is farthest from those before it."""
    chosen, nearest = [], np.full(len(rows), np.inf)
    for _ in range(min(count, len(rows))):
        chosen.append(int(np.argmax(nearest)) if chosen else 0)
        nearest = np.minimum(nearest, np.linalg.norm(rows - rows[chosen[-1]], axis=1))
    return rows[chosen]


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores, of equal scores the smaller ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def search_block(queries: tuple, candidates: tuple, k: int) -> list[tuple[int, int, int]]:
    """(query id, candidate id, score) of each query's best k among the block's candidates."""
    ids, rows, pivots = candidates
    largest = max((float(np.abs(m).max()) if m.size else 0.0 for m in (rows, queries[1])), default=0.0)
    if largest * largest * max(rows.shape[1], 1) < EXACT_FLOAT:
        rows, asked = rows.astype(float), queries[1].astype(float)  # exact, and much faster
    else:
        asked = queries[1]
    norms = np.square(rows.astype(float)).sum(axis=1)
    found = []
    for query_id, query, own_pivots in zip(queries[0], asked, queries[2]):
        apart = np.abs(pivots - own_pivots).max(axis=1).astype(float) if pivots.shape[1] else np.zeros(len(ids))
        own_norm = float(np.square(query.astype(float)).sum())
        rounding = 1e-5 * (1 + norms + own_norm)  # the table holds 32-bit distances
        bound = (norms + own_norm - np.square(apart)) / 2 + rounding
        bound[ids == query_id] = -np.inf
        order = np.argsort(-bound)
        best_ids, best_scores = np.empty(0, ids.dtype), np.empty(0, rows.dtype)
        for start in range(0, len(order), SCORED_AT_ONCE):
            some = order[start : start + SCORED_AT_ONCE]
            if bound[some[0]] == -np.inf or (len(best_scores) == k and bound[some[0]] < best_scores[-1]):
                break
            some = some[bound[some] > -np.inf]
            best_ids, best_scores = np.concatenate([best_ids, ids[some]]), np.concatenate([best_scores, rows[some] @ query])
            keep = best_of(best_scores, best_ids, k)
            best_ids, best_scores = best_ids[keep], best_scores[keep]
        found += [(int(query_id), int(i), int(score)) for i, score in zip(best_ids, best_scores)]
    return found


def exact_top_k(vectors: DataFrame, asked: str, k: int = 20, pivots: int = 24, block_rows: int = 8192, sample_rows: int = 1024) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and an integer array ``vector``; ``asked`` is the SQL condition
    on ``vec_id`` that makes a row a query.  Null ids take no part.  Of rows sharing an id the
    smallest vector counts, and shorter vectors are filled up with zeros.  Ties go to the
    smaller id.  Queries and candidates meet in blocks of bounded size.
    """
    rows = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = materialize(rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>"), F.expr(f"coalesce({asked}, false)").alias("asked")))
    count, queries, length = rows.agg(F.count("*"), F.count_if("asked"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    filled = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector"))))
    sample = filled.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").collect()
    chosen = choose_pivots(np.array([row.vector for row in sample], float).reshape(len(sample), length), pivots)

    table_schema = StructType([*filled.schema.fields, StructField("pivots", ArrayType(FloatType()))])
    table_arrow = to_arrow_schema(table_schema)

    def measure(batches):
        for batch in batches:
            own = matrix(batch.column(1), float) if len(batch) else np.empty((0, length))
            apart = np.stack([np.linalg.norm(own - pivot, axis=1) for pivot in chosen], axis=1) if len(chosen) else np.empty((len(own), 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apart.astype(np.float32)), pa.list_(pa.float32()))], schema=table_arrow)

    table = materialize(filled.mapInArrow(measure, table_schema))
    wide, tall = math.ceil(count / block_rows) or 1, math.ceil(queries / block_rows) or 1
    block = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    candidates = table.select("vec_id", "vector", "pivots", F.lit(False).alias("asked"), block(wide, 1).alias("candidate_block"), every(tall).alias("query_block"))
    questions = table.where("asked").select("vec_id", "vector", "pivots", "asked", every(wide).alias("candidate_block"), block(tall, 2).alias("query_block"))
    schema = StructType([StructField("query_id", LongType()), StructField("vec_id", LongType()), StructField("score", LongType())])
    arrow = to_arrow_schema(schema)

    def search(group: pa.Table) -> pa.Table:
        ids, own, apart = group["vec_id"].to_numpy(), matrix(group["vector"], np.int64), matrix(group["pivots"], np.float32)
        is_query = group["asked"].to_numpy(zero_copy_only=False).astype(bool)
        found = search_block(*((ids[side], own[side], apart[side]) for side in (is_query, ~is_query)), k)
        return pa.Table.from_pydict(dict(zip(schema.names, zip(*found))) if found else {name: [] for name in schema.names}, schema=arrow)

    found = candidates.unionByName(questions).groupBy("candidate_block", "query_block").applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
