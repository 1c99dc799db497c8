"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegraph.session import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest reachable id) of every id in a pair (``a``, ``b``).

    Alternates two steps until nothing changes: each id hands its larger neighbours, then its
    smaller ones, to the smallest id it knows.  Every pair ends as (id, smallest id).  Minima
    are combined before the shuffle and joined back; an id with very many neighbours still
    gathers them in one task of that join, unless adaptive execution splits it.  Pairs with a null or twice the same id link nothing.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(pairs.where("a <> b").select(larger, smaller).distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        raised = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("least"))
        joined = raised.join(lowest, "a")
        lowered = joined.select("a", F.col("least").alias("b")).union(joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(lowered.distinct(), "components")
        last, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
