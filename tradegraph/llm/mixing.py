"""Mix sources to target weights under one token budget.

Every document belongs to a leaf of a tree (domain, language, source).  The budget flows down
the tree by weight.  What a node cannot fill goes to its siblings in proportion to their
weights, and only what all of them together cannot fill goes to their parent's siblings.  Each
leaf then takes whole passes over its documents and a prefix of one more seeded pass.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradegraph.session import scratch_folder

BUCKET_BITS = 12


def count_words(text: str = "text") -> Column:
    """Words between ASCII white space: the unit of the budget."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def weight_of(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """The weight of each value of a level; values without one weigh 1."""
    named = [part for value, weight in weights.get(level, {}).items() for part in (F.lit(value), F.lit(float(weight)))]
    return F.coalesce(F.create_map(*named)[F.col(level)], F.lit(1.0)) if named else F.lit(1.0)


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: int | None, max_epochs: int) -> DataFrame:
    """The tokens each leaf shall give; ``leaves`` has one row per leaf with its ``tokens``."""
    root = Window.partitionBy(F.lit(0))  # the leaves are counts already
    nodes = leaves.withColumn("budget", F.lit(total).cast("double") if total is not None else F.sum("tokens").over(root).cast("double"))
    for depth, level in enumerate(levels):
        own, parent = Window.partitionBy(*levels[: depth + 1]), levels[:depth] or [F.lit(0)]
        # Nodes of weight 0 take nothing, so what they hold is no room of the nodes above them.
        used = reduce(and_, (weight_of(below, weights) > 0 for below in levels[depth + 1 :]), F.lit(True))
        room = F.sum(F.when(used, F.col("tokens") * max_epochs).otherwise(0)).over(own).cast("double")
        # One row stands for each node: its first leaf.
        first = F.row_number().over(own.orderBy(*levels)) == 1
        nodes = nodes.withColumns({"room": room, "weight": weight_of(level, weights), "first": first})
        nodes = nodes.withColumn("fills_at", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf"))))
        scarce = Window.partitionBy(*parent).orderBy("fills_at", *levels)
        counted = lambda value: F.when(F.col("first"), F.col(value)).otherwise(0.0)
        filled = F.coalesce(F.sum(counted("room")).over(scarce.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum(counted("weight")).over(scarce.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        # If the scarcer nodes give all they have, the others share the rest at this rate.
        nodes = nodes.withColumn("rate", F.when(F.col("first") & (open_weight > 0), (F.col("budget") - filled) / open_weight))
        rate = F.max("rate").over(Window.partitionBy(*parent))
        nodes = nodes.withColumn("budget", F.when(F.col("weight") > 0, F.least("room", F.coalesce(rate, F.lit(0.0)) * F.col("weight"))).otherwise(0.0))
    return nodes.select(*levels, "tokens", F.floor(F.col("budget") + 0.5).alias("budget"))


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    total: int | None = None,
    max_epochs: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Documents chosen to target weights, one row per use, as ``document``, ``path`` and ``epoch``.

    ``levels`` names the tree's levels from the top and how to find each in a row; a null value
    is a node of its own.  ``total`` is in words and defaults to the corpus's own.  No document
    is used more than ``max_epochs`` times.  The document that reaches a leaf's budget is taken
    whole.  Repeated rows count separately but share their fate.
    """
    names = list(levels)
    path = [F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in levels.items()]
    identity = F.xxhash64("doc_id", "text").alias("identity")
    folder = scratch_folder(docs.sparkSession, "mix")
    read = docs.sparkSession.read.parquet

    docs.select(*path, identity, count_words().alias("tokens")).write.parquet(f"{folder}/sizes")
    sizes = read(f"{folder}/sizes")
    goals = budgets(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, weights, total, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1)
    goals = goals.select(*names, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest"))
    goals.write.parquet(f"{folder}/goals")
    goals = read(f"{folder}/goals")  # Spark now knows its size and broadcasts it if small

    # The last pass orders a leaf's rows by a seeded hash.  Sums per range of hashes show in
    # which range the budget ends; only that range is summed place by place.
    place = F.xxhash64("identity", "whole", F.lit(seed))
    bucket = F.shiftright("place", 64 - BUCKET_BITS)
    placed = sizes.join(goals, names).where("rest > 0").withColumn("place", place).withColumn("bucket", bucket)
    sums = placed.groupBy(*names, "bucket", "rest").agg(F.sum("tokens").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy(*names).orderBy("bucket")) - F.col("sum")
    last = sums.withColumn("before", before).where("before < rest and before + sum >= rest").select(*names, "bucket", "before")
    # Repeated rows share a place, so only the rows of earlier places stand before them.
    places = placed.join(last, [*names, "bucket"]).groupBy(*names, "before", "rest", "place").agg(F.sum("tokens").alias("sum"))
    running = F.sum("sum").over(Window.partitionBy(*names).orderBy("place")) - F.col("sum")
    ends = places.withColumn("running", F.col("before") + running).where("running < rest").groupBy(*names).agg(F.max("place").alias("end"))
    goals.join(ends, names, "left").write.parquet(f"{folder}/ends")

    rows = docs.select(F.struct("*").alias("document"), F.struct(*path).alias("path"), *path, identity)
    rows = rows.join(read(f"{folder}/ends"), names)
    uses = F.col("whole") + F.when(place <= F.col("end"), 1).otherwise(0)
    return rows.withColumn("uses", uses).where("uses > 0").select("document", "path", F.explode(F.sequence(F.lit(1), F.col("uses").cast("int"))).alias("epoch"))
