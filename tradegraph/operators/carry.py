"""Carry known values along ordered rows without putting one group into one task.

A window over a group sorts all its rows in a single task, which a group with a third of all
rows would block.  Here the rows are range-partitioned on group and order, so a large group
fills many tasks.  Each task carries values along its own rows; what enters it from the tasks
before is one value for the one group that continues, a table no longer than the number of
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradegraph.session import stored


def carry(rows: DataFrame, groups: list[str], order: list[str], value: Column, ahead: bool = False, own: bool = True) -> DataFrame:
    """Add ``carried``: the latest known ``value`` up to each row of its group, null if none.

    ``carried`` is a struct of the ``order`` columns of the row it comes from and its ``value``.
    With ``ahead`` it is the next known value instead.  With ``own`` a row's own value and those
    of rows equal in ``order`` count, of which the greatest is taken (the least with ``ahead``);
    without it only the other rows do, and ``order`` must be total.  Null groups are groups.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nearest = F.min if ahead else F.max
    known = F.when(value.isNotNull(), F.struct(*order, value.alias("value")))
    ranged = rows.withColumn("_known", known).repartitionByRange(parts, *groups, *order)
    ranged = stored(ranged.withColumn("_part", F.spark_partition_id()), "carry")

    towards = lambda name: F.desc(name) if ahead else F.asc(name)
    along = Window.partitionBy("_part", *groups).orderBy(*[towards(name) for name in order])
    if not own:
        along = along.rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*groups).orderBy(towards("_part")).rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy("_part", *groups).agg(nearest("_known").alias("_known"))
    entering = pieces.select(
        F.col("_part").alias("_into"), F.struct(F.lit(0).alias("_"), *groups).alias("_group"), nearest("_known").over(before).alias("_entering")
    ).where("_entering is not null")
    same = (F.col("_part") == F.col("_into")) & (F.struct(F.lit(0).alias("_"), *groups) == F.col("_group"))
    found = ranged.withColumn("carried", nearest("_known").over(along)).join(F.broadcast(entering), same, "left")
    return found.withColumn("carried", F.coalesce("carried", "_entering")).drop("_known", "_part", "_into", "_group", "_entering")
