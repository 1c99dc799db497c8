"""Distributions of prices and metrics: tail probabilities, summaries, orderings.

Every "CDF" of this domain is a tail probability P(X >= x): the share of a group's rows
whose value is at least this row's value, equal for ties.  It is computed from a histogram
of (group, value) counts rather than a window over raw rows, so a group with a hot value is
one histogram row.  Nearly unique values (prices) are split into order-preserving ranges,
by a monotone bucket function or by range partitioning; exact running counts inside each
range plus the counts of all higher ranges give exact tail counts without a single-task
global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradegraph.functions.numeric import ratio_half_up
from tradegraph.session import checkpoint_root, stored

TAIL = "tail_rows"
GROUP_ROWS = "group_rows"
GROUP_SUM = "group_sum"


def value_histogram(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Rows per (group, value); null values are left out."""
    return df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("rows"))


def log_bucket(value: Column, per_doubling: int = 8) -> Column:
    """A monotone bucket of a number on a log scale: about ``per_doubling`` buckets per
    doubling, negative values mirrored below zero.  For amounts in cents a bucket spans
    about 9% of its value, so it holds few distinct cent amounts."""
    v = value.cast("double")
    up = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(per_doubling)).cast("long")
    return F.when(v >= 0, up).otherwise(F.lit(-1) - up)


def histogram_tails(hist: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """The columns of :func:`tail_counts` from a histogram with few distinct values per group."""
    group_w = Window.partitionBy(*groups)
    running = group_w.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select(
        *groups,
        value,
        "rows",
        F.sum("rows").over(running).alias(TAIL),
        F.sum("rows").over(group_w).alias(GROUP_ROWS),
        F.sum(F.col("rows") * F.col(value)).over(group_w).alias(GROUP_SUM),
    )


def tail_counts(
    df: DataFrame, value: str, groups: Sequence[str] = (), spread: bool = False, bucket=None
) -> DataFrame:
    """Per (group, value): ``tail_rows`` with a value >= it, the group's ``group_rows`` and
    ``group_sum`` (the sum of its values).

    With ``bucket``, a monotone function of the value (such as :func:`log_bucket`), each
    group's histogram is split into value ranges: exact running counts within a range plus
    the counts of all higher ranges of the group give the tail counts.

    With ``spread``, for nearly unique values, the histogram is range-partitioned on
    (group, value descending) and checkpointed, so Spark's sampled range bounds split
    even a single group over many tasks; each task keeps exact running counts and small
    per-task totals give every task its offset.  Without it, each group's histogram is
    ordered in one task, which suits metrics with few distinct values.
    """
    groups = list(groups)
    hist = value_histogram(df, value, groups)
    if bucket is not None:
        return _bucketed_tails(hist, value, groups, bucket)
    if not spread:
        return histogram_tails(hist, value, groups)
    group_w = Window.partitionBy(*groups)
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        hist.repartitionByRange(parts, *[F.col(g) for g in groups], F.col(value).desc())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_part", *groups).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("rows").over(local_w))
    pieces = ranged.groupBy("_part", *groups).agg(F.sum("rows").alias("_piece_rows"), F.sum(F.col("rows") * F.col(value)).alias("_piece_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "_part",
        *groups,
        F.coalesce(F.sum("_piece_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_piece_rows").over(group_w).alias(GROUP_ROWS),
        F.sum("_piece_sum").over(group_w).alias(GROUP_SUM),
    )
    return local.join(offsets, ["_part", *groups]).select(
        *groups, value, "rows", (F.col("_offset") + F.col("_local")).alias(TAIL), GROUP_ROWS, GROUP_SUM
    )


def _bucketed_tails(hist: DataFrame, value: str, groups: list[str], bucket) -> DataFrame:
    keyed = hist.withColumn("_bucket", bucket(F.col(value)))
    pieces = keyed.groupBy(*groups, "_bucket").agg(F.sum("rows").alias("_piece_rows"), F.sum(F.col("rows") * F.col(value)).alias("_piece_sum"))
    group_w = Window.partitionBy(*groups)
    higher = Window.partitionBy(*groups).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        *groups,
        "_bucket",
        F.coalesce(F.sum("_piece_rows").over(higher), F.lit(0)).alias("_offset"),
        F.sum("_piece_rows").over(group_w).alias(GROUP_ROWS),
        F.sum("_piece_sum").over(group_w).alias(GROUP_SUM),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return keyed.join(offsets, [*groups, "_bucket"]).select(
        *groups, value, "rows", (F.col("_offset") + F.sum("rows").over(within)).alias(TAIL), GROUP_ROWS, GROUP_SUM
    )


def with_tail_probability(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    digits: int | None = 2,
    name: str = "cumulative_probability",
    spread: bool = False,
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Each row with its tail probability in its group, rounded half up to ``digits``.

    A metric has few distinct values, and most rows may share one of them.  So the table of
    probabilities is stored first: Spark then knows its size and, if it is small, sends it to
    the rows instead of shuffling the rows by their value.  ``histogram`` (groups, value and
    ``rows``) saves counting the rows where the caller has their counts already.
    """
    tails = tail_counts(df, value, groups, spread) if histogram is None else histogram_tails(histogram, value, groups)
    counts = tails.drop("rows")
    prob = F.col(TAIL) / F.col(GROUP_ROWS) if digits is None else ratio_half_up(F.col(TAIL), F.col(GROUP_ROWS), digits)
    counts = counts.select(*groups, value, prob.alias(name), F.col(GROUP_SUM).alias(f"{name}_group_sum"))
    return df.join(counts if spread else stored(counts, "tails"), [*groups, value], "left")


def summary_stats(df: DataFrame, value: str, groups: Sequence[str], names: dict[str, str]) -> DataFrame:
    """Count, mean, exact median (two middle values averaged) and maximum per group."""
    aggs = {
        "n": F.count(F.col(value)),
        "mean": F.avg(F.col(value)).cast("double"),
        "median": F.median(F.col(value)).cast("double"),
        "max": F.max(F.col(value)),
    }
    return df.groupBy(*groups).agg(*[aggs[k].alias(v) for k, v in names.items()])


def histogram_stats(histogram: DataFrame, value: str, rows: str, groups: Sequence[str], names: dict[str, str]) -> DataFrame:
    """The figures of :func:`summary_stats` from a table of how many rows hold each value.

    ``middle`` is the median as one of the values: the lower of the two middle ones.
    """
    group = Window.partitionBy(*groups)
    counted = histogram.withColumns({"_upto": F.sum(rows).over(group.orderBy(value)), "_n": F.sum(rows).over(group)})
    at = lambda place: F.min(F.when(F.col("_upto") >= place, F.col(value)))
    lower, upper = at(F.ceil(F.col("_n") / 2)), at(F.floor(F.col("_n") / 2) + 1)
    aggs = {
        "n": F.sum(rows),
        "mean": F.sum(F.col(value) * F.col(rows)).cast("double") / F.sum(rows),
        "median": (lower + upper).cast("double") / 2,
        "middle": lower,
        "max": F.max(value),
    }
    return counted.groupBy(*groups).agg(*[aggs[k].alias(v) for k, v in names.items()])


def approx_median_stats(df: DataFrame, value: str, groups: Sequence[str], accuracy: int = 100_000) -> DataFrame:
    """Count, exact mean and an approximate median (an observed value) per group."""
    return df.groupBy(*groups).agg(
        F.count(F.col(value)).alias("edges"),
        F.avg(F.col(value)).cast("double").alias("mean_weight"),
        F.percentile_approx(F.col(value), 0.5, accuracy).cast("long").alias("median_weight"),
    )


def tail_thresholds(hist_tails: DataFrame, value: str, groups: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """Per group and p: the largest value whose unrounded tail probability is at least p."""
    prob = F.col(TAIL) / F.col(GROUP_ROWS)
    agg = hist_tails.groupBy(*groups).agg(
        *[F.max(F.when(prob >= F.lit(p), F.col(value))).alias(f"_p{i}") for i, p in enumerate(probabilities)]
    )
    rows = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(f"_p{i}").alias("threshold")) for i, p in enumerate(probabilities)])
    return agg.select(*groups, F.inline(rows))


def tail_share_at(df: DataFrame, value: str, cutoffs: Sequence[int]) -> DataFrame:
    """Per cutoff: rows, rows at or above it, and the share at or above and below."""
    agg = df.agg(
        F.count(F.lit(1)).alias("traders"),
        *[F.count_if(F.col(value) >= F.lit(c)).alias(f"_c{i}") for i, c in enumerate(cutoffs)],
    )
    rows = F.array(*[F.struct(F.lit(int(c)).cast("long").alias("cutoff"), F.col(f"_c{i}").alias("at_or_above")) for i, c in enumerate(cutoffs)])
    out = agg.select("traders", F.inline(rows))
    share = F.try_divide(F.col("at_or_above").cast("double"), F.col("traders").cast("double"))
    return out.select("cutoff", "traders", "at_or_above", share.alias("share_at_or_above"), (F.lit(1.0) - share).alias("share_below"))


def global_positions(df: DataFrame, order: list[Column], value: str | None = None, partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a total ``order`` without a single-partition window.

    Rows are range-partitioned on the order (which must be total, e.g. ending in a unique
    key) and checkpointed to the shared checkpoint folder so the partition boundaries are
    fixed.  Each partition numbers its own rows; small per-partition counts give offsets.
    With ``value``, also adds ``previous_value`` (the value at position - 1) and
    ``running_sum`` (the sum of values over positions 1..n).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("_part").orderBy(*order)
    cols = [F.row_number().over(local_w).alias("_local"), F.count(F.lit(1)).over(Window.partitionBy("_part")).alias("_rows")]
    if value is not None:
        cols += [
            F.lag(value).over(local_w).alias("_prev"),
            F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
            F.sum(value).over(Window.partitionBy("_part")).alias("_part_sum"),
        ]
    local = ranged.select("*", *cols)
    last = local.where(F.col("_local") == F.col("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")]
    if value is not None:
        offset_cols += [
            F.lag(value).over(Window.orderBy("_part")).alias("_prev_last"),
            F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_sum_offset"),
        ]
    offsets = last.select("_part", *offset_cols)
    out = local.join(F.broadcast(offsets), "_part").withColumn("position", (F.col("_offset") + F.col("_local")).cast("long"))
    if value is not None:
        out = out.withColumn("previous_value", F.when(F.col("_local") == 1, F.col("_prev_last")).otherwise(F.col("_prev"))).withColumn(
            "running_sum", F.col("_sum_offset") + F.col("_run")
        )
    return out.drop("_part", "_local", "_rows", "_prev", "_run", "_part_sum", "_offset", "_prev_last", "_sum_offset")


def weight_concentration(edges: DataFrame, top_n: int = 100, max_probability: float = 0.01) -> DataFrame:
    """Weight on the heaviest ``top_n`` edges and on edges with tail probability <= p."""
    tails = tail_counts(edges, "weight")
    before = Window.orderBy(F.col("weight").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = tails.withColumn("_before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    take = F.least(F.col("rows"), F.greatest(F.lit(top_n) - F.col("_before"), F.lit(0)))
    in_tail = (F.col(TAIL) / F.col(GROUP_ROWS)) <= F.lit(max_probability)
    agg = ranked.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("edges"),
        F.coalesce(F.sum(F.col("rows") * F.col("weight")), F.lit(0)).cast("long").alias("total_weight"),
        F.coalesce(F.sum(take * F.col("weight")), F.lit(0)).cast("long").alias("top_weight"),
        F.coalesce(F.sum(F.when(in_tail, F.col("rows"))), F.lit(0)).cast("long").alias("tail_edges"),
        F.coalesce(F.sum(F.when(in_tail, F.col("rows") * F.col("weight"))), F.lit(0)).cast("long").alias("tail_weight"),
    )
    total = F.col("total_weight").cast("double")
    return agg.select(
        "edges",
        "total_weight",
        "top_weight",
        (F.col("total_weight") - F.col("top_weight")).alias("rest_weight"),
        F.try_divide(F.col("top_weight").cast("double"), total).alias("top_share"),
        "tail_edges",
        "tail_weight",
        F.try_divide(F.col("tail_weight").cast("double"), total).alias("tail_share"),
    )


def lag_in_order(df: DataFrame, partition: list[str], order: list[Column], value: str, partitions: int | None = None) -> DataFrame:
    """``previous_value`` (the value of the preceding row of the same group in ``order``)
    and ``position`` (1, 2, ... within the group).

    As :func:`global_positions`, rows are range-partitioned on the group and a total order
    and checkpointed, so a large group is spread over many tasks; the first row of a group
    in each range partition takes the last row of the previous range partition when that
    row belongs to the same group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full = [F.col(c) for c in partition] + list(order)
    ranged = df.repartitionByRange(parts, *full).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    group_w = Window.partitionBy("_part", *partition).orderBy(*order)
    part_w = Window.partitionBy("_part").orderBy(*full)
    local = ranged.select(
        "*",
        F.lag(value).over(group_w).alias("_prev"),
        F.row_number().over(group_w).alias("_in_group"),
        F.row_number().over(part_w).alias("_in_part"),
        F.count(F.lit(1)).over(Window.partitionBy("_part")).alias("_rows"),
    )
    last = local.where(F.col("_in_part") == F.col("_rows")).select(
        "_part", F.struct(*[F.col(c) for c in partition]).alias("_key"), F.col(value).alias("_last")
    )
    carry_w = Window.orderBy("_part")
    carried = last.select("_part", F.lag("_key").over(carry_w).alias("_prev_key"), F.lag("_last").over(carry_w).alias("_prev_last"))
    pieces = ranged.groupBy("_part", *partition).agg(F.count(F.lit(1)).alias("_piece"))
    earlier = Window.partitionBy(*partition).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_part", *partition, F.coalesce(F.sum("_piece").over(earlier), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(carried), "_part").join(offsets, ["_part", *partition])
    same = F.col("_prev_key") == F.struct(*[F.col(c) for c in partition])
    previous = F.when(F.col("_in_group") == 1, F.when(same, F.col("_prev_last"))).otherwise(F.col("_prev"))
    return (
        out.withColumn("previous_value", previous)
        .withColumn("position", (F.col("_offset") + F.col("_in_group")).cast("long"))
        .drop("_part", "_prev", "_in_group", "_in_part", "_rows", "_prev_key", "_prev_last", "_offset")
    )


def numbered_in_group(df: DataFrame, groups: list[str], order: list[Column], partitions: int | None = None) -> DataFrame:
    """``position`` 1, 2, ... within each group in a total ``order``, without one task per group.

    Rows are range-partitioned on (group, order) and checkpointed; each task numbers its
    share of a group and adds the count of that group's rows in earlier tasks.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full = [F.col(g) for g in groups] + list(order)
    ranged = df.repartitionByRange(parts, *full).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order)))
    pieces = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_piece"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_part", *groups, F.coalesce(F.sum("_piece").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, ["_part", *groups])
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def value_frequencies(df: DataFrame, value: str) -> DataFrame:
    """Each distinct value and how many rows hold it."""
    return df.groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
