"""Runs of consecutive views: one row for as long as something holds, not one per view.

A run ``(window_ms, lo, hi)`` covers the views ``lo..hi`` of one window size.  A 30-day window
that moves a day at a time shows the same holding in up to 30 views, but as a single run.  So
metrics are joined and counted on runs, and only a finished result is expanded to views.

Rows are first reduced to one per key and step of the grid by an aggregate, since no view can
end between two steps.  That bounds what any window function below holds for one key by the
number of views, however often the key occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tradegraph.plans.views import Views

RUN = ["window_ms", "lo", "hi"]


def _one_view_time(views: Views) -> bool:
    return views.last_index == 0 and not views.off_grid_end


def row_runs(df: DataFrame, views: Views, ts="ts") -> DataFrame:
    """The runs of views that hold each row."""
    return df.where(views.prefilter(ts)).select(F.inline(views.view_set(ts)), *df.columns)


def latest_runs(df: DataFrame, keys: Sequence[str], views: Views, order: Sequence[str] = ()) -> DataFrame:
    """The runs of views in which each row is its key's latest by ``(ts, *order)``.

    At most one row of a key covers any view.  Rows equal in ``order`` are told apart by their
    other columns, nulls first.
    """
    values = ["ts", *order, *(c for c in df.columns if c not in {"ts", *order, *keys})]
    step = [] if _one_view_time(views) else [views.first_index("ts").alias("_step")]
    last = df.where(views.prefilter("ts")).groupBy(*keys, *step).agg(F.max(F.struct(*values)).alias("_last"))
    runs = views.view_set("_last.ts")
    if step:
        last = last.withColumn("_next", F.lead("_step").over(Window.partitionBy(*keys).orderBy("_step")))
        until = lambda run: F.struct(run["window_ms"].alias("window_ms"), run["lo"].alias("lo"), F.least(run["hi"], F.col("_next") - 1).alias("hi"))
        runs = F.transform(runs, until)
    return last.select(F.inline(runs), *keys, "_last.*").where(F.col("lo") <= F.col("hi"))


def common_runs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join two tables of runs on ``keys`` over the views that both cover."""
    other = right.withColumnsRenamed({"lo": "_lo", "hi": "_hi"})
    joined = left.join(other, [*keys, "window_ms"]).where((F.col("lo") <= F.col("_hi")) & (F.col("_lo") <= F.col("hi")))
    return joined.withColumns({"lo": F.greatest("lo", "_lo"), "hi": F.least("hi", "_hi")}).drop("_lo", "_hi")


def count_runs(runs: DataFrame, keys: Sequence[str], views: Views, name: str) -> DataFrame:
    """How many of a key's runs cover each view, as runs over which that number stays the same.

    Every run adds one where it begins and takes one away after its end; running sums of these
    changes give the counts.  Views that no run covers are left out.
    """
    if _one_view_time(views):
        return runs.groupBy(*RUN, *keys).agg(F.count(F.lit(1)).alias(name))
    ends = F.array(
        F.struct(F.col("lo").alias("lo"), F.lit(1).cast("long").alias("_change")),
        F.struct((F.col("hi") + 1).alias("lo"), F.lit(-1).cast("long").alias("_change")),
    )
    changes = (
        runs.select("window_ms", *keys, F.inline(ends))
        .groupBy("window_ms", *keys, "lo")
        .agg(F.sum("_change").alias("_change"))
        .where(F.col("_change") != 0)
    )
    in_order = Window.partitionBy("window_ms", *keys).orderBy("lo")
    return changes.select(
        "window_ms", "lo", (F.lead("lo").over(in_order) - 1).alias("hi"), *keys, F.sum("_change").over(in_order).alias(name)
    ).where(F.col(name) > 0)


def expand_runs(runs: DataFrame, views: Views) -> DataFrame:
    """One row per run and view it covers, with ``view_ts`` and ``window_ms`` first."""
    others = [c for c in runs.columns if c not in RUN]
    if _one_view_time(views):
        return runs.select(views.index_time(F.col("lo")).alias("view_ts"), "window_ms", *others)
    indexed = runs.select("window_ms", F.explode(F.sequence("lo", "hi")).alias("_k"), *others)
    return indexed.select(views.index_time(F.col("_k")).alias("view_ts"), "window_ms", *others)


def values_per_view(runs: DataFrame, value: str, views: Views, name: str = "rows") -> DataFrame:
    """How many runs carry each value in each view: a histogram per view, without expanding the runs."""
    return expand_runs(count_runs(runs, [value], views, name), views)
