"""Point views and range views of a timestamped table.

A view is an instant ``view_ts`` with a look-back ``window_ms``.  A point view at ``T``
holds every row with ``ts <= T`` (``window_ms`` 0); a windowed view holds the rows with
``T - w < ts <= T``.  A range of views is the grid ``start, start + step, ...`` up to
``end``, plus ``end`` itself when it is off the grid, each paired with every window.

Rows are assigned to views without a range join: a row at ``ts`` belongs to the grid
indexes ``k`` with ``ts <= start + k * step < ts + w``, an interval computed with integer
arithmetic and expanded with ``sequence``.  Callers that aggregate additive measures first
group rows by their whole set of views (the ``views`` array) and expand afterwards, so a
30-day window does not multiply the raw rows by 30.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, functions as F

from tradegraph.functions.columns import as_column
from tradegraph.functions.time import micros, to_ms, ts_literal, utc

VIEW_KEY = ["view_ts", "window_ms"]
VIEWS_COL = "views"


def _floor_div(a: Column, b: int) -> Column:
    """Floor division of a long column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def _ceil_div(a: Column, b: int) -> Column:
    return -_floor_div(-a, b)


@dataclass(frozen=True)
class Views:
    """A point view or a range of trailing-window views."""

    start: datetime
    end: datetime
    step: timedelta
    windows: tuple[timedelta, ...]

    @classmethod
    def point(cls, at) -> "Views":
        """One whole-history view at ``at`` (window 0)."""
        at = utc(at)
        return cls(at, at, timedelta(days=1), (timedelta(0),))

    @classmethod
    def range(cls, start, end, step: timedelta = timedelta(days=1), windows=(timedelta(days=2),)) -> "Views":
        """Views on the grid from ``start`` to ``end`` by ``step``, one per window size."""
        start, end = utc(start), utc(end)
        if step <= timedelta(0):
            raise ValueError("step must be positive")
        if end < start:
            raise ValueError("end must not precede start")
        windows = tuple(windows)
        if not windows or any(w < timedelta(0) for w in windows):
            raise ValueError("windows must be a non-empty list of non-negative durations")
        return cls(start, end, step, windows)

    @property
    def last_index(self) -> int:
        return (self.end - self.start) // self.step

    @property
    def off_grid_end(self) -> bool:
        return self.start + self.last_index * self.step != self.end

    @property
    def is_point(self) -> bool:
        return self.start == self.end and self.windows == (timedelta(0),)

    def view_times(self) -> list[datetime]:
        times = [self.start + k * self.step for k in range(self.last_index + 1)]
        if self.off_grid_end:
            times.append(self.end)
        return times

    def bounds(self) -> tuple[datetime | None, datetime]:
        """Earliest exclusive and latest inclusive time any view can hold."""
        if any(w == timedelta(0) for w in self.windows):
            return None, self.end
        return self.start - max(self.windows), self.end

    def prefilter(self, ts="ts") -> Column:
        """A predicate keeping rows some view can hold; pushed down to the scan."""
        lower, upper = self.bounds()
        col = as_column(ts)
        cond = col <= ts_literal(upper)
        if lower is not None:
            cond = cond & (col > ts_literal(lower))
        return cond

    def first_index(self, ts="ts") -> Column:
        """The grid index of the first view that ends at or after ``ts``."""
        step_us = self.step // timedelta(microseconds=1)
        return F.greatest(F.lit(0).cast("long"), _ceil_div(F.unix_micros(as_column(ts)) - F.lit(micros(self.start)), step_us))

    def view_set(self, ts="ts") -> Column:
        """The views holding a row at ``ts``: ``array<struct<window_ms, lo, hi>>``.

        ``lo..hi`` is a range of grid indexes, one entry per window with a non-empty range;
        index ``last_index + 1`` stands for an off-grid ``end``.  The compact ranges make a
        cheap grouping key for pre-aggregation before the views are expanded.
        """
        t = F.unix_micros(as_column(ts))
        start_us = micros(self.start)
        step_us = self.step // timedelta(microseconds=1)
        end_us = micros(self.end)
        k_max = self.last_index
        entries = []
        for w in self.windows:
            w_us = w // timedelta(microseconds=1)
            lo = self.first_index(ts)
            if w_us == 0:
                hi = F.lit(k_max).cast("long")
                in_end = t <= F.lit(end_us)
            else:
                hi = F.least(F.lit(k_max).cast("long"), _ceil_div(t + F.lit(w_us - start_us), step_us) - 1)
                in_end = (t <= F.lit(end_us)) & (t > F.lit(end_us - w_us))
            if self.off_grid_end:
                hi = F.when(in_end, F.lit(k_max + 1).cast("long")).otherwise(hi)
            entries.append(F.struct(F.lit(to_ms(w)).cast("long").alias("window_ms"), lo.alias("lo"), hi.alias("hi")))
        return F.filter(F.array(*entries), lambda e: e["lo"] <= e["hi"])

    def index_time(self, k: Column) -> Column:
        """The view time of grid index ``k`` (``last_index + 1`` is the off-grid end)."""
        step_us = self.step // timedelta(microseconds=1)
        grid = F.timestamp_micros(k * F.lit(step_us) + F.lit(micros(self.start)))
        if self.off_grid_end:
            return F.when(k > F.lit(self.last_index), ts_literal(self.end)).otherwise(grid)
        return grid

    def key_columns(self) -> list[Column]:
        """Literal view key for a point view."""
        return [ts_literal(self.end).alias("view_ts"), F.lit(to_ms(self.windows[0])).cast("long").alias("window_ms")]


def with_view_set(df: DataFrame, views: Views, ts="ts") -> DataFrame:
    """Keep rows some view holds and add their ``views`` ranges (see :meth:`Views.view_set`)."""
    return df.where(views.prefilter(ts)).withColumn(VIEWS_COL, views.view_set(ts)).where(F.size(VIEWS_COL) > 0)


def explode_views(df: DataFrame, views: Views) -> DataFrame:
    """One row per (row, view) from a ``views`` column, adding ``view_ts`` and ``window_ms``."""
    others = [c for c in df.columns if c != VIEWS_COL]
    per_window = df.select(F.inline(VIEWS_COL), *others)
    indexed = per_window.select("window_ms", F.explode(F.sequence("lo", "hi")).alias("_k"), *others)
    return indexed.select(views.index_time(F.col("_k")).alias("view_ts"), "window_ms", *others)


def assign_views(df: DataFrame, views: Views, ts="ts") -> DataFrame:
    """One row per (row, view holding it), with ``view_ts`` and ``window_ms`` first."""
    if views.is_point:
        return df.where(views.prefilter(ts)).select(*views.key_columns(), *df.columns)
    return explode_views(with_view_set(df, views, ts), views)


def expand_intervals(df: DataFrame, views: Views, valid_from="valid_from", valid_to="valid_to") -> DataFrame:
    """One row per (interval, view) where the interval is live at the view's end.

    An interval ``[valid_from, valid_to)`` (``valid_to`` null for open-ended) is live in view
    ``(T, w)`` when ``valid_from <= T < valid_to`` and, for ``w > 0``, ``T - w < valid_from``.
    """
    vf = as_column(valid_from)
    vt = as_column(valid_to)
    start_us = micros(views.start)
    step_us = views.step // timedelta(microseconds=1)
    end_us = micros(views.end)
    k_max = views.last_index
    f_us = F.unix_micros(vf)
    t_us = F.unix_micros(vt)
    empty = F.array().cast("array<struct<view_ts:timestamp,window_ms:bigint>>")
    parts = []
    for w in views.windows:
        w_us = w // timedelta(microseconds=1)
        w_ms = to_ms(w)
        lo = F.greatest(F.lit(0).cast("long"), _ceil_div(f_us - F.lit(start_us), step_us))
        # last grid time strictly below valid_to
        hi_to = F.coalesce(_ceil_div(t_us - F.lit(start_us), step_us) - 1, F.lit(k_max).cast("long"))
        hi = F.least(F.lit(k_max).cast("long"), hi_to)
        end_live = (f_us <= F.lit(end_us)) & (vt.isNull() | (t_us > F.lit(end_us)))
        if w_us > 0:
            hi = F.least(hi, _ceil_div(f_us + F.lit(w_us - start_us), step_us) - 1)
            end_live = end_live & (f_us > F.lit(end_us - w_us))
        grid = F.when(
            lo <= hi,
            F.transform(
                F.sequence(lo, hi),
                lambda k: F.struct(
                    F.timestamp_micros(k * F.lit(step_us) + F.lit(start_us)).alias("view_ts"),
                    F.lit(w_ms).cast("long").alias("window_ms"),
                ),
            ),
        ).otherwise(empty)
        if views.off_grid_end:
            extra = F.when(
                end_live, F.array(F.struct(ts_literal(views.end).alias("view_ts"), F.lit(w_ms).cast("long").alias("window_ms")))
            ).otherwise(empty)
            grid = F.concat(grid, extra)
        parts.append(grid)
    arr = parts[0] if len(parts) == 1 else F.concat(*parts)
    others = list(df.columns)
    lower, upper = views.bounds()
    cond = vf <= ts_literal(upper)
    if lower is not None:
        cond = cond & (vf > ts_literal(lower))
    return df.where(cond).select(F.inline(arr), *others)
