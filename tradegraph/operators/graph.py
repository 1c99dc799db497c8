"""The temporal trade network as tables.

Each sale of an asset from a seller to a buyer makes a buyer-to-seller trade edge and two
ownership events at the sale's time: the buyer acquires the asset (step 0), then the seller
releases it (step 1).  Only the named seller releases, so when an asset changes hands off
the ledger the earlier buyer keeps holding it and an asset can have several holders.

What changes hands stays the same over many views, so holdings and latest sales are computed
as runs of views and expanded last (see :mod:`tradegraph.plans.runs`).
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

from tradegraph.functions.time import ts_literal, utc_date
from tradegraph.operators.distributions import lag_in_order, numbered_in_group
from tradegraph.plans.runs import RUN, expand_runs, latest_runs
from tradegraph.plans.views import VIEW_KEY, VIEWS_COL, Views, assign_views, expand_intervals, explode_views, with_view_set

EVENT_ORDER = ["ts", "seq", "step"]


def asset_vertices(ledger: DataFrame) -> DataFrame:
    """One row per asset: collection and category of its earliest sale, that sale's time, sales."""
    # Ties in (ts, seq) are repeated deliveries; ordering them by their values too keeps
    # the result deterministic when copies disagree.
    first = F.min(F.struct("ts", "seq", "collection", "category"))
    return ledger.groupBy("asset").agg(first.alias("f"), F.count(F.lit(1)).alias("sales")).select(
        "asset",
        F.col("f.collection").alias("collection"),
        F.col("f.category").alias("category"),
        F.col("f.ts").alias("first_ts"),
        "sales",
    )


def trader_appearances(ledger: DataFrame) -> DataFrame:
    """Two rows per sale, the seller's (role 0) before the buyer's (role 1)."""
    return ledger.select(
        F.inline(
            F.array(
                F.struct(F.col("seller").alias("trader"), F.col("seller_username").alias("username"), "ts", "seq", F.lit(0).alias("role")),
                F.struct(F.col("buyer").alias("trader"), F.col("buyer_username").alias("username"), "ts", "seq", F.lit(1).alias("role")),
            )
        )
    )


def trader_vertices(ledger: DataFrame) -> DataFrame:
    """One row per address: the username on its earliest appearance and that time."""
    # copies of one sale that disagree on the username are ordered by it, nulls first
    first = F.min(F.struct("ts", "seq", "role", "username"))
    return trader_appearances(ledger).groupBy("trader").agg(first.alias("f")).select(
        "trader", F.col("f.username").alias("username"), F.col("f.ts").alias("first_ts")
    )


def trade_edges(ledger: DataFrame, views: Views) -> DataFrame:
    """Distinct buyer-to-seller edges per view with their sale count and first and last times."""
    return (
        assign_views(ledger.select("ts", "buyer", "seller"), views)
        .groupBy(*VIEW_KEY, "buyer", "seller")
        .agg(F.count(F.lit(1)).alias("trades"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def ownership_events(ledger: DataFrame) -> DataFrame:
    """Two events per sale: the buyer acquires (step 0, held), then the seller releases (step 1)."""
    return ledger.select(
        F.inline(
            F.array(
                F.struct("seq", "ts", "asset", F.col("buyer").alias("trader"), F.lit(0).alias("step"), F.lit(True).alias("held")),
                F.struct("seq", "ts", "asset", F.col("seller").alias("trader"), F.lit(1).alias("step"), F.lit(False).alias("held")),
            )
        )
    )


def ownership_intervals(ledger: DataFrame) -> DataFrame:
    """Holding intervals: each acquire lasts until the same trader's next event on the asset.

    Columns ``trader, asset, seq, valid_from, valid_to, run_start``.  ``valid_to`` is null for
    a holding still open; ``run_start`` is the time of the first acquire since the trader's
    last release of the asset, which is when the current holding began.
    """
    events = ownership_events(ledger)
    pair = Window.partitionBy("trader", "asset")
    ordered = pair.orderBy(*EVENT_ORDER)
    with_next = events.withColumn("valid_to", F.lead("ts").over(ordered)).withColumn(
        "releases", F.sum(F.col("step")).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    run = Window.partitionBy("trader", "asset", "releases")
    return (
        with_next.withColumn("run_start", F.min(F.when(F.col("step") == 0, F.col("ts"))).over(run))
        .where(F.col("step") == 0)
        .select("trader", "asset", "seq", F.col("ts").alias("valid_from"), "valid_to", "run_start")
    )


def asset_history(ledger: DataFrame) -> DataFrame:
    """Ordered sale history per asset with the previous buyer and broken chains.

    Positions and previous buyers come from range-partitioned rows, so an asset traded
    very often is spread over many tasks instead of one window partition.
    """
    sales = ledger.select("asset", "seq", "ts", "seller", "buyer", "price_usd")
    ordered = lag_in_order(sales, ["asset"], [F.col("ts"), F.col("seq")], "buyer")
    return ordered.select(
        "asset",
        "position",
        "seq",
        "ts",
        "seller",
        "buyer",
        "price_usd",
        F.col("previous_value").alias("previous_buyer"),
        (F.col("previous_value").isNotNull() & (F.col("previous_value") != F.col("seller"))).alias("chain_broken"),
    )


def trader_history(ledger: DataFrame) -> DataFrame:
    """Each trader's sales in order, as buyer ('bought') or seller ('sold').

    Events are ordered by (ts, seq) with the purchase first within one sale, so a
    self-trade gives two consecutive rows.  Positions are numbered per trader over
    range-partitioned rows, so a very active address is spread over many tasks.
    """
    events = ledger.select(
        "seq",
        "ts",
        "asset",
        "price_usd",
        F.inline(
            F.array(
                F.struct(F.col("buyer").alias("trader"), F.lit(0).alias("step"), F.lit("bought").alias("role")),
                F.struct(F.col("seller").alias("trader"), F.lit(1).alias("step"), F.lit("sold").alias("role")),
            )
        ),
    )
    numbered = numbered_in_group(events, ["trader"], [F.col("ts"), F.col("seq"), F.col("step")])
    return numbered.select("trader", "position", "seq", "ts", "asset", "role", "price_usd")


def _cumulative_range(views: Views) -> bool:
    """Range views with a whole-history window: every later view holds every earlier row."""
    return not views.is_point and any(w == timedelta(0) for w in views.windows)


def _split_cumulative(views: Views) -> tuple[Views, Views | None]:
    """The whole-history windows of a range, and the remaining windows if any."""
    rest = tuple(w for w in views.windows if w != timedelta(0))
    cumulative = replace(views, windows=(timedelta(0),))
    return cumulative, (replace(views, windows=rest) if rest else None)


def _bounded(ledger: DataFrame, views: Views, lower_too: bool) -> DataFrame:
    lower, upper = views.bounds()
    rows = ledger.where(F.col("ts") <= ts_literal(upper))
    if lower_too and lower is not None:
        rows = rows.where(F.col("ts") > ts_literal(lower))
    return rows


def _interval_holdings(ledger: DataFrame, views: Views) -> DataFrame:
    """Holdings from intervals: each acquire is live until the trader's next event on the asset."""
    events = _bounded(ledger, views, lower_too=not any(w == timedelta(0) for w in views.windows))
    return expand_intervals(ownership_intervals(events), views).select(
        *VIEW_KEY, "trader", "asset", F.col("run_start").alias("acquired_ts")
    )


def held_runs(ledger: DataFrame, views: Views) -> DataFrame:
    """Live (trader, asset) ownership as runs of views: ``window_ms, lo, hi, trader, asset``.

    A trader holds an asset in a view when the trader's last event on it inside the view is
    an acquire.
    """
    last = latest_runs(ownership_events(ledger).drop("held"), ["trader", "asset"], views, ["seq", "step"])
    return last.where(F.col("step") == 0).select(*RUN, "trader", "asset")


def held_pairs(ledger: DataFrame, views: Views) -> DataFrame:
    """Live (trader, asset) ownership per view: ``view_ts, window_ms, trader, asset``."""
    return expand_runs(held_runs(ledger, views), views)


def holdings(ledger: DataFrame, views: Views) -> DataFrame:
    """Live ownership per view with ``acquired_ts``, when the current holding began: the
    first acquire after the trader's last release of the asset inside the view.

    Views that hold all history up to their time (point views and whole-history windows)
    read it from the intervals.  A trailing window can cut a run of acquires, so for those
    the last release and the first later acquire are aggregated per view.
    """
    cumulative, rest = _split_cumulative(views)
    if views.is_point or rest is None:
        return _interval_holdings(ledger, views)
    windowed = _windowed_holdings(ledger, rest)
    if any(w == timedelta(0) for w in views.windows):
        return _interval_holdings(ledger, cumulative).unionByName(windowed)
    return windowed


def _windowed_holdings(ledger: DataFrame, views: Views) -> DataFrame:
    events = ownership_events(_bounded(ledger, views, lower_too=True))
    pair = ["trader", "asset"]
    order = F.struct("ts", "seq", "step")
    release = F.when(F.col("step") == 1, F.struct("ts", "seq"))
    tagged = with_view_set(events, views)
    pre = tagged.groupBy(VIEWS_COL, *pair).agg(F.max(order).alias("last"), F.max(release).alias("released"))
    held = (
        explode_views(pre, views)
        .groupBy(*VIEW_KEY, *pair)
        .agg(F.max("last").alias("last"), F.max("released").alias("released"))
        .where(F.col("last.step") == 0)
    )
    acquires = explode_views(tagged.where(F.col("step") == 0).select(VIEWS_COL, *pair, "ts", "seq"), views)
    return (
        acquires.join(held.select(*VIEW_KEY, *pair, "released"), [*VIEW_KEY, *pair])
        .where(F.col("released").isNull() | (F.struct("ts", "seq") > F.col("released")))
        .groupBy(*VIEW_KEY, *pair)
        .agg(F.min("ts").alias("acquired_ts"))
    )


def latest_sales(ledger: DataFrame, views: Views) -> DataFrame:
    """Per view, each asset sold in it with its latest sale there by (ts, seq).

    Columns: view key, ``asset``, ``seq``, ``ts``, ``seller``, ``buyer``, ``price_usd``,
    ``first_collection``, ``first_category``.  The first collection and category come from the
    whole history, the latest sale only from sales that some view holds.
    """
    first = asset_vertices(_bounded(ledger, views, lower_too=False)).select(
        "asset", F.col("collection").alias("first_collection"), F.col("category").alias("first_category")
    )
    columns = ["seq", "ts", "seller", "buyer", "price_usd"]
    latest = latest_runs(ledger.select("asset", "ts", "seq", "seller", "buyer", "price_usd"), ["asset"], views, ["seq"])
    named = latest.join(first, "asset").select(*RUN, "asset", *columns, "first_collection", "first_category")
    return expand_runs(named, views)


def sales_with_dates(ledger: DataFrame) -> DataFrame:
    """The ledger with the UTC ``date`` of each sale."""
    return ledger.withColumn("date", utc_date("ts"))
