"""Trade-network metrics per view: strength, activity, degrees, edge weights, snapshots.

Every function takes the ledger and a :class:`~tradegraph.plans.views.Views` and returns
rows keyed by ``(view_ts, window_ms, ...)``, so point views and range views share one code
path.  Additive measures are pre-aggregated per (trader, date, set of views) before rows
are expanded to views, which keeps the fan-out of long windows off the raw ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tradegraph.functions.numeric import combine_parts, decimal_parts
from tradegraph.functions.time import ts_literal, utc_date
from tradegraph.operators.graph import asset_vertices, held_pairs, held_runs, latest_sales
from tradegraph.plans.runs import RUN, common_runs, count_runs, expand_runs, latest_runs, row_runs
from tradegraph.plans.views import VIEW_KEY, VIEWS_COL, Views, explode_views, with_view_set


def _zero():
    return F.lit(0).cast("decimal(38,18)")


PARTS = ("whole", "nano", "atto")


def _roles(sales: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (sale, role): the buyer's purchase and the seller's sale.

    USD amounts travel as three long parts (see :func:`decimal_parts`); a null price is 0.
    """
    extra = extra or []
    parts = decimal_parts(F.coalesce(F.col("price_usd").cast("decimal(38,18)"), _zero()))
    zero = F.lit(0).cast("long")
    spent = [p.alias(f"spent_{n}") for p, n in zip(parts, PARTS)]
    gained = [p.alias(f"gained_{n}") for p, n in zip(parts, PARTS)]
    no_spent = [zero.alias(f"spent_{n}") for n in PARTS]
    no_gained = [zero.alias(f"gained_{n}") for n in PARTS]
    return sales.select(
        *extra,
        F.inline(
            F.array(
                F.struct(F.col("buyer").alias("trader"), *spent, *no_gained, F.lit(1).alias("purchased"), F.lit(0).alias("sold")),
                F.struct(F.col("seller").alias("trader"), *no_spent, *gained, F.lit(0).alias("purchased"), F.lit(1).alias("sold")),
            )
        ),
    )


MEASURES = [f"{m}_{n}" for m in ("spent", "gained") for n in PARTS] + ["purchased", "sold"]


def views_by_trader(grouped: DataFrame, views: Views) -> DataFrame:
    """One row per view from rows already grouped by trader and set of views.

    The few grouped rows are shuffled by trader before they are repeated for each view, so
    figures per view and trader are found where the rows are made.
    """
    return explode_views(grouped.repartition("trader"), views)


def trader_strength(ledger: DataFrame, views: Views) -> DataFrame:
    """Per view and trader: USD spent and gained, purchases, sales, strength and active days.

    ``strength = purchased + sold`` counts trades; a null price adds 0; a self-trade counts
    once in each role; every ledger row counts.
    """
    sales = with_view_set(ledger.select("ts", "buyer", "seller", "price_usd"), views).withColumn("date", utc_date("ts"))
    per_day = (
        _roles(sales, [VIEWS_COL, "date"])
        .groupBy(VIEWS_COL, "trader", "date")
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )
    totals = views_by_trader(per_day, views).groupBy(*VIEW_KEY, "trader").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.count_distinct("date").alias("activity")
    )
    return totals.select(
        *VIEW_KEY,
        "trader",
        combine_parts(*[F.col(f"spent_{n}") for n in PARTS]).alias("spent"),
        combine_parts(*[F.col(f"gained_{n}") for n in PARTS]).alias("gained"),
        F.col("purchased").cast("long").alias("purchased"),
        F.col("sold").cast("long").alias("sold"),
        (F.col("purchased") + F.col("sold")).cast("long").alias("strength"),
        F.col("activity").cast("long").alias("activity"),
    )


def trade_counts(ledger: DataFrame, views: Views) -> DataFrame:
    """Strength and activity as in :func:`trader_strength`, without reading any price."""
    sales = with_view_set(ledger.select("ts", "buyer", "seller"), views).withColumn("date", utc_date("ts"))
    ends = sales.select(VIEWS_COL, "date", F.explode(F.array("buyer", "seller")).alias("trader"))
    per_day = ends.groupBy(VIEWS_COL, "trader", "date").agg(F.count(F.lit(1)).alias("trades"))
    return views_by_trader(per_day, views).groupBy(*VIEW_KEY, "trader").agg(
        F.sum("trades").cast("long").alias("strength"), F.count_distinct("date").cast("long").alias("activity")
    )


def activity_days(ledger: DataFrame, views: Views) -> DataFrame:
    """Per view and trader: distinct UTC trading days, and the first and last of them."""
    sales = with_view_set(ledger.select("ts", "buyer", "seller"), views).withColumn("date", utc_date("ts"))
    days = sales.select(VIEWS_COL, "date", F.explode(F.array_distinct(F.array("buyer", "seller"))).alias("trader")).distinct()
    return (
        explode_views(days, views)
        .groupBy(*VIEW_KEY, "trader")
        .agg(F.count_distinct("date").alias("activity"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


def pair_runs(ledger: DataFrame, views: Views) -> DataFrame:
    """Buyer-to-seller pairs as runs of views.  A trade counts until the pair's next one takes over."""
    return latest_runs(ledger.select("ts", "buyer", "seller"), ["buyer", "seller"], views).drop("ts")


def view_trade_pairs(ledger: DataFrame, views: Views) -> DataFrame:
    """Distinct buyer-to-seller pairs per view."""
    return expand_runs(pair_runs(ledger, views), views)


def view_traders(ledger: DataFrame, views: Views) -> DataFrame:
    """Distinct traders who bought or sold in each view."""
    ends = ledger.select("ts", F.explode(F.array("buyer", "seller")).alias("trader"))
    return expand_runs(latest_runs(ends, ["trader"], views).drop("ts"), views)


def degree_runs(ledger: DataFrame, views: Views) -> DataFrame:
    """Total degree per trader as runs of views; a partner in both directions counts twice."""
    ends = pair_runs(ledger, views).select(*RUN, F.explode(F.array("buyer", "seller")).alias("trader"))
    return count_runs(ends, ["trader"], views, "total_degree")


def strength_runs(ledger: DataFrame, views: Views) -> DataFrame:
    """Trades per trader as runs of views; a self-trade counts once in each role."""
    ends = ledger.select("ts", F.explode(F.array("buyer", "seller")).alias("trader"))
    return count_runs(row_runs(ends, views), ["trader"], views, "strength")


def trader_degree(ledger: DataFrame, views: Views) -> DataFrame:
    """Per view and trader: distinct buyers from them, distinct sellers to them, and the sum."""
    pairs = view_trade_pairs(ledger, views)
    ends = pairs.select(
        *VIEW_KEY,
        F.inline(
            F.array(
                F.struct(F.col("seller").alias("trader"), F.lit(1).alias("is_in"), F.lit(0).alias("is_out")),
                F.struct(F.col("buyer").alias("trader"), F.lit(0).alias("is_in"), F.lit(1).alias("is_out")),
            )
        ),
    )
    return (
        ends.groupBy(*VIEW_KEY, "trader")
        .agg(F.sum("is_in").cast("long").alias("in_degree"), F.sum("is_out").cast("long").alias("out_degree"))
        .withColumn("total_degree", F.col("in_degree") + F.col("out_degree"))
    )


def holding_degree(ledger: DataFrame, views: Views) -> DataFrame:
    """Per view and trader who traded in it: number of distinct assets held."""
    held = held_pairs(ledger, views).groupBy(*VIEW_KEY, "trader").agg(F.count_distinct("asset").alias("degree"))
    return (
        view_traders(ledger, views)
        .join(held, [*VIEW_KEY, "trader"], "left")
        .select(*VIEW_KEY, "trader", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))
    )


def mixed_degree(ledger: DataFrame, views: Views) -> DataFrame:
    """Degrees in the network of traders and assets together.

    in: distinct buyers from the trader; out: distinct sellers to the trader plus distinct
    assets held; total: distinct neighbours over buyers, sellers and assets.
    """
    pairs = view_trade_pairs(ledger, views)
    trader_ends = pairs.select(
        *VIEW_KEY,
        F.inline(
            F.array(
                F.struct(F.col("seller").alias("trader"), F.col("buyer").alias("neighbour"), F.lit(1).alias("is_in"), F.lit(0).alias("is_out")),
                F.struct(F.col("buyer").alias("trader"), F.col("seller").alias("neighbour"), F.lit(0).alias("is_in"), F.lit(1).alias("is_out")),
            )
        ),
    ).withColumn("kind", F.lit("trader"))
    asset_ends = held_pairs(ledger, views).select(
        *VIEW_KEY, "trader", F.col("asset").alias("neighbour"), F.lit(0).alias("is_in"), F.lit(1).alias("is_out"), F.lit("asset").alias("kind")
    )
    neighbours = (
        trader_ends.unionByName(asset_ends)
        .groupBy(*VIEW_KEY, "trader", "kind", "neighbour")
        .agg(F.max("is_in").alias("is_in"), F.max("is_out").alias("is_out"))
    )
    degrees = neighbours.groupBy(*VIEW_KEY, "trader").agg(
        F.sum("is_in").cast("long").alias("in_degree"),
        F.sum("is_out").cast("long").alias("out_degree"),
        F.count(F.lit(1)).alias("total_degree"),
    )
    return (
        view_traders(ledger, views)
        .join(degrees, [*VIEW_KEY, "trader"], "left")
        .select(
            *VIEW_KEY,
            "trader",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("in_degree", "out_degree", "total_degree")],
        )
    )


def weight_runs(ledger: DataFrame, views: Views) -> DataFrame:
    """Edge weights as runs of views: held assets per (holder, seller of the asset's latest sale)."""
    held = held_runs(ledger, views).withColumnRenamed("trader", "buyer")
    latest = latest_runs(ledger.select("asset", "ts", "seq", "seller"), ["asset"], views, ["seq"]).select(*RUN, "asset", "seller")
    return count_runs(common_runs(held, latest, ["asset"]), ["buyer", "seller"], views, "weight")


def edge_weight(ledger: DataFrame, views: Views) -> DataFrame:
    """Per view: held assets counted per (holder, seller of the asset's latest sale in the view).

    The weight is not a trade count: an earlier holder is paired with the asset's latest
    seller even if the two never traded.
    """
    return expand_runs(weight_runs(ledger, views), views)


def asset_snapshot(ledger: DataFrame, views: Views) -> DataFrame:
    """Per view and asset sold in it: first collection and category, latest price (null as 0)."""
    return latest_sales(ledger, views).select(
        *VIEW_KEY,
        "asset",
        F.col("first_collection").alias("collection"),
        F.col("first_category").alias("category"),
        F.coalesce(F.col("price_usd").cast("decimal(38,18)"), _zero()).alias("price_usd"),
    )


def trader_portfolio(ledger: DataFrame, views: Views) -> DataFrame:
    """Trades per view, trader, role, and the asset's first collection and category."""
    _, upper = views.bounds()
    first = asset_vertices(ledger.where(F.col("ts") <= ts_literal(upper))).select("asset", "collection", "category")
    sales = with_view_set(ledger.select("asset", "ts", "buyer", "seller"), views)
    sales = sales.join(first.withColumnRenamed("asset", "_asset"), F.col("asset").eqNullSafe(F.col("_asset")))
    roles = sales.select(
        VIEWS_COL,
        "collection",
        "category",
        F.inline(F.array(F.struct(F.col("buyer").alias("trader"), F.lit("bought").alias("role")), F.struct(F.col("seller").alias("trader"), F.lit("sold").alias("role")))),
    )
    grouped = roles.groupBy(VIEWS_COL, "trader", "role", "collection", "category").agg(F.count(F.lit(1)).alias("trades"))
    return (
        views_by_trader(grouped, views)
        .groupBy(*VIEW_KEY, "trader", "role", "collection", "category")
        .agg(F.sum("trades").cast("long").alias("trades"))
    )


def portfolio_entry(collection, category, trades):
    """``(collection_category_n)`` with underscores dropped from the collection, then commas
    turned into underscores; a null collection is written as the empty string."""
    name = F.replace(F.coalesce(collection, F.lit("")), F.lit("_"), F.lit(""))
    entry = F.concat(F.lit("("), name, F.lit("_"), F.coalesce(category, F.lit("")), F.lit("_"), trades.cast("string"), F.lit(")"))
    return F.replace(entry, F.lit(","), F.lit("_"))


def portfolio_strings(ledger: DataFrame, views: Views, portfolio: DataFrame | None = None) -> DataFrame:
    """Per view and trader: bought and sold portfolios as sorted ``;``-joined entries."""
    portfolio = portfolio if portfolio is not None else trader_portfolio(ledger, views)
    entries = portfolio.withColumn("entry", portfolio_entry(F.col("collection"), F.col("category"), F.col("trades")))
    joined = entries.groupBy(*VIEW_KEY, "trader").agg(
        F.array_sort(F.collect_list(F.when(F.col("role") == "bought", F.col("entry")))).alias("bought"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "sold", F.col("entry")))).alias("sold"),
    )
    return joined.select(
        *VIEW_KEY,
        "trader",
        F.array_join("bought", ";").alias("purchased_info"),
        F.array_join("sold", ";").alias("sold_info"),
    )
