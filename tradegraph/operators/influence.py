"""Structure of the trade network: who is connected, who matters, who trades together.

Steps that repeat until nothing changes work on numbers instead of addresses.  Traders are
numbered in the order of their addresses, so the least number stands for the least address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tradegraph.functions.time import to_ms
from tradegraph.operators.components import connected_components
from tradegraph.operators.distributions import global_positions
from tradegraph.operators.metrics import pair_runs
from tradegraph.plans.views import VIEW_KEY, Views
from tradegraph.session import stored

NUMBER_BITS = 40
DAMPING = 0.85
# Steps planned together before their result is written and checked.
STEPS = 5
SETTLED = 1e-5


def trader_numbers(ledger: DataFrame) -> DataFrame:
    """``trader`` and ``number`` of every buyer and seller, numbered by address."""
    traders = ledger.select(F.explode(F.array("buyer", "seller")).alias("trader")).distinct()
    return stored(global_positions(traders, [F.col("trader")]).select("trader", F.col("position").alias("number")), "numbers")


def with_numbers(ledger: DataFrame, numbers: DataFrame) -> DataFrame:
    """The times of all sales with their buyers and sellers as numbers."""
    sales = ledger.select("ts", "buyer", "seller")
    for side in ("buyer", "seller"):
        named = numbers.select(F.col("trader").alias("_trader"), F.col("number").alias("_number"))
        sales = sales.join(named, F.col(side).eqNullSafe(F.col("_trader"))).withColumn(side, F.col("_number")).drop("_trader", "_number")
    return sales


def trader_components(ledger: DataFrame, views: Views) -> DataFrame:
    """Per view and trader: the least address in the trader's component and the component's size.

    A trader in a view is a single number, the view's in the high bits and the trader's in the low ones.
    """
    numbers = trader_numbers(ledger.where(views.prefilter("ts")))
    windows = F.array(*[F.lit(to_ms(window)).cast("long") for window in views.windows])
    runs = pair_runs(with_numbers(ledger.where(views.prefilter("ts")), numbers), views)
    pairs = runs.select(F.explode(F.sequence("lo", "hi")).alias("view"), F.array_position(windows, F.col("window_ms")).alias("window"), "buyer", "seller")
    view = F.shiftleft(F.col("view") * len(views.windows) + F.col("window") - 1, NUMBER_BITS)
    pairs = stored(pairs.select((view + F.col("buyer")).alias("a"), (view + F.col("seller")).alias("b")), "pairs")
    # Who only trades with themselves is in no pair of the components.
    alone = pairs.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("component"))
    found = stored(connected_components(pairs).union(alone).groupBy("id").agg(F.min("component").alias("component")), "members")
    number = lambda column: F.col(column).bitwiseAND(F.lit((1 << NUMBER_BITS) - 1)).alias("number")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("traders")).withColumn("number", number("component"))
    sizes = sizes.join(numbers, "number").select("component", F.col("trader").alias("least"), "traders")
    named = found.join(sizes, "component").select(number("id"), F.shiftright("id", NUMBER_BITS).alias("view"), "least", "traders").join(numbers, "number")
    return named.select(
        views.index_time(F.floor(F.col("view") / len(views.windows))).alias("view_ts"),
        F.get(windows, F.col("view") % len(views.windows)).alias("window_ms"),
        "trader", F.col("least").alias("component"), "traders",
    )


def trader_influence(ledger: DataFrame) -> DataFrame:
    """PageRank of traders over distinct buyer-to-seller edges, self-trades aside.

    Influence is summed path by path: each step passes on what the step before brought, less
    the damping, until no trader gains more than a hundred-thousandth of its own.  Influence
    that ends at traders without sellers is spread evenly, which scaling the sum to 1 does.
    """
    pairs = ledger.select("buyer", "seller").distinct()
    traders = stored(
        pairs.select(F.inline(F.array(
            F.struct(F.col("buyer").alias("trader"), (F.col("buyer") != F.col("seller")).cast("int").alias("out"), F.lit(0).alias("into")),
            F.struct(F.col("seller").alias("trader"), F.lit(0).alias("out"), (F.col("buyer") != F.col("seller")).cast("int").alias("into")),
        ))).groupBy("trader").agg(F.sum("out").alias("sellers"), F.sum("into").alias("buyers")),
        "traders",
    )
    edges = pairs.where("buyer <> seller").join(traders.select(F.col("trader").alias("buyer"), "sellers"), "buyer")
    edges = edges.select(F.col("buyer").alias("trader"), F.col("seller").alias("target"), (F.lit(DAMPING) / F.col("sellers")).alias("share"))
    # A trader's link to itself carries its total along, so each step reads the scores once.
    links = stored(edges.union(traders.select("trader", F.col("trader").alias("target"), F.lit(None).cast("double"))), "links")
    scores = traders.select("trader", F.lit(1.0).alias("total"), F.lit(1.0).alias("gain"))
    while True:
        for _ in range(STEPS):
            passed = scores.join(links, "trader").groupBy(F.col("target").alias("trader")).agg(
                F.sum(F.when(F.col("share").isNull(), F.col("total"))).alias("total"),
                F.coalesce(F.sum(F.col("gain") * F.col("share")), F.lit(0.0)).alias("gain"),
            )
            scores = passed.select("trader", (F.col("total") + F.col("gain")).alias("total"), "gain")
        scores = stored(scores, "influence")
        largest, everything = scores.agg(F.max(F.col("gain") / F.col("total")), F.sum("total")).first()
        if largest is None or largest < SETTLED:
            break
    return traders.join(scores, "trader").select("trader", "sellers", "buyers", (F.col("total") / F.lit(everything or 1.0)).alias("influence"))


def trader_communities(ledger: DataFrame) -> DataFrame:
    """Communities by label propagation: ``trader``, ``community`` and its number of ``traders``.

    Every trader starts alone and takes the label with the most sales among its partners, its
    own label counting as much as its busiest partner; ties go to the least label.  It stops
    when no label changes, or when labels that were there before return, as two labellings can
    alternate for ever.  A community is named by one of its labels.
    """
    numbers = trader_numbers(ledger)
    sides = [F.struct(F.col(one).alias("trader"), F.col(other).alias("partner")) for one, other in (("buyer", "seller"), ("seller", "buyer"))]
    ties = with_numbers(ledger, numbers).select(F.inline(F.array(*sides))).groupBy("trader", "partner").agg(F.count(F.lit(1)).alias("sales"))
    ties = stored(ties, "ties")
    own = ties.groupBy("trader").agg(F.max("sales").alias("sales")).select("trader", F.col("trader").alias("partner"), "sales")
    ties = stored(ties.where("trader <> partner").union(own), "ties")
    labels = own.select("trader", F.col("trader").alias("community"))
    state, seen = None, set()
    while state not in seen:
        seen.add(state)
        votes = ties.join(labels.withColumnRenamed("trader", "partner"), "partner").groupBy("trader", "community").agg(F.sum("sales").alias("sales"))
        best = F.min(F.struct((-F.col("sales")).alias("order"), "community"))
        labels = stored(votes.groupBy("trader").agg(best.alias("best")).select("trader", "best.community"), "labels")
        state = labels.agg(F.sum(F.xxhash64("trader", "community").cast("decimal(38,0)"))).first()[0]
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("traders"))
    sizes = sizes.join(numbers.select(F.col("number").alias("community"), F.col("trader").alias("name")), "community")
    named = labels.withColumnRenamed("trader", "number").join(sizes, "community").join(numbers, "number")
    return named.select("trader", F.col("name").alias("community"), "traders")
