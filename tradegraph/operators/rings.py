"""Rings of traders who pass an asset round among themselves, over any number of hands.

On one asset each sale leads from seller to buyer.  Traders who all reach each other that way
form a ring.  An asset's distinct seller-buyer pairs usually fit a task, which walks them once.
Assets with more pairs than that are searched by joins, so none has to fit anywhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tradegraph.session import stored

PAIRS_IN_TASK = 200_000
MEMBER = StructType([StructField(name, StringType()) for name in ("asset", "trader", "root")])


def rings_of(pairs: list[tuple[str, str]]) -> list[list[str]]:
    """Largest groups of two or more traders who all reach each other over (seller, buyer) pairs."""
    ahead, back = defaultdict(list), defaultdict(list)
    for seller, buyer in pairs:
        ahead[seller].append(buyer)
        back[buyer].append(seller)
    finished, seen = [], set()
    for start in list(ahead):
        path = [] if start in seen else [(start, iter(ahead[start]))]
        seen.add(start)
        while path:
            onward = next((trader for trader in path[-1][1] if trader not in seen), None)
            if onward is None:
                finished.append(path.pop()[0])
            else:
                seen.add(onward)
                path.append((onward, iter(ahead.get(onward, ()))))
    # Walking backwards from the trader finished last reaches exactly that trader's ring.
    rings, left = [], set(finished)
    for start in reversed(finished):
        ring = [start] if start in left else []
        left.discard(start)
        for trader in ring:
            near = [other for other in back[trader] if other in left]
            ring += dict.fromkeys(near)
            left.difference_update(near)
        if len(ring) > 1:
            rings.append(ring)
    return rings


def _members_in_tasks(pairs: DataFrame) -> DataFrame:
    """Ring members of assets whose pairs fit a task."""
    arrow = to_arrow_schema(MEMBER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asset, own = None, []

        def close() -> list[dict]:
            return [{"asset": asset, "trader": trader, "root": min(ring)} for ring in rings_of(own) for trader in ring]

        for batch in batches:
            found = []
            for name, seller, buyer in zip(*(column.to_pylist() for column in batch.columns)):
                if name != asset:
                    found += close()
                    asset, own = name, []
                own.append((seller, buyer))
            yield pa.RecordBatch.from_pylist(found, schema=arrow)
        yield pa.RecordBatch.from_pylist(close(), schema=arrow)

    return pairs.select("asset", "seller", "buyer").repartition("asset").sortWithinPartitions("asset").mapInArrow(run, MEMBER)


def _spread(marks: DataFrame, pairs: DataFrame, start: str, end: str) -> DataFrame:
    """Pass each trader's least ``root`` along ``pairs`` from ``start`` to ``end`` until none changes."""
    state = None
    while True:
        passed = marks.withColumnRenamed("trader", start).join(pairs, ["asset", start]).select("asset", F.col(end).alias("trader"), "root")
        marks = stored(marks.union(passed).groupBy("asset", "trader").agg(F.min("root").alias("root")), "marks")
        last, state = state, marks.agg(F.count("*"), F.sum(F.xxhash64("asset", "trader", "root").cast("decimal(38,0)"))).first()
        if state == last:
            return marks


def _members_by_joins(pairs: DataFrame) -> DataFrame:
    """Ring members of assets with any number of pairs.

    Each trader is marked with the least one that reaches them.  Those who reach their mark
    back are in its ring; they leave, and the others are marked anew.
    """
    found = []
    while not pairs.isEmpty():
        sides = F.explode(F.array("seller", "buyer")).alias("trader")
        marks = _spread(pairs.select("asset", sides).distinct().withColumn("root", F.col("trader")), pairs, "seller", "buyer")
        mark_of = lambda side: marks.select("asset", F.col("trader").alias(side), F.col("root").alias(f"{side}_root"))
        inner = pairs.join(mark_of("seller"), ["asset", "seller"]).join(mark_of("buyer"), ["asset", "buyer"]).where("seller_root = buyer_root")
        done = _spread(marks.where("trader = root"), stored(inner.select("asset", "seller", "buyer"), "inner"), "buyer", "seller")
        found.append(done)
        gone = lambda side: done.select("asset", F.col("trader").alias(side))
        pairs = stored(pairs.join(gone("seller"), ["asset", "seller"], "left_anti").join(gone("buyer"), ["asset", "buyer"], "left_anti").select("asset", "seller", "buyer"), "pairs")
    members = reduce(DataFrame.union, found)
    rings = members.groupBy("asset", "root").agg(F.count("*").alias("traders")).where("traders > 1")
    return members.join(rings, ["asset", "root"]).select(*MEMBER.names)


def wash_trading_rings(ledger: DataFrame, pairs_in_task: int = PAIRS_IN_TASK) -> DataFrame:
    """Each ring with its traders, the assets it passed round, and the sales made inside it.

    A sale delivered repeatedly counts once, with its greatest price or 0.
    """
    pairs = stored(ledger.where("seller <> buyer").select("asset", "seller", "buyer").distinct(), "pairs")
    # A ring takes two pairs at least; most assets have one.
    sizes = pairs.groupBy("asset").agg(F.count("*").alias("pairs")).where("pairs > 1")
    pairs = stored(pairs.join(sizes, "asset"), "pairs")
    members = _members_in_tasks(pairs.where(F.col("pairs") <= pairs_in_task))
    large = pairs.where(F.col("pairs") > pairs_in_task).drop("pairs")
    if not large.isEmpty():
        members = members.union(_members_by_joins(large))
    members = stored(members, "members")

    side = lambda name: members.select("asset", F.col("trader").alias(name), F.col("root").alias(f"{name}_root"))
    inside = ledger.join(side("seller"), ["asset", "seller"]).join(side("buyer"), ["asset", "buyer"]).where("seller_root = buyer_root")
    sales = inside.groupBy("asset", F.col("seller_root").alias("root"), "ts", "seq", "seller", "buyer").agg(F.max("price_usd").alias("usd"))
    per_asset = sales.groupBy("asset", "root").agg(
        F.count("*").alias("sales"), F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(38,18)").alias("volume"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    names = members.groupBy("asset", "root").agg(F.array_join(F.array_sort(F.collect_list("trader")), ";").alias("ring"), F.count("*").alias("traders"))
    return names.join(per_asset, ["asset", "root"]).groupBy("ring", "traders").agg(
        F.count("*").alias("assets"), F.sum("sales").alias("sales"), F.sum("volume").cast("decimal(38,18)").alias("volume"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
