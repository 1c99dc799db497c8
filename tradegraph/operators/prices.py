"""Price levels over trailing days from daily price counts.

Counts of each price per day and group can be added, so the levels of any range of dates come
from its days' counts, and a new day only adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tradegraph.functions.numeric import cents
from tradegraph.functions.time import utc_date

GROUP = ["category", "collection"]
BLOCK_WINDOWS = 4  # a longer block sends fewer counts twice, a shorter one divides a busy group further


def daily_price_counts(ledger: DataFrame) -> DataFrame:
    """Sales per date, category, collection and price of a cent or more."""
    priced = ledger.select(utc_date("ts").alias("date"), *GROUP, cents("price_usd").alias("price")).where("price >= 0.01")
    return priced.groupBy("date", *GROUP, "price").agg(F.count("*").alias("sales"))


def price_levels(counts: DataFrame, days: int = 30) -> DataFrame:
    """Per group and date with a price: sales, least, median and top-tenth price of the trailing days.

    ``top_tenth`` is the largest price that at least a tenth of the sales reach.  Each group's dates
    are cut into blocks, and a count is sent to the block of its date and, near a block's end, to the
    next one as well.  A date then finds all of its trailing days in its own block.
    """
    block = lambda day: F.floor(day / (BLOCK_WINDOWS * days))
    dated = counts.withColumn("day", F.unix_date("date"))
    dealt = dated.withColumn("block", F.explode(F.sequence(block(F.col("day")), block(F.col("day") + days - 1)))).repartition(*GROUP, "block")
    daily = dealt.groupBy(*GROUP, "block", "day", "date").agg(F.sum("sales").alias("sales"), F.sort_array(F.collect_list(F.struct("price", "sales"))).alias("prices"))
    trailing = Window.partitionBy(*GROUP, "block").orderBy("day").rangeBetween(1 - days, 0)
    merged = daily.select("date", *GROUP, "block", "day", F.sum("sales").over(trailing).alias("sales"), F.collect_list("prices").over(trailing).alias("prices"))
    merged = merged.where(F.col("block") == block(F.col("day"))).withColumn("prices", F.sort_array(F.flatten("prices")))

    # Ranks from the lowest price on; a price is taken over until the sales so far reach its rank.
    total = F.col("sales")
    ranks = {"low": F.ceil(total / 2), "high": F.floor(total / 2) + 1, "top": total - F.ceil(total / 10) + 1}
    nothing = F.lit(None).cast(counts.schema["price"].dataType)
    start = F.struct(F.lit(0).cast("long").alias("upto"), *(nothing.alias(name) for name in ranks))
    step = lambda so_far, one: F.struct(
        (so_far["upto"] + one["sales"]).alias("upto"), *(F.when(so_far["upto"] < rank, one["price"]).otherwise(so_far[name]).alias(name) for name, rank in ranks.items())
    )
    found = merged.select("date", *GROUP, "sales", F.col("prices")[0]["price"].alias("floor"), F.aggregate("prices", start, step).alias("at"))
    middle = (F.col("at.low").cast("double") + F.col("at.high").cast("double")) / 2
    return found.select("date", *GROUP, "sales", "floor", middle.alias("median"), F.col("at.top").alias("top_tenth"))
