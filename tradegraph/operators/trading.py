"""What traders do with assets over time: sales once each, buy-backs, resales and price levels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from tradegraph.functions.numeric import combine_parts, decimal_parts
from tradegraph.functions.time import ts_literal

SALE_KEY = ["seq", "ts", "asset", "seller", "buyer", "price_crypto", "currency", "category", "tx_hash"]
FILLED = ["seller_username", "buyer_username", "price_usd", "collection"]
DAY_MICROS = 86_400_000_000


def consolidated_ledger(ledger: DataFrame) -> DataFrame:
    """One row per sale: its deliveries merged, each gap filled from the earliest that has a value."""
    earliest = {name: F.min(F.when(F.col(name).isNotNull(), F.struct("ingested_at", name))) for name in FILLED}
    merged = ledger.groupBy(*SALE_KEY).agg(
        *[value[name].alias(name) for name, value in earliest.items()],
        F.count(F.lit(1)).alias("deliveries"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    conflict = F.count(F.lit(1)).over(Window.partitionBy("seq")) > 1
    return merged.select(
        "seq", "ts", "asset", "seller", "seller_username", "buyer", "buyer_username", "price_crypto", "currency", "price_usd",
        "collection", "category", "tx_hash", "deliveries", "first_ingested_at", "last_ingested_at", conflict.alias("seq_conflict"),
    )


def asset_sales(ledger: DataFrame) -> DataFrame:
    """Each sale of an asset once, with the greatest price among its deliveries."""
    parties = F.min(F.struct("seller", "buyer"))
    sales = ledger.groupBy("asset", "ts", "seq").agg(parties.alias("p"), F.max("price_usd").alias("usd"))
    return sales.select("asset", "ts", "seq", "p.seller", "p.buyer", "usd")


def _latest_before(sales: DataFrame, role: str, extra: list[str]) -> DataFrame:
    """Both sides of each sale, the seller's first, with ``past``: the trader's latest sale as ``role``.

    Windows are per asset and trader, so a busy trader is spread over many tasks.
    """
    sale = F.struct("seq", "ts", "usd", *extra)
    sides = [F.struct(F.lit(step).alias("step"), F.col(side).alias("trader")) for step, side in enumerate(("seller", "buyer"))]
    events = sales.select("asset", sale.alias("sale"), F.inline(F.array(*sides)))
    ordered = Window.partitionBy("asset", "trader").orderBy("sale.ts", "sale.seq", "step").rowsBetween(Window.unboundedPreceding, 0)
    own = F.when(F.col("step") == (0 if role == "seller" else 1), F.col("sale"))
    return events.withColumn("past", F.last(own, ignorenulls=True).over(ordered))


def asset_round_trips(ledger: DataFrame) -> DataFrame:
    """Sales whose buyer had sold the asset in that sale or before, with that latest sale."""
    numbered = asset_sales(ledger).withColumn("place", F.row_number().over(Window.partitionBy("asset").orderBy("ts", "seq")))
    trips = _latest_before(numbered, "seller", ["place"]).where("step = 1 and past is not null")
    return trips.select(
        "asset", "trader",
        *[F.col(f"{side}.{field}").alias(f"{verb}_{field}") for side, verb in (("past", "sold"), ("sale", "bought")) for field in ("seq", "ts", "usd")],
        (F.col("sale.place") - F.col("past.place") + 1).cast("long").alias("sales"),
    )


def trader_resale_profit(ledger: DataFrame) -> DataFrame:
    """Cost, proceeds, profit and median holding time of each trader's resales.

    A resale's purchase is the trader's latest earlier one of the asset; money counts only
    where both prices are known.
    """
    resales = _latest_before(asset_sales(ledger), "buyer", []).where("step = 0 and past is not null")
    priced = F.col("past.usd").isNotNull() & F.col("sale.usd").isNotNull()
    sums = lambda price: [F.coalesce(F.sum(F.when(priced, part)), F.lit(0)) for part in decimal_parts(price)]
    held = F.unix_micros("sale.ts") - F.unix_micros("past.ts")
    totals = resales.groupBy("trader").agg(
        F.count(F.lit(1)).alias("resales"),
        F.count_if(priced).alias("priced_resales"),
        F.array(*sums("past.usd")).alias("cost"),
        F.array(*sums("sale.usd")).alias("proceeds"),
        (F.median(held) / DAY_MICROS).alias("median_days_held"),
    )
    money = lambda part: combine_parts(*[part(i) for i in range(3)])
    return totals.select(
        "trader", "resales", "priced_resales",
        money(lambda i: F.col("cost")[i]).alias("cost"),
        money(lambda i: F.col("proceeds")[i]).alias("proceeds"),
        money(lambda i: F.col("proceeds")[i] - F.col("cost")[i]).alias("profit"),
        "median_days_held",
    )


# How many sales of its own a group needs to count as much as the wider group around it.
PRIOR_SALES = 3.0
LEAST_PRICE = "0.01"


def _level(known: DataFrame, keys: list[str], name: str) -> DataFrame:
    return known.groupBy(*keys).agg(F.sum("log_price").alias(f"{name}_sum"), F.count(F.lit(1)).alias(f"{name}_rows"))


def forecast_prices(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Predicted USD price of each sale from ``cutoff`` on, learned from earlier sales alone.

    The mean log price of the asset leans on that of its collection, that on its category's and
    that on all sales', the more so the fewer sales there are.  ``category_log`` is the plain
    category mean, to compare with.  Without any earlier sale the prediction is 1 USD.
    """
    priced = ledger.where(F.col("price_usd") >= F.lit(LEAST_PRICE).cast("decimal(38,18)")).withColumn("log_price", F.ln(F.col("price_usd").cast("double")))
    known, targets = priced.where(F.col("ts") < ts_literal(cutoff)), priced.where(F.col("ts") >= ts_literal(cutoff))
    overall = known.agg(F.avg("log_price")).first()[0] or 0.0
    found = targets.select("seq", "ts", "price_usd", "log_price", "asset", "collection", "category", F.lit(overall).alias("estimate"))
    for name, keys in {"category": ["category"], "collection": ["category", "collection"], "asset": ["asset"]}.items():
        level = _level(known, keys, name).withColumnsRenamed({key: f"{name}_{key}" for key in keys})
        same = [F.col(key).eqNullSafe(F.col(f"{name}_{key}")) for key in keys]
        total, rows = F.coalesce(f"{name}_sum", F.lit(0.0)), F.coalesce(f"{name}_rows", F.lit(0))
        leaning: Column = (total + F.col("estimate") * PRIOR_SALES) / (rows + PRIOR_SALES)
        found = found.join(level, same, "left").withColumn("estimate", leaning)
    category = F.coalesce(F.col("category_sum") / F.col("category_rows"), "estimate")
    return found.select("seq", "ts", "price_usd", F.exp("estimate").alias("predicted_usd"), "log_price", category.alias("category_log"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared log error of the predictions and of the category means."""
    error = lambda guess: F.avg(F.pow(guess - F.col("log_price"), F.lit(2.0)))
    return forecast.agg(
        F.count(F.lit(1)).alias("targets"), error(F.ln("predicted_usd")).alias("forecast_error"), error(F.col("category_log")).alias("category_error")
    )
