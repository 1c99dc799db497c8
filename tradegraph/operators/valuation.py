"""What sales are worth: missing dollar prices, and a price index from repeated sales."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tradegraph.functions.time import utc_date
from tradegraph.operators.carry import carry


def fill_usd_prices(ledger: DataFrame) -> DataFrame:
    """Each sale with ``filled_usd``: its own price, else its crypto price at the latest known rate.

    A rate comes from the latest sale in the same currency with both prices, never from a later
    one; ``rate_ts`` tells when.  Only rates and unpriced sales are put in order.
    """
    sale = ["seq", "ts", "asset", "currency", "price_usd"]
    priced = ledger.where("price_usd is not null").select(*sale, F.col("price_usd").cast("double").alias("filled_usd"), F.lit(None).cast("timestamp").alias("rate_ts"))
    unpriced = ledger.where("price_usd is null").select(*sale, F.col("price_crypto").cast("double").alias("amount"), F.lit(True).alias("asked"))
    rated = ledger.where("price_usd >= 0.01 and price_crypto > 0")
    rates = rated.groupBy("currency", "ts", "seq").agg(F.max(F.col("price_usd").cast("double") / F.col("price_crypto").cast("double")).alias("rate"))
    known = carry(unpriced.unionByName(rates, allowMissingColumns=True), ["currency"], ["ts", "seq"], F.col("rate")).where("asked")
    return priced.union(known.select(*sale, (F.col("amount") * F.col("carried.value")).alias("filled_usd"), F.col("carried.ts").alias("rate_ts")))


def _levels(spans: pd.DataFrame) -> pd.DataFrame:
    """Index levels of one scope from its sums per pair of months."""
    months = sorted({*spans["bought"], *spans["sold"]})
    place = {month: i for i, month in enumerate(months)}
    start, end = (spans[side].map(place).to_numpy() for side in ("bought", "sold"))
    pairs, growth = spans["pairs"].to_numpy(float), spans["growth"].to_numpy(float)
    # Setting the derivatives of the squared errors to zero gives one equation per month.
    equations, totals, count = np.zeros((len(months), len(months))), np.zeros(len(months)), np.zeros(len(months))
    for side, other, sign in ((start, end, -1), (end, start, 1)):
        np.add.at(equations, (side, side), pairs)
        np.add.at(equations, (side, other), -pairs)
        np.add.at(totals, side, sign * growth)
        np.add.at(count, side, pairs)
    # Months that no pair links, even through others, have levels of their own.
    base = np.arange(len(months))
    while True:
        lower = base.copy()
        np.minimum.at(lower, start, base[end])
        np.minimum.at(lower, end, lower[start])
        if (lower == base).all():
            break
        base = lower
    level = np.zeros(len(months))
    for first in np.unique(base):
        free = np.flatnonzero((base == first) & (np.arange(len(months)) != first))
        level[free] = np.linalg.solve(equations[np.ix_(free, free)], totals[free])
    return pd.DataFrame({
        "scope": spans["scope"].iloc[0], "month": months, "base_month": [months[i] for i in base],
        "price_index": 100 * np.exp(level), "pairs": count.astype(np.int64),
    })


def resale_price_index(ledger: DataFrame) -> DataFrame:
    """Monthly price levels from assets sold again in a later month, overall and per category.

    Each resale says how much one asset's price grew between two months; the levels fit all of
    them by least squares.  They are 100 in ``base_month``, the first month that resales link to
    the row's own.  The fit sees only sums per pair of months, however many sales there are.
    """
    sales = ledger.groupBy("asset", "ts", "seq").agg(F.max("price_usd").alias("usd"), F.min("category").alias("category")).where("usd >= 0.01")
    month = lambda ts: F.trunc(utc_date(ts), "month")
    resales = carry(sales, ["asset"], ["ts", "seq"], F.col("usd"), own=False).select(
        F.explode(F.array(F.lit("All"), "category")).alias("scope"),
        month("carried.ts").alias("bought"), month("ts").alias("sold"),
        (F.ln(F.col("usd").cast("double")) - F.ln(F.col("carried.value").cast("double"))).alias("growth"),
    )
    spans = resales.where("bought < sold").groupBy("scope", "bought", "sold").agg(F.sum("growth").alias("growth"), F.count("*").alias("pairs"))
    return spans.groupBy("scope").applyInPandas(_levels, "scope string, month date, base_month date, price_index double, pairs long")
