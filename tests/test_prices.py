"""Price levels over trailing days, against a plain recount and by the rows they shuffle."""

from datetime import date, timedelta
from decimal import Decimal

from tradegraph.operators.prices import price_levels

COUNTS_SCHEMA = "date DATE, category STRING, collection STRING, price DECIMAL(38,2), sales BIGINT"


def made_up_counts(days: int) -> list[tuple]:
    """Counts around 1970 with gaps, tied prices and a group without a collection."""
    counts = []
    for at in range(days):
        day = date(1969, 12, 20) + timedelta(days=at)
        for turn, collection in enumerate(["Cats", None]):
            if (at + turn) % 4:
                counts += [(day, "Art", collection, Decimal((at * 37 + k * 11) % 29 + 1) / 4, (at + k) % 3 + 1) for k in range(3)]
    return counts


def exchanged_rows(df) -> int:
    """Rows written to all shuffles of a finished query."""
    plans, rows = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "Exchange":
            rows += plan.metrics().apply("shuffleRecordsWritten").value()
        plans += [plan.children().apply(child) for child in range(plan.children().size())]
    return rows


def test_levels_match_a_recount(spark):
    counts = made_up_counts(70)
    for days in (1, 7, 30):
        expected = set()
        for day, collection in {(row[0], row[2]) for row in counts}:
            trailing = [row for row in counts if row[2] == collection and 0 <= (day - row[0]).days < days]
            prices = sorted(price for *_, price, sales in trailing for _ in range(sales))
            n = len(prices)
            median = (float(prices[(n - 1) // 2]) + float(prices[n // 2])) / 2
            expected.add((day, "Art", collection, n, prices[0], median, max(p for p in prices if 10 * sum(q >= p for q in prices) >= n)))
        found = [tuple(row) for row in price_levels(spark.createDataFrame(counts, COUNTS_SCHEMA), days).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_a_longer_window_shuffles_no_more_rows(spark):
    counts = made_up_counts(200)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        levels = price_levels(spark.createDataFrame(counts, COUNTS_SCHEMA), 30)
        assert levels.collect()
        assert len(counts) <= exchanged_rows(levels) < 2 * len(counts)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
