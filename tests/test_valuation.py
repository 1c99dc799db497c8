"""Carried values, filled prices, the resale index and retention on small made-up ledgers."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import trades_frame
from tradegraph.operators.carry import carry
from tradegraph.operators.cohorts import trader_retention
from tradegraph.operators.valuation import fill_usd_prices, resale_price_index


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("own", [False, True])
def test_carry_over_one_large_group_in_many_tasks(spark, ahead, own):
    draw = random.Random(3)
    rows = [("hot" if draw.random() < 0.8 else draw.choice(["a", "b", None]), place, draw.choice([None, None, None, place])) for place in range(600)]
    df = spark.createDataFrame(draw.sample(rows, len(rows)), "kind string, place int, mark int").repartition(5)
    found = {row.place: row.carried and row.carried.value for row in carry(df, ["kind"], ["place"], F.col("mark"), ahead, own).collect()}
    for kind, place, _ in rows:
        near = [mark for k, p, mark in rows if k == kind and mark is not None and (p > place if ahead else p < place) or own and p == place and mark is not None]
        assert found[place] == ((min if ahead else max)(near) if near else None)


def test_carry_takes_the_greatest_of_equal_rows(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, 7), ("a", 1, None), ("a", 2, None)], "kind string, place int, mark int")
    assert [row.carried.value for row in carry(df, ["kind"], ["place"], F.col("mark")).collect()] == [7, 7, 7, 7]


def test_prices_are_filled_from_earlier_sales_of_the_currency(spark):
    sale = lambda seq, day, usd, currency="ETH": (seq, f"2020-01-{day:02d} 00:00:00", f"n{seq}", "A", "B", usd, currency, "Cats", "Art")
    sales = [sale(1, 1, None), sale(2, 2, "3.00"), sale(3, 3, None), sale(4, 3, None, "WAX"), sale(5, 4, "0"), sale(6, 5, None), sale(7, 6, "6.00"), sale(6, 5, None)]
    rows = sorted((row.seq, row.filled_usd, row.rate_ts and row.rate_ts.day) for row in fill_usd_prices(trades_frame(spark, sales)).collect() if row.filled_usd is not None)
    assert rows == [(2, 3.0, None), (3, pytest.approx(3.0), 2), (5, 0.0, None), (6, pytest.approx(3.0), 2), (6, pytest.approx(3.0), 2), (7, 6.0, None)]
    assert fill_usd_prices(trades_frame(spark, sales)).count() == len(sales)
    assert fill_usd_prices(trades_frame(spark, sales).where("false")).count() == 0


def test_index_fits_all_resales_by_least_squares(spark):
    draw, sales, pairs = random.Random(8), [], []
    for asset in range(80):
        kind, before = draw.choice(["Art", "Games"]), None
        for month in sorted(draw.choices([1, 2, 3, 4, 6, 7], k=draw.randint(1, 4))):
            price = f"{draw.lognormvariate(2, 1):.2f}"
            if before and before[0] < month:
                pairs.append((kind, before[0], month, math.log(float(price) / float(before[1]))))
            before = (month, price)
            sales.append((len(sales), f"2020-{month:02d}-05 00:00:{len(sales) % 60:02d}", f"n{asset}", "A", "B", price, "ETH", "Cats", kind))
    # A month pair that nothing else is linked to, and an unpriced sale between the two.
    for n, (day, price) in enumerate([("2021-01-01", "10.00"), ("2021-01-20", None), ("2021-02-01", "20.00")]):
        sales.append((9000 + n, f"{day} 00:00:00", "apart", "A", "B", price, "ETH", "Cats", "Art"))
    # Within a month the second counter keeps the order of the sales.
    ordered = [(seq, ts[:11] + f"{seq // 3600 % 24:02d}:{seq // 60 % 60:02d}:{seq % 60:02d}", *rest) for seq, ts, *rest in sales]
    found = {(row.scope, row.month): row for row in resale_price_index(trades_frame(spark, ordered + ordered[:30])).collect()}
    for scope in ("All", "Art", "Games"):
        own = [pair for pair in pairs if scope in ("All", pair[0])]
        months = sorted({m for pair in own for m in pair[1:3]})
        design = np.array([[(m == later) - (m == earlier) for m in months[1:]] for _, earlier, later, _ in own], float)
        level = dict(zip(months, [0.0, *np.linalg.lstsq(design, np.array([pair[3] for pair in own]), rcond=None)[0]]))
        for month in months:
            row = found.pop((scope, date(2020, month, 1)))
            assert row.price_index == pytest.approx(100 * math.exp(level[month])) and row.base_month == date(2020, months[0], 1)
            assert row.pairs == sum(month in pair[1:3] for pair in own)
    assert {key: round(row.price_index, 6) for key, row in found.items()} == {(s, date(2021, m, 1)): v for s in ("All", "Art") for m, v in ((1, 100.0), (2, 200.0))}


def test_retention_counts_quiet_months(spark):
    sale = lambda seq, day, seller, buyer: (seq, f"{day} 00:00:00", f"n{seq}", seller, buyer, None, "ETH", "Cats", "Art")
    sales = [sale(1, "2020-01-31", "A", "B"), sale(2, "2020-02-01", "C", "C"), sale(3, "2020-04-30", "A", "D"), sale(3, "2020-04-30", "A", "D")]
    rows = {(row.cohort.month, row.month.month): (row.traders, row.active, row.retention) for row in trader_retention(trades_frame(spark, sales)).collect()}
    assert rows == {
        (1, 1): (2, 2, 1.0), (1, 2): (2, 0, 0.0), (1, 3): (2, 0, 0.0), (1, 4): (2, 1, 0.5),
        (2, 2): (1, 1, 1.0), (2, 3): (1, 0, 0.0), (2, 4): (1, 0, 0.0), (4, 4): (1, 1, 1.0),
    }
