"""Trading rings on small made-up ledgers, found in tasks and by joins."""

import random
from decimal import Decimal

import pytest

from tests.fixtures import trades_frame
from tradegraph.operators.rings import wash_trading_rings


def sales_of(trades):
    return [(n, f"2020-01-01 00:{n // 60:02d}:{n % 60:02d}", asset, seller, buyer, price, "ETH", "Cats", "Art") for n, (asset, seller, buyer, price) in enumerate(trades)]


@pytest.mark.parametrize("pairs_in_task", [1000, 3, 0])
def test_rings_over_several_hands(spark, pairs_in_task):
    trades = [
        ("n1", "A", "B", "1.00"), ("n1", "B", "C", None), ("n1", "C", "A", "2.00"), ("n1", "A", "A", "4.00"), ("n1", "C", "D", "8.00"),
        ("n2", "C", "B", "1.00"), ("n2", "A", "C", "1.00"), ("n2", "B", "A", "1.00"),
        ("n3", "A", "B", "1.00"), ("n3", "B", "C", "1.00"), ("n4", "E", "E", "1.00"), ("n5", "X", "Y", None), ("n5", "Y", "X", None),
    ]
    sales = sales_of(trades)
    found = {row.ring: tuple(row)[1:5] for row in wash_trading_rings(trades_frame(spark, sales + sales[:3]), pairs_in_task).collect()}
    assert found == {"A;B;C": (3, 2, 7, Decimal(10)), "X;Y": (2, 1, 2, Decimal(0))}


@pytest.mark.parametrize("pairs_in_task", [1000, 5])
def test_rings_equal_mutual_reach(spark, pairs_in_task):
    draw = random.Random(2)
    trades = [(f"n{draw.randint(0, 3)}", *draw.choices("ABCDEFGHIJKLMNOP", k=2), None) for _ in range(70)]
    expected = set()
    for asset in {trade[0] for trade in trades}:
        reach = {(seller, buyer) for name, seller, buyer, _ in trades if name == asset}
        for via in "ABCDEFGHIJKLMNOP":
            reach |= {(a, b) for a, x in reach if x == via for y, b in reach if y == via}
        rings = {frozenset({a, *(b for b in "ABCDEFGHIJKLMNOP" if (a, b) in reach and (b, a) in reach)}) for a, _ in reach}
        expected |= {";".join(sorted(ring)) for ring in rings if len(ring) > 1}
    found = [row.ring for row in wash_trading_rings(trades_frame(spark, sales_of(trades)), pairs_in_task).collect()]
    assert sorted(found) == sorted(expected) and expected


def test_no_sales_no_rings(spark):
    assert wash_trading_rings(trades_frame(spark, sales_of([])).where("false")).count() == 0
