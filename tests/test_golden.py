"""Golden results on the nine-sale ledger, for point and windowed views."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.fixtures import NINE_SALES, trades_frame, utc
from tradegraph.jobs.distributions import price_tail_table, _priced
from tradegraph.operators import graph, metrics
from tradegraph.plans.views import Views

AT = "2019-12-20 00:00:00"


@pytest.fixture(scope="module")
def ledger(spark):
    return trades_frame(spark, NINE_SALES).cache()


def by_trader(df, *cols):
    return {r["trader"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_point_strength(ledger):
    got = by_trader(metrics.trader_strength(ledger, Views.point(AT)), "spent", "gained", "purchased", "sold", "strength", "activity")
    assert got == {
        "A": (Decimal(0), Decimal(50), 1, 3, 4, 3),
        "B": (Decimal("55.504"), Decimal(30), 5, 2, 7, 5),
        "C": (Decimal(30), Decimal("5.504"), 1, 2, 3, 3),
        "D": (Decimal(0), Decimal(100), 0, 1, 1, 1),
        "E": (Decimal(109), Decimal(9), 2, 1, 3, 2),
    }


def test_point_degrees(ledger):
    views = Views.point(AT)
    assert by_trader(metrics.trader_degree(ledger, views), "in_degree", "out_degree", "total_degree") == {
        "A": (1, 1, 2), "B": (2, 2, 4), "C": (1, 1, 2), "D": (1, 0, 1), "E": (1, 2, 3),
    }
    assert by_trader(metrics.holding_degree(ledger, views), "degree") == {"A": (1,), "B": (4,), "C": (0,), "D": (0,), "E": (1,)}
    assert by_trader(metrics.mixed_degree(ledger, views), "in_degree", "out_degree", "total_degree") == {
        "A": (1, 2, 2), "B": (2, 6, 6), "C": (1, 1, 1), "D": (1, 0, 1), "E": (1, 3, 3),
    }


def test_holdings_allow_several_holders(ledger):
    held = {(r["trader"], r["asset"]) for r in graph.holdings(ledger, Views.point(AT)).collect()}
    assert held == {("A", "n4"), ("B", "n1"), ("B", "n2"), ("B", "n3"), ("B", "n5"), ("E", "n3")}


def test_holding_start_is_the_buy_back(ledger):
    rows = {(r["trader"], r["asset"]): r["acquired_ts"] for r in graph.holdings(ledger, Views.point(AT)).collect()}
    assert rows[("B", "n1")].replace(tzinfo=None) == utc("2019-12-10 23:59:33").replace(tzinfo=None)


def test_edge_weight_is_not_a_trade_count(ledger):
    got = {(r["buyer"], r["seller"]): r["weight"] for r in metrics.edge_weight(ledger, Views.point(AT)).collect()}
    assert got == {("A", "B"): 1, ("B", "A"): 2, ("B", "C"): 1, ("B", "D"): 1, ("E", "D"): 1}


def test_latest_prices_blank_is_zero(ledger):
    got = {r["asset"]: r["price_usd"] for r in metrics.asset_snapshot(ledger, Views.point(AT)).collect()}
    assert got == {n: Decimal(v) for n, v in {"n1": "0.004", "n2": "20", "n3": "100", "n4": "0", "n5": "20", "n6": "9"}.items()}


def test_portfolio_strings(ledger):
    got = by_trader(metrics.portfolio_strings(ledger, Views.point(AT)), "purchased_info", "sold_info")
    assert got["B"] == ("(CardX_Games_1);(Cats_Art_4)", "(Cats_Art_1);(Land_Metaverse_1)")
    assert got["D"] == ("", "(CardX_Games_1)")


def test_two_day_window(ledger):
    views = Views.range("2019-11-22", "2019-11-22", timedelta(days=1), [timedelta(days=2)])
    assert {t: v[0] for t, v in by_trader(metrics.trader_strength(ledger, views), "strength").items()} == {"A": 2, "B": 4, "C": 2}
    edges = {(r["buyer"], r["seller"]): r["weight"] for r in metrics.edge_weight(ledger, views).collect()}
    assert edges == {("B", "A"): 1, ("B", "C"): 1, ("C", "B"): 1}


def test_price_tail_probabilities(ledger):
    rows = price_tail_table(_priced(ledger), []).collect()
    got = {r["seq"]: r["cumulative_probability"] for r in rows}
    assert len(rows) == 8
    assert got[7] == 0.13 and got[4] == 0.25 and got[2] == 0.5 and got[6] == 0.5
    assert got[1] == 0.63 and got[8] == 0.75 and got[3] == 0.88 and got[9] == 1.0
    assert {r["total_price_sum"] for r in rows} == {Decimal("194.50")}


def test_self_trade_counts_in_both_roles(ledger):
    views = Views.point(AT)
    e = by_trader(metrics.trader_strength(ledger, views), "purchased", "sold")["E"]
    assert e == (2, 1)
    ends = metrics.trader_strength(ledger, views).agg({"purchased": "sum", "sold": "sum"}).first()
    assert ends[0] == ends[1] == 9
