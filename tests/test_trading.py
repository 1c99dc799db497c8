"""Influence, components, communities and forecasts on small made-up ledgers and held-out sales."""

import numpy as np
import pytest

from tests.conftest import data_root
from tests.fixtures import NINE_SALES, trades_frame, utc
from tradegraph.jobs import trading as jobs
from tradegraph.operators import influence, trading
from tradegraph.jobs.network import range_views


def made_up_sales(pairs):
    return [(i, f"2020-01-01 00:{i // 60:02d}:{i % 60:02d}", f"n{i}", seller, buyer, "1.00", "ETH", "Cats", "Art") for i, (buyer, seller) in enumerate(pairs)]


def exact_influence(pairs):
    names = sorted({name for pair in pairs for name in pair})
    edges = {(names.index(b), names.index(s)) for b, s in pairs if b != s}
    n, follow = len(names), np.zeros((len(names), len(names)))
    for b, s in edges:
        follow[s, b] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))))


def test_influence_solves_the_equations(spark):
    rng = np.random.default_rng(5)
    pairs = [(f"t{a}", f"t{b}") for a, b in zip(rng.integers(0, 30, 60), rng.zipf(1.6, 60) % 30)]
    pairs += [("x", "x"), ("hub", "leaf"), ("leaf", "hub"), ("hub", "leaf")]
    found = {row.trader: row.influence for row in influence.trader_influence(trades_frame(spark, made_up_sales(pairs))).collect()}
    assert found == pytest.approx(exact_influence(pairs), rel=1e-3)
    assert sum(found.values()) == pytest.approx(1)


def test_a_long_chain_is_one_component(spark):
    pairs = [(f"t{i:03d}", f"t{i + 1:03d}") for i in range(100)] + [("x", "x")]
    rows = influence.trader_components(trades_frame(spark, made_up_sales(pairs)), range_views(start="2020-01-02", end="2020-01-02")).collect()
    assert {(row.component, row.traders) for row in rows} == {("t000", 101), ("x", 1)} and len(rows) == 102


def test_two_cliques_are_two_communities(spark):
    pairs = [(f"{side}{a}", f"{side}{b}") for side in "pq" for a in range(4) for b in range(4) if a < b] + [("p0", "q0")]
    rows = influence.trader_communities(trades_frame(spark, made_up_sales(pairs))).collect()
    assert len({row.community for row in rows if row.trader[0] == "p"}) == 1 and {row.traders for row in rows} == {4}


def test_communities_of_a_long_chain_are_finished(spark):
    pairs = [(f"t{n:02d}", f"t{n + 1:02d}") for n in range(15)]
    rows = influence.trader_communities(trades_frame(spark, made_up_sales(pairs))).collect()
    # The least label moves one trader on at a time.
    assert {(row.community, row.traders) for row in rows} == {("t00", 16)}


def test_forecast_beats_category_means(spark):
    errors = jobs.price_forecast_errors(spark, data_root("sf0.01")).first()
    assert errors.targets >= 400 and errors.forecast_error < errors.category_error


def test_forecast_ignores_later_prices(spark):
    cutoff = utc("2019-12-01 00:00:00")
    changed = [(*row[:5], "777777.00" if row[1] >= "2019-12-01" else row[5], *row[6:]) for row in NINE_SALES if row[0] < 9]
    guesses = [{row.seq: row.predicted_usd for row in trading.forecast_prices(trades_frame(spark, sales), cutoff).collect()} for sales in (NINE_SALES[:8], changed)]
    assert sorted(guesses[0]) == [6, 7, 8] and guesses[0] == pytest.approx(guesses[1])


def test_empty_ledger(spark):
    empty = trades_frame(spark, NINE_SALES).limit(0)
    views = range_views()
    for result in (
        influence.trader_influence(empty), influence.trader_components(empty, views), influence.trader_communities(empty),
        trading.consolidated_ledger(empty), trading.asset_round_trips(empty), trading.trader_resale_profit(empty),
        trading.forecast_prices(empty, views.start),
    ):
        assert result.count() == 0
