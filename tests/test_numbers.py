"""What the network metrics pass between tasks: numbers for addresses, and no row per view."""

from datetime import timedelta

from tradegraph.operators import influence, metrics
from tradegraph.plans.views import Views

# Made up for the test: two chains of traders on one day, one trader alone, a link the day after.
SALES = [("2021-01-01 10:00:00", "b", "c"), ("2021-01-01 11:00:00", "c", "d"), ("2021-01-01 12:00:00", "x", "y"), ("2021-01-01 13:00:00", "q", "q"), ("2021-01-02 10:00:00", "a", "d")]


def ledger(spark):
    return spark.createDataFrame(SALES, "ts string, buyer string, seller string").selectExpr("cast(ts as timestamp) as ts", "buyer", "seller")


def test_components_are_found_on_numbers(spark, monkeypatch):
    kinds = []
    found = influence.connected_components
    monkeypatch.setattr(influence, "connected_components", lambda pairs: kinds.extend(kind for _, kind in pairs.dtypes) or found(pairs))
    views = Views.range("2021-01-02 00:00:00", "2021-01-03 00:00:00", windows=(timedelta(days=1), timedelta(days=2)))
    rows = influence.trader_components(ledger(spark), views).selectExpr("day(view_ts)", "window_ms div 86400000", "trader", "component", "traders").collect()
    first = [("b", "b", 3), ("c", "b", 3), ("d", "b", 3), ("q", "q", 1), ("x", "x", 2), ("y", "x", 2)]
    both = [("a", "a", 4), ("b", "a", 4), ("c", "a", 4), ("d", "a", 4), ("q", "q", 1), ("x", "x", 2), ("y", "x", 2)]
    expected = [(2, 1, *row) for row in first] + [(2, 2, *row) for row in first] + [(3, 1, "a", "a", 2), (3, 1, "d", "a", 2)] + [(3, 2, *row) for row in both]
    assert sorted(map(tuple, rows)) == expected
    assert kinds == ["bigint", "bigint"]


def test_communities_are_found_on_numbers(spark, monkeypatch):
    kinds = {}
    stored = influence.stored
    monkeypatch.setattr(influence, "stored", lambda df, label: kinds.update({label: [kind for _, kind in df.dtypes]}) or stored(df, label))
    rows = influence.trader_communities(ledger(spark)).collect()
    assert {row.trader for row in rows} == set("abcdqxy")
    assert kinds["ties"] == ["bigint"] * 3 and kinds["labels"] == ["bigint"] * 2


def test_views_are_expanded_after_the_last_shuffle(spark):
    views = Views.range("2021-01-01 00:00:00", "2021-01-31 00:00:00", windows=(timedelta(days=30),))
    sales = ledger(spark).selectExpr("*", "cast(1 as decimal(38,18)) as price_usd", "'asset' as asset", "1L as seq", "'c' as collection", "'k' as category")
    for metric in (metrics.trade_counts, metrics.trader_strength, metrics.portfolio_strings):
        plan = metric(sales, views)._jdf.queryExecution().executedPlan().toString()
        # The plan is printed from the last step down; the first sequence is the expansion to views.
        assert "Exchange" not in plan[: plan.index("explode(sequence(")], metric.__name__
