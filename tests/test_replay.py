"""Randomized ledgers against a small event-replay model of the trade network.

The ledgers are made up: a few traders and assets, resales, broken ownership chains,
self-trades, equal timestamps, repeated deliveries and blank prices.
"""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tradegraph.operators import graph, metrics
from tradegraph.plans.views import Views

T0 = datetime(2021, 1, 1, tzinfo=timezone.utc)
SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, asset STRING, seller STRING, seller_username STRING, buyer STRING, buyer_username STRING, "
    "price_crypto DECIMAL(38,18), currency STRING, price_usd DECIMAL(38,18), collection STRING, category STRING, "
    "tx_hash STRING, ingested_at TIMESTAMP"
)


def random_ledger(seed):
    rng = random.Random(seed)
    traders = [f"t{i}" for i in range(6)]
    assets = [f"a{i}" for i in range(8)]
    holder = {}
    rows = []
    seq = 0
    for _ in range(60):
        seq += 1
        asset = rng.choice(assets)
        previous = holder.get(asset)
        seller = previous if previous and rng.random() < 0.8 else rng.choice(traders)
        buyer = seller if rng.random() < 0.08 else rng.choice(traders)
        holder[asset] = buyer
        ts = T0 + timedelta(hours=rng.choice([0, 6, 12, 24, 24, 48]) * rng.randint(0, 10))
        price = None if rng.random() < 0.15 else Decimal(rng.randint(0, 10000)) / Decimal(100)
        row = (seq, ts, asset, seller, None, buyer, None, Decimal(1), "ETH", price, rng.choice(["c1", "c2", None]), "Art", "0x", ts)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    return rows


def in_view(ts, view_ts, w):
    return ts <= view_ts and (w == timedelta(0) or ts > view_ts - w)


def replay(rows, view_ts, w):
    """Holdings, edge weights and strength of one view by replaying events in order."""
    sales = sorted((r for r in rows if in_view(r[1], view_ts, w)), key=lambda r: (r[1], r[0]))
    last_event = {}
    latest_seller = {}
    strength = {}
    for seq, ts, asset, seller, _, buyer, _, _, _, price, *_ in sales:
        last_event[(buyer, asset)] = True
        last_event[(seller, asset)] = False
        latest_seller[asset] = seller
        for trader in (buyer, seller):
            strength.setdefault(trader, [0, 0])
        strength[buyer][0] += 1
        strength[seller][1] += 1
    held = {k for k, v in last_event.items() if v}
    weights = {}
    for trader, asset in held:
        key = (trader, latest_seller[asset])
        weights[key] = weights.get(key, 0) + 1
    return held, weights, {t: tuple(v) for t, v in strength.items()}


VIEW_CASES = [
    Views.range(T0, T0 + timedelta(days=20), timedelta(days=1), [timedelta(0), timedelta(days=1), timedelta(days=3)]),
    Views.range(T0, T0 + timedelta(days=20, hours=6), timedelta(days=1), [timedelta(days=1), timedelta(days=3)]),
    Views.point(T0 + timedelta(days=9)),
]


@pytest.mark.parametrize("views", VIEW_CASES, ids=["cumulative", "windows", "point"])
@pytest.mark.parametrize("seed", range(6))
def test_network_matches_replay(spark, seed, views):
    rows = random_ledger(seed)
    ledger = spark.createDataFrame(rows, SCHEMA).cache()
    held = {}
    for r in graph.holdings(ledger, views).collect():
        held.setdefault((r["view_ts"].timestamp(), r["window_ms"]), set()).add((r["trader"], r["asset"]))
    weights = {}
    for r in metrics.edge_weight(ledger, views).collect():
        weights.setdefault((r["view_ts"].timestamp(), r["window_ms"]), {})[(r["buyer"], r["seller"])] = r["weight"]
    strength = {}
    for r in metrics.trader_strength(ledger, views).collect():
        strength.setdefault((r["view_ts"].timestamp(), r["window_ms"]), {})[r["trader"]] = (r["purchased"], r["sold"])
    starts = {}
    for r in graph.holdings(ledger, views).collect():
        starts[(r["view_ts"].timestamp(), r["window_ms"], r["trader"], r["asset"])] = r["acquired_ts"].timestamp()
    for view_ts in views.view_times():
        for w in views.windows:
            key = (view_ts.timestamp(), int(w / timedelta(milliseconds=1)))
            want_held, want_weights, want_strength = replay(rows, view_ts, w)
            assert held.get(key, set()) == want_held, key
            assert weights.get(key, {}) == want_weights, key
            assert strength.get(key, {}) == want_strength, key
            for trader, asset in want_held:
                assert starts[(*key, trader, asset)] == holding_start(rows, view_ts, w, trader, asset).timestamp()


def holding_start(rows, view_ts, w, trader, asset):
    """The first acquire after the trader's last release of the asset inside the view."""
    events = []
    for seq, ts, a, seller, _, buyer, *_ in rows:
        if a == asset and in_view(ts, view_ts, w):
            if buyer == trader:
                events.append((ts, seq, 0))
            if seller == trader:
                events.append((ts, seq, 1))
    events.sort()
    start = None
    for ts, _, step in events:
        if step == 1:
            start = None
        elif start is None:
            start = ts
    return start
