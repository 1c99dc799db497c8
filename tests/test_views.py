"""View assignment and interval expansion against brute force over every view."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tradegraph.plans.views import Views, assign_views, expand_intervals

START = datetime(2020, 1, 1, tzinfo=timezone.utc)


def random_times(n, seed):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        base = START + timedelta(days=rng.randint(-40, 45))
        # endpoints of the grid on purpose, plus arbitrary seconds
        out.append(base if rng.random() < 0.3 else base + timedelta(seconds=rng.randint(0, 86399)))
    return out


def brute_views(views, ts):
    hits = []
    for t in views.view_times():
        for w in views.windows:
            if ts <= t and (w == timedelta(0) or ts > t - w):
                hits.append((t, int(w / timedelta(milliseconds=1))))
    return hits


CASES = [
    Views.range(START, START + timedelta(days=20), timedelta(days=1), [timedelta(days=1), timedelta(days=7), timedelta(days=30)]),
    Views.range(START, START + timedelta(days=10, hours=5), timedelta(days=2), [timedelta(hours=1), timedelta(days=3)]),
    Views.range(START, START + timedelta(days=5), timedelta(days=1), [timedelta(0)]),
    Views.point(START + timedelta(days=3)),
]


@pytest.mark.parametrize("views", CASES)
def test_assign_views_matches_brute_force(spark, views):
    times = random_times(400, 7)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id INT, ts TIMESTAMP")
    got = sorted((r["id"], r["view_ts"].replace(tzinfo=timezone.utc), r["window_ms"]) for r in assign_views(df, views).collect())
    want = sorted((i, t, w) for i, ts in enumerate(times) for t, w in brute_views(views, ts))
    assert [(i, t.timestamp(), w) for i, t, w in got] == [(i, t.timestamp(), w) for i, t, w in want]


@pytest.mark.parametrize("views", CASES)
def test_expand_intervals_matches_brute_force(spark, views):
    rng = random.Random(11)
    starts = random_times(300, 3)
    rows = []
    for i, f in enumerate(starts):
        to = None if rng.random() < 0.3 else f + timedelta(seconds=rng.choice([0, 1, 3600, 86400, 86400 * 4, rng.randint(0, 86400 * 20)]))
        rows.append((i, f, to))
    df = spark.createDataFrame(rows, "id INT, valid_from TIMESTAMP, valid_to TIMESTAMP")
    got = sorted((r["id"], r["view_ts"].timestamp(), r["window_ms"]) for r in expand_intervals(df, views).collect())
    want = []
    for i, f, to in rows:
        for t in views.view_times():
            for w in views.windows:
                live = f <= t and (to is None or t < to) and (w == timedelta(0) or f > t - w)
                if live:
                    want.append((i, t.timestamp(), int(w / timedelta(milliseconds=1))))
    assert got == sorted(want)


def test_off_grid_end_is_a_view():
    v = Views.range(START, START + timedelta(days=2, hours=12), timedelta(days=1), [timedelta(days=1)])
    assert v.view_times()[-1] == START + timedelta(days=2, hours=12)
    assert len(v.view_times()) == 4
