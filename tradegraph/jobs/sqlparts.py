"""SQL fragments for the naive, range-join form of views, used by the check queries."""

from __future__ import annotations

from datetime import timedelta

from tradegraph.functions.time import to_ms, utc


def tz(value) -> str:
    """A TIMESTAMPTZ literal for an instant."""
    return f"TIMESTAMPTZ '{utc(value).strftime('%Y-%m-%d %H:%M:%S')}+00'"


def views_cte(start, end, step=timedelta(days=1), windows=(timedelta(days=2),)) -> str:
    """``views(view_ts, window_ms)``: the grid from start to end, plus an off-grid end."""
    step_s = int(step.total_seconds())
    win = ", ".join(f"({to_ms(w)}::BIGINT)" for w in windows)
    return (
        "views AS (SELECT view_ts, window_ms FROM ("
        f"SELECT unnest(generate_series({tz(start)}, {tz(end)}, INTERVAL {step_s} SECOND)) AS view_ts "
        f"UNION SELECT {tz(end)}) g, (VALUES {win}) ws(window_ms))"
    )


def point_cte(at) -> str:
    return f"views AS (SELECT {tz(at)} AS view_ts, 0::BIGINT AS window_ms)"


IN_VIEW = "x.ts <= v.view_ts AND (v.window_ms = 0 OR x.ts > v.view_ts - to_milliseconds(v.window_ms))"

UTC_DATE = "CAST(timezone('UTC', {0}) AS DATE)"

# Sales inside each view, one row per (view, ledger row).
VIEW_SALES = f"view_sales AS (SELECT v.view_ts, v.window_ms, x.* FROM views v JOIN trades x ON {IN_VIEW})"

# Ownership events inside each view and the pairs whose last event is an acquire.
VIEW_HOLDINGS = (
    "events AS (SELECT ts, seq, 0 AS step, buyer AS trader, asset FROM trades "
    "UNION ALL SELECT ts, seq, 1 AS step, seller AS trader, asset FROM trades), "
    f"view_events AS (SELECT v.view_ts, v.window_ms, x.* FROM views v JOIN events x ON {IN_VIEW}), "
    "ranked_events AS (SELECT *, row_number() OVER (PARTITION BY view_ts, window_ms, trader, asset "
    "ORDER BY ts DESC, seq DESC, step DESC) AS rn FROM view_events), "
    "view_holdings AS (SELECT view_ts, window_ms, trader, asset FROM ranked_events WHERE rn = 1 AND step = 0)"
)

# The seller of each asset's latest sale inside each view.
VIEW_LATEST = (
    "ranked_sales AS (SELECT *, row_number() OVER (PARTITION BY view_ts, window_ms, asset "
    "ORDER BY ts DESC, seq DESC, seller DESC NULLS LAST, buyer DESC NULLS LAST, price_usd DESC NULLS LAST) AS rn FROM view_sales), "
    "view_latest AS (SELECT view_ts, window_ms, asset, seller, price_usd FROM ranked_sales WHERE rn = 1)"
)

VIEW_EDGE_WEIGHTS = (
    "view_weights AS (SELECT h.view_ts, h.window_ms, h.trader AS buyer, l.seller, count(*)::BIGINT AS weight "
    "FROM view_holdings h JOIN view_latest l USING (view_ts, window_ms, asset) GROUP BY ALL)"
)

VIEW_ROLES = (
    "view_roles AS (SELECT view_ts, window_ms, ts, buyer AS trader, coalesce(price_usd, 0) AS spent, "
    "0::DECIMAL(38,18) AS gained, 1 AS purchased, 0 AS sold FROM view_sales UNION ALL "
    "SELECT view_ts, window_ms, ts, seller AS trader, 0::DECIMAL(38,18), coalesce(price_usd, 0), 0, 1 FROM view_sales)"
)

VIEW_STRENGTH = (
    "view_strength AS (SELECT view_ts, window_ms, trader, sum(spent)::DECIMAL(38,18) AS spent, "
    "sum(gained)::DECIMAL(38,18) AS gained, sum(purchased)::BIGINT AS purchased, sum(sold)::BIGINT AS sold, "
    "(sum(purchased) + sum(sold))::BIGINT AS strength, "
    f"count(DISTINCT {UTC_DATE.format('ts')})::BIGINT AS activity FROM view_roles GROUP BY ALL)"
)

VIEW_DEGREE = (
    "view_pairs AS (SELECT DISTINCT view_ts, window_ms, buyer, seller FROM view_sales), "
    "view_degree AS (SELECT view_ts, window_ms, trader, sum(is_in)::BIGINT AS in_degree, sum(is_out)::BIGINT AS out_degree, "
    "(sum(is_in) + sum(is_out))::BIGINT AS total_degree FROM ("
    "SELECT view_ts, window_ms, seller AS trader, 1 AS is_in, 0 AS is_out FROM view_pairs UNION ALL "
    "SELECT view_ts, window_ms, buyer AS trader, 0, 1 FROM view_pairs) GROUP BY ALL)"
)

VIEW_TRADERS = (
    "view_traders AS (SELECT DISTINCT view_ts, window_ms, buyer AS trader FROM view_sales "
    "UNION SELECT DISTINCT view_ts, window_ms, seller FROM view_sales)"
)


def with_clause(*parts: str) -> str:
    return "WITH " + ", ".join(parts) + " "


def half_up_double(a: str, b: str, digits: int) -> str:
    """SQL for ``a / b`` rounded half up to ``digits`` places, as a double; null if b is 0."""
    scale = 10**digits
    q = f"((2 * ({a})::HUGEINT * {scale} + ({b})::HUGEINT) // (2 * ({b})::HUGEINT))"
    return f"(CASE WHEN ({b}) > 0 THEN {q}::DOUBLE / {scale} END)"


def half_up_decimal(a: str, b: str, digits: int) -> str:
    """As :func:`half_up_double`, as DECIMAL(38, digits)."""
    scale = 10**digits
    q = f"((2 * ({a})::HUGEINT * {scale} + ({b})::HUGEINT) // (2 * ({b})::HUGEINT))"
    unit = "0." + "0" * (digits - 1) + "1"
    return f"(CASE WHEN ({b}) > 0 THEN ({q}::DECIMAL(38,0) * {unit}::DECIMAL({digits + 1},{digits}))::DECIMAL(38,{digits}) END)"
