"""Export loading jobs and the two end-to-end runs (market reports, network metric parts)."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

from tradegraph.functions.time import from_epoch_ms
from tradegraph.jobs import distributions as dist_jobs
from tradegraph.jobs.network import ASSET_SNAPSHOT_SQL_BODY, HOLDING_DEGREE_WINDOWED_SQL, PORTFOLIO_CTE, PORTFOLIO_STRINGS_BODY
from tradegraph.jobs.sqlparts import (
    VIEW_DEGREE,
    VIEW_EDGE_WEIGHTS,
    VIEW_HOLDINGS,
    VIEW_LATEST,
    VIEW_ROLES,
    VIEW_SALES,
    VIEW_STRENGTH,
    tz,
    views_cte,
    with_clause,
)
from tradegraph.operators import market, metrics
from tradegraph.plans.views import VIEW_KEY, Views
from tradegraph.session import read_table, scratch_folder
from tradegraph.sources.exports import read_export_lines, read_ledger, read_quoted_sales, read_ragged_sales, write_ledger
from tradegraph.sources.reports import read_report_csv, read_view_results, text_from_line, text_to_line, write_report_csv, write_view_results

DAY = timedelta(days=1)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")


def _ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _clean(x: str) -> str:
    t = _ws(x)
    return _ws(f"CASE WHEN {t} LIKE '\"%\"' AND length({t}) >= 2 THEN replace(substring({t}, 2, length({t}) - 2), '\"\"', '\"') ELSE {t} END")


QUOTED_FIELDS_SQL = f"list_transform(regexp_extract_all(line, '(?:^|,)((?:[^,\"]+|\"[^\"]*\")*)', 1), lambda x: {_clean('x')})"

LOAD_QUOTED_EXPORT_SQL = f"""
WITH l AS (SELECT line_id, {QUOTED_FIELDS_SQL} AS f FROM export_lines WHERE {_ws('line')} <> ''),
h AS (SELECT * FROM l WHERE coalesce(f[1], '') <> 'smart_contract' AND len(f) >= 19),
t AS (SELECT line_id, f, try_strptime(f[len(f) - 4], '%Y-%m-%d %H:%M:%S') AS ts, TRY_CAST(f[12] AS DECIMAL(38,18)) AS pc FROM h)
SELECT line_id AS seq, ts, CAST(ts AS DATE) AS date, f[2] AS asset, f[4] AS seller, nullif(f[5], '') AS seller_username,
  f[6] AS buyer, nullif(f[7], '') AS buyer_username, pc AS price_crypto, f[13] AS currency,
  TRY_CAST(f[14] AS DECIMAL(38,18)) AS price_usd, nullif(f[len(f) - 1], '') AS collection, f[len(f)] AS category
FROM t WHERE ts IS NOT NULL AND pc IS NOT NULL AND coalesce(f[2], '') <> '' AND coalesce(f[4], '') <> '' AND coalesce(f[6], '') <> ''
"""


def load_quoted_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load export lines into the ledger with the quote-aware reader.

    Each run writes the ledger partitioned by date, with the quarantined lines beside it,
    as a new run under ``target``; the newest run is the table, and it is read back.
    """
    target = target or scratch_folder(spark, "quoted-export")
    sales, quarantine = read_quoted_sales(_lines(spark, root))
    write_ledger(sales, quarantine, target)
    return read_ledger(spark, target)


def quarantined_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank, non-header export lines that are not valid sales, with a reason."""
    return read_quoted_sales(_lines(spark, root))[1]


def _cents_sql(x: str) -> str:
    return f"round(TRY_CAST({x} AS DECIMAL(38,18)), 2)::DECIMAL(38,2)"


LOAD_RAGGED_EXPORT_SQL = f"""
WITH p AS (SELECT line_id, list_transform(string_split(line, ','), lambda x: {_ws('x')}) AS f FROM export_lines),
k AS (SELECT *, try_strptime(f[len(f) - 4], '%Y-%m-%d %H:%M:%S') AS ts FROM p WHERE len(f) >= 19 AND f[1] <> 'smart_contract')
SELECT line_id AS seq, ts, CAST(ts AS DATE) AS date, f[2] AS asset, f[4] AS seller, f[5] AS seller_username, f[6] AS buyer,
  f[7] AS buyer_username, {_cents_sql('f[12]')} AS price_crypto, f[13] AS currency, {_cents_sql('f[14]')} AS price_usd,
  f[len(f) - 1] AS collection, f[len(f)] AS category
FROM k
"""


def load_ragged_export(spark: SparkSession, root: str) -> DataFrame:
    """Load headerless export lines by splitting on every comma, fields taken from both ends."""
    return read_ragged_sales(_lines(spark, root))


STRENGTH_RANGE_START = "2019-11-19 00:00:00"
STRENGTH_RANGE_END = "2019-12-20 00:00:00"
STRENGTH_COLUMNS = ["trader", "spent", "gained", "purchased", "sold", "strength", "activity", "purchased_info", "sold_info"]
STRENGTH_PARTS_SCHEMA = (
    "view_ms BIGINT, window_ms BIGINT, trader STRING, spent DECIMAL(38,18), gained DECIMAL(38,18), purchased BIGINT, "
    "sold BIGINT, strength BIGINT, activity BIGINT, purchased_info STRING, sold_info STRING"
)


STRENGTH_RANGE_RUN_SQL = (
    with_clause(views_cte(STRENGTH_RANGE_START, STRENGTH_RANGE_END, DAY, (timedelta(days=2),)), VIEW_SALES, VIEW_ROLES, VIEW_STRENGTH)
    + PORTFOLIO_CTE
    + PORTFOLIO_STRINGS_BODY.replace("\nSELECT view_ts, window_ms, trader,", ", strings AS (SELECT view_ts, window_ms, trader,", 1)
    + """)
SELECT epoch_ms(s.view_ts) AS view_ms, s.window_ms, s.trader, s.spent, s.gained, s.purchased, s.sold, s.strength, s.activity,
  coalesce(p.purchased_info, '') AS purchased_info, coalesce(p.sold_info, '') AS sold_info
FROM view_strength s LEFT JOIN strings p USING (view_ts, window_ms, trader)
"""
)


def strength_rows(trades: DataFrame, views: Views) -> DataFrame:
    """Trader strength per view joined with the trader's portfolio strings."""
    strength = metrics.trader_strength(trades, views)
    portfolio = metrics.portfolio_strings(trades, views)
    return strength.join(portfolio, [*VIEW_KEY, "trader"], "left").select(
        *VIEW_KEY,
        *STRENGTH_COLUMNS[:-2],
        F.coalesce("purchased_info", F.lit("")).alias("purchased_info"),
        F.coalesce("sold_info", F.lit("")).alias("sold_info"),
    )


def strength_range_run(
    spark: SparkSession, root: str, target: str | None = None, start=STRENGTH_RANGE_START, end=STRENGTH_RANGE_END, step=DAY, windows=(timedelta(days=2),)
) -> DataFrame:
    """The network run: strength rows of every range view written as headerless parts.

    Parts go to one folder per window (``window=<ms>``); the rows are read back from them.
    """
    target = target or scratch_folder(spark, "strength-range")
    rows = strength_rows(read_table(spark, root, "trades"), Views.range(start, end, step, windows))
    write_view_results(rows, target, STRENGTH_COLUMNS)
    return read_strength_parts(spark, target)


def read_strength_parts(spark: SparkSession, path: str) -> DataFrame:
    """Trader strength rows from their parts, which hold an empty portfolio as nothing."""
    rows = read_view_results(spark, path, STRENGTH_PARTS_SCHEMA)
    return rows.withColumns({name: F.coalesce(name, F.lit("")) for name in ("purchased_info", "sold_info")})


# Fields of each metric's parts after view time and window: the subject first, the value last.
NETWORK_PARTS = {
    "edge_weight": "buyer STRING, seller STRING, weight BIGINT",
    "trader_degree": "trader STRING, in_degree BIGINT, out_degree BIGINT, total_degree BIGINT",
    "holding_degree": "trader STRING, degree BIGINT",
    "asset_snapshot": "asset STRING, collection STRING, category STRING, price_usd DECIMAL(38,18)",
}
MINUTE = timedelta(minutes=1)
RANGE_VIEWS_CTE = views_cte(STRENGTH_RANGE_START, STRENGTH_RANGE_END, DAY, (timedelta(days=2),))
# With a step and window of one minute, a sale lies in the view that ends its minute.
MINUTE_SALES_CTE = (
    "view_sales AS (SELECT to_timestamp(ceil(epoch(ts) / 60) * 60) AS view_ts, 60000::BIGINT AS window_ms, * FROM trades "
    f"WHERE ts > {tz(STRENGTH_RANGE_START)} - INTERVAL 1 MINUTE AND ts <= {tz(STRENGTH_RANGE_END)})"
)

NETWORK_RANGE_RUN_SQL = f"""
SELECT 'edge_weight' AS metric, epoch_ms(view_ts) AS view_ms, window_ms, buyer AS subject, seller, weight::DECIMAL(38,18) AS value,
  NULL::BIGINT AS in_degree, NULL::BIGINT AS out_degree, NULL::VARCHAR AS collection, NULL::VARCHAR AS category
FROM ({with_clause(RANGE_VIEWS_CTE, VIEW_SALES, VIEW_HOLDINGS, VIEW_LATEST, VIEW_EDGE_WEIGHTS)} SELECT * FROM view_weights)
UNION ALL
SELECT 'trader_degree', epoch_ms(view_ts), window_ms, trader, '', total_degree, in_degree, out_degree, NULL, NULL
FROM ({with_clause(RANGE_VIEWS_CTE, VIEW_SALES, VIEW_DEGREE)} SELECT * FROM view_degree)
UNION ALL
SELECT 'holding_degree', epoch_ms(view_ts), window_ms, trader, '', degree, NULL, NULL, NULL, NULL FROM ({HOLDING_DEGREE_WINDOWED_SQL})
UNION ALL
SELECT 'asset_snapshot', epoch_ms(view_ts), window_ms, asset, '', price_usd, NULL, NULL, collection, category
FROM ({with_clause(MINUTE_SALES_CTE, VIEW_LATEST)} {ASSET_SNAPSHOT_SQL_BODY})
"""


def network_range_run(
    spark: SparkSession, root: str, target: str | None = None, start=STRENGTH_RANGE_START, end=STRENGTH_RANGE_END, step=DAY,
    windows=(timedelta(days=2),), snapshot_step=MINUTE,
) -> DataFrame:
    """Edge weights, trader and holding degrees, and asset snapshots per view, through their parts.

    Each metric's parts go to ``<target>/<metric>/window=<ms>``; all are read back into one
    table with a ``subject`` and ``value`` per row.  Snapshots have a finer grid of their own.
    """
    target = target or scratch_folder(spark, "network-range")
    trades = read_table(spark, root, "trades")
    views = Views.range(start, end, step, windows)
    rows = {
        "edge_weight": metrics.edge_weight(trades, views),
        "trader_degree": metrics.trader_degree(trades, views),
        "holding_degree": metrics.holding_degree(trades, views),
        "asset_snapshot": metrics.asset_snapshot(trades, Views.range(start, end, snapshot_step, (snapshot_step,))),
    }
    for metric, fields in NETWORK_PARTS.items():
        write_network_parts(rows[metric], f"{target}/{metric}", fields)
    return reduce(DataFrame.unionByName, [read_network_parts(spark, f"{target}/{metric}", metric) for metric in NETWORK_PARTS])


def write_network_parts(rows: DataFrame, path: str, fields: str) -> None:
    """Write a metric's rows as parts that keep every text as it is."""
    schema = StructType.fromDDL(fields)
    texts = {field.name: text_to_line(field.name) for field in schema if field.dataType == StringType()}
    write_view_results(rows.withColumns(texts), path, schema.names)


def read_network_parts(spark: SparkSession, path: str, metric: str) -> DataFrame:
    """A metric's parts as rows of the common table of subjects and values."""
    schema = StructType.fromDDL(NETWORK_PARTS[metric])
    parts = read_view_results(spark, path, f"view_ms BIGINT, window_ms BIGINT, {NETWORK_PARTS[metric]}")
    parts = parts.withColumns({field.name: text_from_line(field.name) for field in schema if field.dataType == StringType()})

    def given(name: str, kind: str):
        return (F.col(name) if name in schema.names else F.lit(None)).cast(kind).alias(name)

    return parts.select(
        F.lit(metric).alias("metric"), "view_ms", "window_ms", F.col(schema.names[0]).alias("subject"),
        F.col("seller") if "seller" in schema.names else F.lit("").alias("seller"),
        F.col(schema.names[-1]).cast("decimal(38,18)").alias("value"),
        given("in_degree", "bigint"), given("out_degree", "bigint"), given("collection", "string"), given("category", "string"),
    )


STUDY_START = "2018-01-01 00:00:00"
STUDY_END = "2021-05-01 00:00:00"
STUDY_WINDOWS = (timedelta(days=1), timedelta(days=7), timedelta(days=30))


def export_study(spark: SparkSession, folder: str, target: str | None = None, start=STUDY_START, end=STUDY_END, windows=STUDY_WINDOWS) -> DataFrame:
    """From a folder of sale export files to tail distributions of trader strength per view.

    Under ``target`` it leaves the ledger with its quarantined lines, the headerless strength
    parts and the distributions as a CSV with a header, which it returns.
    """
    target = target or scratch_folder(spark, "export-study")
    write_ledger(*read_quoted_sales(read_export_lines(spark, folder)), f"{target}/ledger")
    strength = strength_rows(read_ledger(spark, f"{target}/ledger"), Views.range(start, end, DAY, windows))
    write_view_results(strength, f"{target}/trader_strength", STRENGTH_COLUMNS)
    parts = read_strength_parts(spark, f"{target}/trader_strength")
    parts = parts.select(from_epoch_ms("view_ms").alias("view_ts"), "window_ms", "trader", "strength", "activity")
    tails = dist_jobs.strength_ccdf_table(parts, VIEW_KEY)
    write_report_csv(tails, f"{target}/strength_ccdf")
    return read_report_csv(spark, f"{target}/strength_ccdf", tails.schema)


def market_reports(trades: DataFrame) -> dict[str, DataFrame]:
    """The fifteen market reports over one ledger."""
    totals = market.market_totals(trades)
    return {
        "total_assets": totals.select("assets"),
        "total_transactions": totals.select("transactions"),
        "assets_per_currency": market.distinct_assets_by(trades, "currency"),
        "transactions_per_currency": market.sales_by(trades, "currency"),
        "assets_per_category": market.distinct_assets_by(trades, "category"),
        "assets_per_collection": market.distinct_assets_by(trades, "category", "collection", name="distinct_assets"),
        "transactions_per_category": market.sales_by(trades, "category"),
        "daily_volume": market.daily_volume(trades),
        "share_of_volume": market.share_of_volume(trades),
        "share_of_transactions": market.share_of_transactions(trades),
        "clean_dataset": market.clean_dataset(trades),
        "price_ccdf": dist_jobs.price_tail_table(dist_jobs._priced(trades), []),
        "unique_traders": totals.select("traders"),
        "unique_collections": totals.select("collections"),
        "price_ccdf_per_category": dist_jobs.price_tail_table(dist_jobs._priced(trades, "category"), ["category"]),
    }


def market_report_suite(spark: SparkSession, root: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """The market report run: load the ledger once, write fifteen CSV reports with a header.

    Returns one row per report with its folder and the number of rows read back.
    """
    target = target or scratch_folder(spark, "market-reports")
    trades = read_table(spark, root, "trades").drop("tx_hash", "ingested_at").persist()
    summary = None
    try:
        for name, df in market_reports(trades).items():
            path = f"{target}/{name}"
            if name == "clean_dataset":
                df = df.orderBy(*market.clean_order())
            write_report_csv(df, path, overwrite=overwrite)
            counted = read_report_csv(spark, path, df.schema).groupBy().count().select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), F.col("count").alias("rows")
            )
            summary = counted if summary is None else summary.unionByName(counted)
    finally:
        trades.unpersist()
    return summary
