"""Streams agree with their batch counterparts over several out-of-order batches."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.fixtures import NINE_SALES, trades_frame
from tests.test_sources import HEADER, SALE_LINE, lines_frame
from tradegraph.sources.exports import read_quoted_sales
from tradegraph.streaming import ingest
from tradegraph.streaming import changelog, metrics, upsert
from tradegraph.operators import graph


def arrivals(spark, batches):
    """Write made-up trades as one folder per arriving batch; return the inbox folder."""
    inbox = tempfile.mkdtemp(prefix="tradegraph-inbox-")
    for i, rows in enumerate(batches):
        trades_frame(spark, rows).coalesce(1).write.parquet(os.path.join(inbox, f"batch-{i:04d}"))
    return inbox


def stream_of(spark, inbox):
    return spark.readStream.schema(metrics.TRADES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(inbox, "*/"))


# The nine sales delivered out of order, with one sale delivered twice.
BATCHES = [NINE_SALES[5:], NINE_SALES[:3], NINE_SALES[3:5] + NINE_SALES[:1]]


def test_stream_holdings_matches_batch(spark):
    inbox = arrivals(spark, BATCHES)
    work = tempfile.mkdtemp(prefix="tradegraph-stream-")
    metrics.start_changelog(metrics.holding_updates(stream_of(spark, inbox)), metrics.HOLDING_KEY, f"{work}/log", f"{work}/cp").awaitTermination()
    got = {(r["trader"], r["asset"]): r["held"] for r in changelog.current_rows(spark, f"{work}/log", ["trader", "asset"]).collect()}
    held = {k for k, v in got.items() if v}
    assert held == {("A", "n4"), ("B", "n1"), ("B", "n2"), ("B", "n3"), ("B", "n5"), ("E", "n3")}
    assert got[("E", "n6")] is False


def test_stream_strength_restart_does_not_double_count(spark):
    inbox = tempfile.mkdtemp(prefix="tradegraph-inbox-")
    work = tempfile.mkdtemp(prefix="tradegraph-stream-")
    for i, rows in enumerate(BATCHES):
        trades_frame(spark, rows).coalesce(1).write.parquet(os.path.join(inbox, f"batch-{i:04d}"))
        metrics.start_changelog(metrics.strength_updates(stream_of(spark, inbox)), metrics.STRENGTH_KEY, f"{work}/log", f"{work}/cp").awaitTermination()
    got = changelog.current_rows(spark, f"{work}/log", ["view_ts", "window_ms", "trader"])
    day = got.where(F.col("view_ts") == F.lit("2019-11-22 00:00:00").cast("timestamp"))
    strengths = {r["trader"]: r["strength"] for r in day.collect()}
    # sale 1 arrives twice, so B and A each count one more trade than in the golden view
    assert strengths == {"A": 3, "B": 5, "C": 2}


def test_upsert_is_idempotent_per_batch(spark):
    root = tempfile.mkdtemp(prefix="tradegraph-assets-")
    frames = [trades_frame(spark, rows) for rows in BATCHES]
    for i, df in enumerate(frames):
        upsert.upsert_batch(df, root, i)
    first = sorted(map(tuple, upsert.current_assets(spark, root).collect()))
    upsert.upsert_batch(frames[1], root, 1)
    assert sorted(map(tuple, upsert.current_assets(spark, root).collect())) == first
    rows = {r["asset"]: r for r in upsert.current_assets(spark, root).collect()}
    assert rows["n1"]["sales"] == 4 and rows["n1"]["seller"] == "C" and rows["n4"]["price_usd"] == 0
    batch = graph.asset_vertices(trades_frame(spark, NINE_SALES)).collect()
    assert {r["asset"]: r["category"] for r in batch} == {a: r["category"] for a, r in rows.items()}


def test_export_ingest_resumes_without_loss_or_repeats(spark):
    # Made-up export lines: a header, valid sales, a blank line and a short line.
    lines = [HEADER] + [SALE_LINE.replace("n1", f"n{i}") for i in range(1, 9)] + ["", "x,n9,x"]
    frame = lines_frame(spark, lines)
    inbox = tempfile.mkdtemp(prefix="tradegraph-lines-")
    work = tempfile.mkdtemp(prefix="tradegraph-ingest-")
    for i, (lo, hi) in enumerate([(1, 5), (6, 11)]):
        frame.where(F.col("line_id").between(lo, hi)).coalesce(1).write.parquet(os.path.join(inbox, f"batch-{i:04d}"))
        stream = spark.readStream.schema(ingest.EXPORT_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(inbox, "*/"))
        ingest.run_export_ingest(stream, f"{work}/out", f"{work}/cp")
    got = sorted(r["seq"] for r in spark.read.parquet(f"{work}/out/ledger").collect())
    want_sales, want_quarantine = read_quoted_sales(frame)
    assert got == sorted(r["seq"] for r in want_sales.collect()) == list(range(2, 10))
    assert sorted(r["line_id"] for r in spark.read.parquet(f"{work}/out/quarantine").collect()) == [r["line_id"] for r in want_quarantine.collect()] == [11]
