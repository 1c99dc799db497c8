"""Incremental load of export lines into the typed ledger.

The stream reads arriving Parquet or text files of export lines, applies the same
quote-aware parsing and validation as the batch load, and writes valid sales and
quarantined lines to two file sinks.  File sinks commit each micro-batch atomically in
their metadata log, so a stop at any point and a restart lose and repeat nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradegraph.sources.exports import read_quoted_sales

EXPORT_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"


def export_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of export lines from Parquet files arriving in ``folder``."""
    return spark.readStream.schema(EXPORT_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def start_export_ingest(lines: DataFrame, target: str, checkpoint: str) -> list[StreamingQuery]:
    """Start the ingest of a line stream into ``<target>/ledger`` and ``<target>/quarantine``.

    Returns the two running queries; each stops once all available input is processed.
    """
    sales, quarantine = read_quoted_sales(lines)
    ledger_q = (
        sales.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/ledger")
        .partitionBy("date")
        .trigger(availableNow=True)
        .start(f"{target}/ledger")
    )
    quarantine_q = (
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start(f"{target}/quarantine")
    )
    return [ledger_q, quarantine_q]


def run_export_ingest(lines: DataFrame, target: str, checkpoint: str) -> None:
    """Process all available lines and wait until both sinks have committed them."""
    for query in start_export_ingest(lines, target, checkpoint):
        query.awaitTermination()
