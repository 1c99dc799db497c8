"""Report files: CSV with a header, headerless metric parts, and the sorted clean dataset.

CSV options are symmetric between writing and reading so that values with commas,
quotes, leading spaces or non-Latin letters, and nulls, come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tradegraph.functions.columns import as_column
from tradegraph.functions.time import epoch_ms

NULL_TEXT = "\\N"
LINE_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_report_csv(df: DataFrame, path: str, overwrite: bool = False, single_file: bool = False) -> None:
    """Write a report as CSV with a header line; fails if ``path`` exists unless ``overwrite``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(_mode(overwrite)).options(**CSV_OPTIONS).option("header", "true").csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a CSV report with a header, using a declared schema or inferring one."""
    reader = spark.read.options(**CSV_OPTIONS).option("header", "true").option("multiLine", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def view_result_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Metric rows as written to result parts: view time in epoch ms, window, then columns."""
    return df.select(epoch_ms("view_ts").alias("view_ms"), "window_ms", *columns)


def write_view_results(df: DataFrame, path: str, columns: list[str], overwrite: bool = False) -> None:
    """Write headerless metric parts, one folder per window size (``window=<ms>``).

    Every line starts with the view time in epoch ms and the window in ms.
    """
    rows = view_result_rows(df, columns).withColumn("window", F.col("window_ms"))
    money = {name: F.col(name).cast("string") for name, kind in rows.dtypes if kind.startswith("decimal")}
    rows = rows.withColumns(money)
    rows.write.mode(_mode(overwrite)).options(**CSV_OPTIONS).option("header", "false").option("emptyValue", "").partitionBy("window").csv(path)


def read_view_results(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the parts that :func:`write_view_results` wrote, of every window, with their schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("recursiveFileLookup", "true").csv(path)


def text_to_line(text) -> Column:
    r"""Text that fits one line of a part: ``\N`` for null, ``\n``, ``\r`` and ``\s`` for line
    feed, carriage return and the backslash itself."""
    escaped = as_column(text)
    for plain, written in LINE_ESCAPES:
        escaped = F.replace(escaped, F.lit(plain), F.lit(written))
    return F.coalesce(escaped, F.lit(NULL_TEXT))


def text_from_line(text) -> Column:
    """The text that :func:`text_to_line` encoded; parts hold empty text as nothing."""
    plain_text = F.coalesce(as_column(text), F.lit(""))
    restored = plain_text
    for plain, written in reversed(LINE_ESCAPES):
        restored = F.replace(restored, F.lit(written), F.lit(plain))
    return F.when(plain_text != NULL_TEXT, restored)


def write_sorted(df: DataFrame, path: str, order: list, overwrite: bool = False) -> None:
    """Write one data set globally sorted by ``order`` (range-partitioned, parallel write)."""
    df.orderBy(*order).write.mode(_mode(overwrite)).parquet(path)

