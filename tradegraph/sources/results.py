"""Readers of headerless metric result parts (edge weight, trader strength, degree).

Result lines start with the view time in epoch ms and the window in ms.  A line is parsed
by splitting on commas (the fields never hold commas: portfolio strings replace them).
Blank lines are skipped; lines of the wrong width or without integer view keys are rejected
and can be reported with their line id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tradegraph.functions.columns import try_cast

from tradegraph.functions.text import strip_space
from tradegraph.functions.time import from_epoch_ms, is_view_time

# Field names of each result kind, after view_ms and window_ms.
RESULT_FIELDS = {
    "edge_weight": ["buyer", "seller", "weight"],
    "trader_strength": ["trader", "spent", "gained", "purchased", "sold", "strength", "activity", "purchased_info", "sold_info"],
    "trader_degree": ["trader", "in_degree", "out_degree", "total_degree"],
}
INTEGER_FIELDS = {"weight", "purchased", "sold", "strength", "activity", "in_degree", "out_degree", "total_degree"}
DECIMAL_FIELDS = {"spent", "gained"}


def result_kind(file_name="file_name") -> F.Column:
    """The result kind: the folder after ``results/`` in a part's file name."""
    return F.regexp_extract(F.col(file_name), r"^results/([^/]+)/", 1)


def split_result_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Non-blank result lines with their comma-separated ``fields`` and ``kind``."""
    out = lines.withColumn("kind", result_kind())
    if kind is not None:
        out = out.where(F.col("kind") == F.lit(kind))
    return out.where(strip_space("line") != "").withColumn("fields", F.split(F.col("line"), ",", -1))


def _typed(fields: F.Column, i: int, name: str) -> F.Column:
    raw = F.get(fields, i)
    if name in INTEGER_FIELDS:
        return try_cast(raw, "bigint").alias(name)
    if name in DECIMAL_FIELDS:
        return try_cast(raw, "decimal(38,18)").alias(name)
    return raw.alias(name)


def parse_results(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of one result kind and the rejected lines with a reason."""
    names = RESULT_FIELDS[kind]
    split = split_result_lines(lines, kind)
    view_ms = try_cast(F.get("fields", 0), "bigint")
    window_ms = try_cast(F.get("fields", 1), "bigint")
    width_ok = F.size("fields") == F.lit(len(names) + 2)
    keys_ok = F.coalesce(is_view_time(view_ms), F.lit(False)) & window_ms.isNotNull()
    rows = split.where(width_ok & keys_ok).select(
        "result_line_id",
        from_epoch_ms(view_ms).alias("view_ts"),
        window_ms.alias("window_ms"),
        *[_typed(F.col("fields"), i + 2, n) for i, n in enumerate(names)],
    )
    reason = F.when(~width_ok, F.lit("field count")).otherwise(F.lit("view time or window not an integer"))
    rejected = split.where(~(width_ok & keys_ok)).select("result_line_id", "file_name", "line_no", reason.alias("reason"))
    return rows, rejected


def read_result_parts(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """As :func:`parse_results`, from a folder of parts such as ``write_view_results`` writes."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.monotonically_increasing_id().alias("result_line_id"),
        F.concat(F.lit(f"results/{kind}/"), F.element_at(F.split(F.input_file_name(), "/"), -1)).alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    return parse_results(lines, kind)


def edge_weight_results(lines: DataFrame) -> DataFrame:
    return parse_results(lines, "edge_weight")[0]


def trader_strength_results(lines: DataFrame) -> DataFrame:
    return parse_results(lines, "trader_strength")[0]


def trader_degree_results(lines: DataFrame) -> DataFrame:
    return parse_results(lines, "trader_degree")[0]
