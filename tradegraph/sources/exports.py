"""Readers of raw sale export lines into the typed ledger.

Two readers exist because exports come in two shapes:

* :func:`read_quoted_sales` splits each line on commas outside double quotes, unquotes
  and trims every field, and validates the line; invalid lines are quarantined.
* :func:`read_ragged_sales` splits on every comma, ignoring quotes, and takes the time,
  collection and category counted from the end of the line, so extra commas inside a
  description do no harm.

Both take a DataFrame of lines (``line_id``, ``file_name``, ``line``), so they serve batch
tables, text files read with ``spark.read.text`` and streams alike.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tradegraph.functions.columns import as_column, try_cast
from tradegraph.functions.numeric import cents
from tradegraph.functions.text import strip_space
from tradegraph.functions.time import parse_utc_time, utc_date

HEADER_FIRST_FIELD = "smart_contract"
MIN_FIELDS = 19
# A field of a line that starts with an added comma: runs of characters other than comma and
# quote, or quoted segments; a segment that is never closed ends with the line.  The
# possessive quantifiers keep the regex engine from recursing once per character.
QUOTED_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'

LEDGER_COLUMNS = [
    "seq", "ts", "date", "asset", "seller", "seller_username", "buyer", "buyer_username",
    "price_crypto", "currency", "price_usd", "collection", "category",
]

LEDGER_SCHEMA = (
    "seq bigint, ts timestamp, date date, asset string, seller string, seller_username string, buyer string, buyer_username string, "
    "price_crypto decimal(38,18), currency string, price_usd decimal(38,18), collection string, category string"
)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all export files under a folder, each with an id and its file.

    Files are split over tasks, so a line's number in its file is not known and stays null.
    """
    lines = spark.read.options(recursiveFileLookup="true", lineSep="\n").text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


def quoted_fields(line="line") -> Column:
    """The fields of a CSV line split on commas outside quotes, unquoted and trimmed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), as_column(line)), F.lit(QUOTED_FIELD), 1)

    def clean(x: Column) -> Column:
        t = strip_space(x)
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
        return strip_space(F.when(quoted, inner).otherwise(t))

    return F.transform(raw, clean)


def _nullify_empty(value: Column) -> Column:
    return F.when(value != "", value)


def _pick(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _from_end(fields: Column, k: int) -> Column:
    return F.get(fields, F.size(fields) - k)


def checked_sales(lines: DataFrame) -> DataFrame:
    """Typed fields of each line that is neither blank nor a header, and why it is no sale (``reason``).

    A line is a sale, and its reason null, with at least 19 fields, a parsable time, non-empty
    asset, seller and buyer, and a decimal crypto price.  ``seq`` is the line id.
    """
    parsed = lines.where(strip_space(F.col("line")) != "").withColumn("_f", quoted_fields("line"))
    parsed = parsed.where(F.coalesce(_pick(F.col("_f"), 0), F.lit("")) != HEADER_FIRST_FIELD)
    f = F.col("_f")
    n = F.size(f)
    wide = n >= MIN_FIELDS
    ts = F.when(wide, parse_utc_time(_from_end(f, 5)))
    asset, seller, buyer = _pick(f, 1), _pick(f, 3), _pick(f, 5)
    price_crypto = F.when(wide, try_cast(_pick(f, 11), "decimal(38,18)"))
    typed = parsed.select(
        "line_id",
        "file_name",
        "line_no",
        F.col("line_id").alias("seq"),
        ts.alias("ts"),
        asset.alias("asset"),
        seller.alias("seller"),
        _nullify_empty(_pick(f, 4)).alias("seller_username"),
        buyer.alias("buyer"),
        _nullify_empty(_pick(f, 6)).alias("buyer_username"),
        price_crypto.alias("price_crypto"),
        _pick(f, 12).alias("currency"),
        F.when(wide, try_cast(_pick(f, 13), "decimal(38,18)")).alias("price_usd"),
        _nullify_empty(_pick(f, 15)).alias("description"),
        F.when(wide, _nullify_empty(_from_end(f, 2))).alias("collection"),
        F.when(wide, _from_end(f, 1)).alias("category"),
        wide.alias("_wide"),
    )
    present = (F.coalesce(F.col("asset"), F.lit("")) != "") & (F.coalesce(F.col("seller"), F.lit("")) != "") & (F.coalesce(F.col("buyer"), F.lit("")) != "")
    reason = (
        F.when(~F.col("_wide"), F.lit("fewer than 19 fields"))
        .when(F.col("ts").isNull(), F.lit("time does not parse"))
        .when(~present, F.lit("missing asset, seller or buyer"))
        .when(F.col("price_crypto").isNull(), F.lit("crypto price does not parse"))
    )
    return typed.withColumn("reason", reason).withColumn("date", utc_date("ts"))


def read_quoted_sales(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sales from valid lines and the quarantined lines with a reason (see :func:`checked_sales`)."""
    checked = checked_sales(lines)
    sales = checked.where(F.col("reason").isNull()).select(*LEDGER_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")
    return sales, quarantine


def read_ragged_sales(lines: DataFrame) -> DataFrame:
    """Sales from headerless lines split on every comma, with cent prices.

    Keeps each line with at least 19 pieces whose first piece is not ``smart_contract``;
    the time is null when it does not parse; usernames stay as empty strings.
    """
    pieces = lines.withColumn("_p", F.transform(F.split(F.col("line"), ",", -1), strip_space))
    p = F.col("_p")
    kept = pieces.where((F.size(p) >= MIN_FIELDS) & (_pick(p, 0) != HEADER_FIRST_FIELD))
    ts = parse_utc_time(_from_end(p, 5))
    return kept.select(
        F.col("line_id").alias("seq"),
        ts.alias("ts"),
        utc_date(ts).alias("date"),
        _pick(p, 1).alias("asset"),
        _pick(p, 3).alias("seller"),
        _pick(p, 4).alias("seller_username"),
        _pick(p, 5).alias("buyer"),
        _pick(p, 6).alias("buyer_username"),
        cents(try_cast(_pick(p, 11), "decimal(38,18)")).alias("price_crypto"),
        _pick(p, 12).alias("currency"),
        cents(try_cast(_pick(p, 13), "decimal(38,18)")).alias("price_usd"),
        _from_end(p, 2).alias("collection"),
        _from_end(p, 1).alias("category"),
    )


def write_ledger(sales: DataFrame, quarantine: DataFrame, path: str) -> str:
    """Write one load run: the ledger partitioned by sale date and the quarantined lines.

    Each run goes to a new folder ``<path>/run=<time>-<id>``; the newest complete run is the
    current table (see :func:`latest_run`), so a rerun replaces the table without appending
    to it and without deleting anything.  Rows are range-partitioned by (date, seq) first,
    so each task writes a contiguous run of dates and a busy day is split over several tasks.
    """
    run = f"{path}/run={int(time.time() * 1000):015d}-{uuid.uuid4().hex}"
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sales.repartitionByRange(parts, "date", "seq").write.mode("errorifexists").partitionBy("date").parquet(f"{run}/ledger")
    quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return run


def read_ledger(spark, path: str) -> DataFrame:
    """The ledger of the newest load run, also if that run found no valid sale."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{latest_run(spark, path)}/ledger").select(*LEDGER_COLUMNS)


def latest_run(spark, path: str) -> str:
    """The newest complete load run under ``path``."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    runs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "quarantine/_SUCCESS")
        if status.isDirectory() and name.startswith("run=") and fs.exists(done):
            runs.append(name)
    if not runs:
        raise FileNotFoundError(f"no complete load run under {path}")
    return f"{path}/{max(runs)}"
