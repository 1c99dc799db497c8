"""Export files whose quoted fields hold line breaks, read in parallel.

A line break ends a record only outside double quotes, and whether a place is inside quotes
depends on everything before it in the file.  So each split of a file first counts its quotes;
the counts of the splits before it tell in which state it begins.  The same is done with the
number of records.  A file of any size is thus read by many tasks, and the result does not
depend on where it is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tradegraph.sources.exports import checked_sales

SPLIT = ["file_name", "split"]
SALE_COLUMNS = [
    "ts", "date", "asset", "seller", "seller_username", "buyer", "buyer_username", "price_crypto", "currency", "price_usd", "description", "collection", "category",
]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the files in a folder: ``file_name, record_no, record``.

    Records are numbered from 1 in each file.  If the folder is partitioned by ``file_name``,
    that names the file, and else its path does.  A file's last record may lack its line break
    or its closing quote.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name").cast("string") if "file_name" in raw.columns else F.col("_metadata.file_path")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    # Ids ascend within a split, which one task reads from its start to its end.
    lines = raw.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"), quotes.alias("quotes"))

    order = Window.partitionBy(*SPLIT).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("quotes_before", F.coalesce(F.sum("quotes").over(order), F.lit(0)))
    # How many records begin in a split depends on the state in which it begins.
    begins = lambda name: F.count_if(F.col("quotes_before") % 2 == name)
    splits = lines.groupBy(*SPLIT).agg(F.sum("quotes").alias("quotes"), begins(0).alias("if_outside"), begins(1).alias("if_inside"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    splits = splits.withColumn("begun", F.when(F.col("inside") == 0, F.col("if_outside")).otherwise(F.col("if_inside")))
    splits = splits.select(*SPLIT, "inside", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("records_before"))

    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = F.sum(F.when((F.col("quotes_before") + F.col("inside")) % 2 == 0, 1).otherwise(0)).over(so_far)
    numbered = lines.join(splits, SPLIT).select("file_name", (F.col("records_before") + begun).alias("record_no"), F.struct("split", "place", "line").alias("piece"))
    pieces = F.array_sort(F.collect_list("piece"))  # the lines of one record
    return numbered.groupBy("file_name", "record_no").agg(F.array_join(F.transform(pieces, lambda piece: piece["line"]), "\n").alias("record"))


def read_multiline_sales(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed sales of the export files in a folder, and the records that are none with the reason."""
    records = read_records(spark, path)
    checked = checked_sales(records.select(F.col("record_no").alias("line_id"), "file_name", F.col("record_no").alias("line_no"), F.col("record").alias("line")))
    checked = checked.withColumnRenamed("line_no", "record_no")
    sales = checked.where(F.col("reason").isNull()).select("file_name", "record_no", *SALE_COLUMNS)
    return sales, checked.where(F.col("reason").isNotNull()).select("file_name", "record_no", "reason")
