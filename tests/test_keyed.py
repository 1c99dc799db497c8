"""The keyed table equals one aggregation over all batches, and touches little of itself."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tradegraph.session import scratch_folder
from tradegraph.streaming.keyed import KeyedTable

SCHEMA = "id long, first int, last int, total long"
MERGE = {"first": F.min, "last": F.max, "total": F.sum}


def files(folder):
    return {os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.fixture
def table(spark):
    return KeyedTable(spark, scratch_folder(spark, "keyed"), ["id"], MERGE, buckets=8, pieces=3)


def test_batches_merge_to_one_aggregation(spark, table):
    rng, everything = random.Random(2), []
    for batch in range(9):
        rows = [(rng.choice([None, *range(40)]), value := rng.randint(0, 99), value, 1) for _ in range(rng.choice([0, 5, 60]))]
        everything += rows
        table.add(spark.createDataFrame(rows, SCHEMA), batch)
        assert all(len(pieces) <= 3 + bucket % 3 for bucket, pieces in table.newest()[2].items())
    expected = table.combined(spark.createDataFrame(everything, SCHEMA))
    assert sorted(table.rows().collect(), key=str) == sorted(expected.collect(), key=str)


def test_a_batch_writes_only_its_own_buckets(spark, table):
    table.add(spark.range(500).select("id", F.lit(1).alias("first"), F.lit(1).alias("last"), F.lit(1).cast("long").alias("total")), 0)
    before = files(f"{table.root}/pieces")
    table.add(spark.createDataFrame([(7, 0, 2, 1), (7, 5, 5, 1)], SCHEMA), 1)
    after = files(f"{table.root}/pieces")
    assert len(before) == 8 and before < after and len(after - before) == 1
    assert table.rows().where("id = 7").first()[1:] == (0, 5, 3)


def test_repeats_and_failed_batches_change_nothing(spark, table):
    rows = spark.createDataFrame([(n, n, n, 1) for n in range(20)], SCHEMA)
    table.add(rows, 0)
    table.add(rows, 1)
    once = sorted(table.rows().collect())
    written = files(table.root)
    table.add(rows, 1)
    table.add(rows, 0)
    assert files(table.root) == written
    table.write_piece(rows, 2)  # a batch that stopped before its version was written
    assert sorted(table.rows().collect()) == once
    table.add(rows, 2)
    assert table.rows().agg(F.sum("total")).first()[0] == 60


def test_a_table_keeps_its_number_of_buckets(spark, table):
    rows = spark.createDataFrame([(n, n, n, 1) for n in range(50)], SCHEMA)
    for batch in range(8):
        KeyedTable(spark, table.root, ["id"], MERGE, buckets=8 if batch == 0 else 5, pieces=2).add(rows, batch)
    assert {row.total for row in table.rows().collect()} == {8} and table.rows().count() == 50


def test_empty_and_missing_tables(spark, table):
    with pytest.raises(FileNotFoundError):
        table.rows()
    table.add(spark.createDataFrame([], SCHEMA), 0)
    assert table.rows().count() == 0
