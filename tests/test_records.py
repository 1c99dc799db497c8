"""Records with line breaks inside quotes are the same wherever a file is split."""

import csv
import io
import random

import pytest

from tests.test_sources import HEADER, SALE_LINE
from tradegraph.sources.records import read_multiline_sales, read_records


def by_hand(text):
    """Records of a file, one character after another."""
    records, start, inside = [], 0, False
    for place, char in enumerate(text):
        inside ^= char == '"'
        if char == "\n" and not inside:
            records.append(text[start:place])
            start = place + 1
    return records + [text[start:].removesuffix("\n")] * (start < len(text))


@pytest.fixture(params=[97, 1000, 2**27])
def split_bytes(spark, request):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, str(request.param))
    yield request.param
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_records_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    rng, expected = random.Random(1), {}
    for number in range(3):
        text = "".join(rng.choice(['"', "\n", "\n", "a", "b,", "é", '""']) for _ in range(800)) + ["\n", "", '"\n\nopen'][number]
        (tmp_path / f"{number}.csv").write_text(text)
        expected |= {(f"{number}.csv", place): record for place, record in enumerate(by_hand(text), 1)}
    found = {(row.file_name.rsplit("/", 1)[1], row.record_no): row.record for row in read_records(spark, str(tmp_path)).collect()}
    assert found == expected


def test_descriptions_keep_their_line_breaks(spark, tmp_path, split_bytes):
    fields = next(csv.reader([SALE_LINE]))
    # A made-up description of several lines.
    fields.insert(15, 'One of "ten",\n\nminted in spring.\n')
    row = io.StringIO()
    csv.writer(row, lineterminator="\n").writerow(fields)
    (tmp_path / "a.csv").write_text(HEADER + "\n" + row.getvalue() * 5 + "\nshort,line\n" + SALE_LINE + "\n")
    sales, quarantine = read_multiline_sales(spark, str(tmp_path))
    found = {row.record_no: row.description for row in sales.collect()}
    assert {number: found[number] for number in range(2, 7)} == dict.fromkeys(range(2, 7), 'One of "ten",\n\nminted in spring.')
    assert sorted(found) == [2, 3, 4, 5, 6, 9]
    assert [(row.record_no, row.reason) for row in quarantine.collect()] == [(8, "fewer than 19 fields")]
