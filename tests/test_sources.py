"""Export readers, result part readers and report round trips."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tradegraph.jobs.market import DAILY_VOLUME_SCHEMA
from tradegraph.operators import market
from tradegraph.sources.exports import read_quoted_sales, read_ragged_sales
from tradegraph.sources.reports import read_report_csv, write_report_csv
from tradegraph.sources.results import parse_results
from tests.fixtures import NINE_SALES, trades_frame

# A made-up export line whose description holds a quoted comma.
SALE_LINE = 'x,n1,x,A,user_a,B,user_b,x,x,x,x,0.05,ETH,10.00,"red, rare",2019-11-20 15:59:33,x,x,Cats,Art'
HEADER = "smart_contract,asset_id,tx_hash,seller_address,seller_username,buyer_address,buyer_username,i1,i2,i3,i4,price_crypto,crypto,price_usd,name,description,datetime,datetime_seconds,permalink,collection,category"


def lines_frame(spark, lines):
    return spark.createDataFrame([(i + 1, "exports/batch-000001.csv", i + 1, line) for i, line in enumerate(lines)], "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING")


def test_both_readers_give_the_same_sale(spark):
    lines = lines_frame(spark, [SALE_LINE])
    quoted = read_quoted_sales(lines)[0].first()
    ragged = read_ragged_sales(lines).first()
    for row in (quoted, ragged):
        assert (row["asset"], row["seller"], row["buyer"], row["currency"], row["collection"], row["category"]) == ("n1", "A", "B", "ETH", "Cats", "Art")
        assert row["price_usd"] == Decimal("10.00")
        assert row["ts"].strftime("%Y-%m-%d %H:%M:%S") == "2019-11-20 15:59:33"


def test_quoted_reader_cleans_and_quarantines(spark):
    # Made-up dirty lines: a header, a blank line, a carriage return, a short line,
    # a bad time, escaped quotes, a one-digit minute and spaces around fields.
    lines = [
        HEADER,
        "",
        SALE_LINE + "\r",
        "x,n2,x,A",
        SALE_LINE.replace("2019-11-20 15:59:33", "not a time"),
        'x,n3,x, A ,,B,,x,x,x,x,0.10,ETH,,"say ""hi"", ok",2019-11-20 15:5:33,x,x, Dogs ,Art',
    ]
    sales, quarantine = read_quoted_sales(lines_frame(spark, lines))
    got = {r["seq"]: r for r in sales.collect()}
    assert sorted(got) == [3, 6]
    assert got[3]["category"] == "Art"
    six = got[6]
    assert (six["seller"], six["seller_username"], six["buyer_username"], six["price_usd"], six["collection"]) == ("A", None, None, None, "Dogs")
    assert six["ts"].strftime("%H:%M:%S") == "15:05:33"
    reasons = {r["line_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {4: "fewer than 19 fields", 5: "time does not parse"}


def test_ragged_reader_keeps_unparsed_times_and_empty_names(spark):
    lines = lines_frame(spark, [HEADER, SALE_LINE.replace("user_a", "").replace("2019-11-20 15:59:33", "bad"), "a,b"])
    rows = read_ragged_sales(lines).collect()
    assert len(rows) == 1
    assert rows[0]["ts"] is None and rows[0]["seller_username"] == "" and rows[0]["price_crypto"] == Decimal("0.05")


def test_result_parts_reader(spark):
    # Made-up result lines: a blank line, an empty weight, a short line and a bad view time.
    lines = ["1619827200000,0,a,b,3", "", "1619827200000,0,a,c,", "1619827200000,0,a", "x,0,a,b,1", "1619827200000,86400000,a,b,10"]
    df = spark.createDataFrame(
        [(i + 1, "results/edge_weight/w00d/chunk-000001.csv", i + 1, line) for i, line in enumerate(lines)],
        "result_line_id BIGINT, file_name STRING, line_no BIGINT, line STRING",
    )
    rows, rejected = parse_results(df, "edge_weight")
    assert {r["result_line_id"]: r["weight"] for r in rows.collect()} == {1: 3, 3: None, 6: 10}
    assert {r["result_line_id"] for r in rejected.collect()} == {4, 5}


def test_daily_volume_csv_round_trip(spark):
    # Made-up categories with a comma, quotes, a leading space and non-Latin letters.
    odd = [(i + 1, ts, a, s, b, p, c, col, cat) for i, (_, ts, a, s, b, p, c, col, _) in enumerate(NINE_SALES)
           for cat in ['Art, "fine"', " Spiele", "芸術"]]
    ledger = trades_frame(spark, odd)
    daily = market.daily_volume(ledger)
    folder = os.path.join(tempfile.mkdtemp(prefix="tradegraph-report-"), "daily")
    write_report_csv(daily, folder)
    back = read_report_csv(spark, folder, DAILY_VOLUME_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, daily.collect()))
    assert back.where(F.col("daily_volume").isNull()).count() == 3
