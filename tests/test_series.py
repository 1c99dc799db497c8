"""Daily series over a small ledger, with results worked out by hand."""

from datetime import date
from decimal import Decimal

from tests.fixtures import trades_frame
from tradegraph.operators import series

# Made-up sales: 1 March has a priced and an unpriced sale, 2 March only unpriced ones.
SALES = [
    (1, "2020-03-01 10:00:00", "n1", "A", "B", "10.005", "ETH", "Cats", "Art"),
    (2, "2020-03-01 23:59:59", "n2", "A", "B", None, "ETH", "Cats", "Art"),
    (3, "2020-03-02 00:00:00", "n3", "A", "B", None, "ETH", "Cats", "Games"),
    (4, "2020-03-02 12:00:00", "n4", "A", "B", None, "ETH", "Cats", "Art"),
    (5, "2020-03-02 12:00:00", "n5", "A", "B", None, "ETH", "Cats", "Art"),
    (6, "2020-03-04 12:00:00", "n6", "A", "B", "4.99", "ETH", "Cats", "Games"),
]


def test_periods_count_unpriced_days_as_zero(spark):
    periods = [
        (1, "all", date(2020, 3, 1), date(2020, 3, 31)),
        (2, "unpriced", date(2020, 3, 2), date(2020, 3, 3)),
        (3, "without sales", date(2020, 3, 3), date(2020, 3, 3)),
        (4, "upside down", date(2020, 3, 4), date(2020, 3, 1)),
    ]
    frame = spark.createDataFrame(periods, "period_id bigint, period_name string, start_date date, end_date date")
    found = {row.period_id: tuple(row)[2:] for row in series.period_summary(trades_frame(spark, SALES), frame).collect()}
    assert found == {
        1: (3, 6, 2.0, 3, Decimal("15.00"), 5.0, Decimal("10.01")),
        2: (1, 3, 3.0, 3, Decimal("0.00"), 0.0, Decimal("0.00")),
        3: (0, None, None, None, None, None, None),
        4: (0, None, None, None, None, None, None),
    }
