"""Small hand-made ledgers for golden tests.  All addresses, assets and prices are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

TRADES_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, asset STRING, seller STRING, seller_username STRING, buyer STRING, buyer_username STRING, "
    "price_crypto DECIMAL(38,18), currency STRING, price_usd DECIMAL(38,18), collection STRING, category STRING, "
    "tx_hash STRING, ingested_at TIMESTAMP"
)

# Nine made-up sales: a resale, a blank price, a two-way pair, a price tie, a broken
# ownership chain, a self-trade and a buy-back below one cent.
NINE_SALES = [
    (1, "2019-11-20 15:59:33", "n1", "A", "B", "10.00", "ETH", "Cats", "Art"),
    (2, "2019-11-20 17:59:33", "n2", "A", "B", "20.00", "ETH", "Cats", "Art"),
    (3, "2019-11-20 20:59:33", "n3", "C", "B", "5.50", "WAX", "Card_X", "Games"),
    (4, "2019-11-21 23:59:33", "n1", "B", "C", "30.00", "ETH", "Cats", "Art"),
    (5, "2019-11-22 19:59:33", "n4", "B", "A", None, "MANA", "Land", "Metaverse"),
    (6, "2019-12-01 23:59:33", "n5", "A", "B", "20.00", "ETH", "Cats", "Art"),
    (7, "2019-12-05 23:59:33", "n3", "D", "E", "100.00", "WAX", "Card_X", "Games"),
    (8, "2019-12-06 23:59:33", "n6", "E", "E", "9.00", "ETH", "Names", "Utility"),
    (9, "2019-12-10 23:59:33", "n1", "C", "B", "0.004", "ETH", "Cats", "Art"),
]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def trades_frame(spark: SparkSession, sales, usernames: dict | None = None) -> DataFrame:
    """A trades table from (seq, ts, asset, seller, buyer, price, currency, collection, category)."""
    usernames = usernames or {}
    rows = []
    for seq, ts, asset, seller, buyer, price, currency, collection, category in sales:
        t = utc(ts)
        rows.append(
            (
                seq, t, asset, seller, usernames.get((seq, "seller")), buyer, usernames.get((seq, "buyer")),
                Decimal("1.5"), currency, None if price is None else Decimal(price), collection, category,
                f"0x{seq:064x}", t + timedelta(seconds=5),
            )
        )
    return spark.createDataFrame(rows, TRADES_SCHEMA)
