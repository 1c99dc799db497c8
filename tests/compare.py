"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    types = con.execute(f"DESCRIBE {sql}").fetchall()
    wide = [name for name, kind, *_ in types if kind.startswith("DECIMAL")]
    # A pandas frame would hold decimals as doubles, so they travel as text.
    text = ", ".join(f'CAST("{name}" AS VARCHAR) AS "{name}"' for name in wide)
    frame = con.execute(f"SELECT * REPLACE ({text}) FROM ({sql.strip().rstrip(';')})" if wide else sql).df()
    for name in wide:
        frame[name] = frame[name].map(lambda value: decimal.Decimal(value) if isinstance(value, str) else None).astype(object)
    return frame


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item"):
        return value.item()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, limit_report: int = 5) -> int:
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows."""
    columns = spark_df.columns
    left = sorted(rows(spark_df.toPandas(), columns), key=_key)
    expected = duckdb_frame(root, sql)
    assert list(expected.columns) == columns, f"columns differ: {list(expected.columns)} != {columns}"
    right = sorted(rows(expected, columns), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} sql {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"
    return len(left)
