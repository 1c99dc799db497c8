"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def as_column(value) -> Column:
    """A column from a name or a column."""
    return F.col(value) if isinstance(value, str) else value


def try_cast(value, data_type: str) -> Column:
    """Cast that yields null instead of failing on malformed input."""
    return as_column(value).try_cast(data_type)
