"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tradegraph.functions.columns import as_column


def strip_space(value) -> Column:
    """Remove leading and trailing white space, carriage returns and tabs included."""
    return F.regexp_replace(as_column(value), r"^\s+|\s+$", "")
