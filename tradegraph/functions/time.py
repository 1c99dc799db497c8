"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, functions as F

from tradegraph.functions.columns import as_column

MICROS_PER_MS = 1000
MS_PER_DAY = 86_400_000
# The end of the year 9999, the last that dates print in four digits.
LATEST_MS = 253_402_300_799_999

# Time pattern of sale export files; the minute may lack its leading zero.
EXPORT_TIME_PATTERN = "yyyy-MM-dd HH:m:ss"


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(as_column(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def parse_utc_time(text, pattern: str = EXPORT_TIME_PATTERN) -> Column:
    """Parse a wall-clock time string as UTC; null when it does not parse."""
    return F.try_to_timestamp(F.concat(as_column(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(as_column(ts))


def from_epoch_ms(ms) -> Column:
    """Timestamp from epoch milliseconds."""
    return F.timestamp_millis(as_column(ms))


def is_view_time(ms) -> Column:
    """Whether epoch milliseconds name a time that a timestamp can hold."""
    return F.abs(as_column(ms)) <= F.lit(LATEST_MS)


def utc_text(ts) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    second = F.pmod(F.unix_seconds(as_column(ts)), F.lit(86400))
    clock = [F.lpad(F.floor(part).cast("string"), 2, "0") for part in (second / 3600, second % 3600 / 60, second % 60)]
    return F.concat_ws(" ", utc_date(ts).cast("string"), F.concat_ws(":", *clock))


def utc(value) -> datetime:
    """A timezone-aware UTC datetime from a datetime, date or ISO string."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def to_ms(delta: timedelta) -> int:
    """Whole milliseconds of a duration."""
    return int(delta / timedelta(milliseconds=1))


def ts_literal(value: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(micros(value)))


def micros(value: datetime) -> int:
    """Epoch microseconds of an aware datetime."""
    delta = utc(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return delta // timedelta(microseconds=1)
