"""Month and duration helpers for local timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, lpad, month, when, year

from dialbook.config import month_bounds
from dialbook.functions.text import matches

UNKNOWN_MONTH = "unknown"
EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert a number of seconds to an interval."""
    return expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in decimal seconds."""
    return (end - start).cast("decimal(18,6)")


def floor_time(timestamp: Column, step_sec: int) -> Column:
    """Round ``timestamp`` down to the start of its ``step_sec``-second bucket."""
    bucket = floor(
        seconds_between(timestamp_ntz_literal(EPOCH), timestamp) / step_sec
    ).cast("long")
    return timestamp_ntz_literal(EPOCH) + seconds_interval(bucket * step_sec)


def month_of(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyyMM``."""
    return lpad((year(timestamp) * 100 + month(timestamp)).cast("string"), 6, "0")


def is_valid_period(period: Column | str) -> Column:
    """Check whether a period is exactly six ASCII digits."""
    return matches(period, "[0-9]{6}")


def month_or_unknown(period: Column) -> Column:
    """Return the period if it is well formed, otherwise ``UNKNOWN_MONTH``."""
    return when(is_valid_period(period), period).otherwise(UNKNOWN_MONTH)


def day_in_month(date_col: str, period: str) -> Column:
    """Check whether a date is in the period, using a range to allow predicate pushdown."""
    return col(date_col).between(*month_bounds(period))


def time_in_month(ts_col: str, period: str) -> Column:
    """Check whether a timestamp is in the period, using a range to allow predicate pushdown."""
    first_day, last_day = month_bounds(period)
    return (col(ts_col) >= timestamp_ntz_literal(first_day)) & (
        col(ts_col) < timestamp_ntz_literal(last_day + timedelta(1))
    )
