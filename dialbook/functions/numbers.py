"""Null-safe sums and flags, and rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def false_if_null(condition: Column | str) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def is_set(flag_col: str) -> Column:
    """Check whether a 0/1 flag equals 1. Never returns null."""
    return col(flag_col).eqNullSafe(1)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide integers, rounding half up to two decimal places. Division by zero returns null.

    Uses decimal division because 201/200 is slightly below 1.005 in floating point.
    """
    return F.round(try_divide(numerator.cast("decimal(22,0)"), denominator), 2).cast(
        "double"
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, rounded like :func:`ratio`."""
    return ratio(numerator.cast("decimal(20,0)") * 100, denominator)
