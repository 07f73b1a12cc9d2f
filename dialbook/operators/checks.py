"""Uniqueness and not-null checks, in place of a database's primary key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from dialbook.errors import DataValidationError
from dialbook.operators.rows import stack


def find_key_violations(checks: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return null and duplicate key values as ``(check_name, key_value, row_count)`` rows.

    ``checks`` maps each check's name to a DataFrame and its key column.
    """
    key_counts = [
        df.groupBy(key)
        .agg(count("*").alias("row_count"))
        .select(
            lit(name).alias("check_name"),
            col(key).cast("string").alias("key_value"),
            "row_count",
        )
        for name, (df, key) in checks.items()
    ]
    is_violation = col("key_value").isNull() | (col("row_count") > 1)
    return stack(*key_counts).filter(is_violation)


def require_unique(key: str, frames: Mapping[str, DataFrame]) -> None:
    """Raise :class:`DataValidationError` if any DataFrame has a null or duplicate key."""
    violations = find_key_violations({name: (df, key) for name, df in frames.items()})
    failures = dict(violations.groupBy("check_name").count().collect())
    if failures:
        raise DataValidationError(f"null or repeated values of {key}: {failures}")
