"""Helpers to filter, union and deduplicate rows."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this can be pushed down."""
    return df.filter(reduce(operator.and_, [col(name).isNotNull() for name in columns]))


def stack(*frames: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``order_col`` for each key.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    latest = max_by(struct(*columns), order_col)
    return df.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")
