"""Skew-aware lookup joins, for use whenever many rows may share a join key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from dialbook.functions.columns import column
from dialbook.functions.numbers import false_if_null
from dialbook.operators.skew import find_hot_keys, key_hash, reads_only_small_inputs

JoinKeys = str | Sequence[str] | Mapping[str, str]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    like: DataFrame | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. Nulls never match.

    ``on`` names the shared join keys, or maps those of ``df`` to those of ``lookup_df``; the
    lookup keys are dropped from the result. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    A lookup table within the session's threshold is left for Spark to broadcast. Otherwise ``df``
    is sampled and its hot keys are salted: their rows are spread over many tasks, and the matching
    lookup rows are replicated to each. Adaptive query execution alone is not enough: it measures
    compressed bytes, which hides skew from a repeated placeholder value, and it cannot split a
    join against a freshly aggregated table.

    If ``df`` is expensive to compute, pass the source scan of its keys as ``like`` to sample that.

    Set ``exploded`` if either side produces many rows per input row. Spark estimates such a side
    from its input size and could broadcast far beyond the threshold, so a sort-merge join is used.
    """
    key_map = dict(_normalize_join_keys(on))
    if not df.isStreaming and (exploded or not reads_only_small_inputs(lookup_df)):
        df, lookup_df, key_map = _salt_hot_keys(
            df, lookup_df, key_map, df if like is None else like
        )
    aliases = {
        right_key: f"_lookup_key_{i}" for i, right_key in enumerate(key_map.values())
    }
    conditions = [
        col(left_key) == col(aliases[right_key])
        for left_key, right_key in key_map.items()
    ]
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    joined = df.join(
        lookup_df.hint("merge") if exploded else lookup_df, conditions, how
    )
    return joined.drop("_salt", *aliases.values())


def with_match_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    flag_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether each row's join key exists in ``lookup_df``."""
    lookup_keys = (
        lookup_df.select(*_normalize_join_keys(on).values())
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return lookup_join(df, lookup_keys, on, like=like).withColumn(
        flag_col, false_if_null(flag_col)
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, key_map: dict[str, str], like: DataFrame
) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    sample_cols = [name for name in key_map if name in like.columns]
    if not sample_cols:
        raise ValueError(f"the rows to sample have none of the keys {list(key_map)}")
    hot_keys = find_hot_keys(like, sample_cols)
    if not hot_keys:
        return df, lookup_df, key_map

    def get_salt_count(keys: list[Column]) -> Column:
        return when(
            key_hash(keys).isin(list(hot_keys)), max(hot_keys.values())
        ).otherwise(1)

    # The partition ID spreads exact duplicates, and the row ID spreads rows that an earlier
    # shuffle on this key put in one partition. Both are deterministic across task retries.
    id_cols = [
        name for name, dtype in df.dtypes if dtype == "bigint" and name not in key_map
    ][:1]
    salt_hash = spark_partition_id() + F.hash(lit(0), *map(column, id_cols)).cast(
        "long"
    )
    salt = pmod(salt_hash, get_salt_count([col(name) for name in sample_cols]))
    lookup_keys = [
        col(key_map[name]).try_cast(df.schema[name].dataType) for name in sample_cols
    ]
    lookup_salts = explode(sequence(lit(0), get_salt_count(lookup_keys) - 1))
    salted = df.withColumn("_salt", salt), lookup_df.withColumn("_salt", lookup_salts)
    return *salted, key_map | {"_salt": "_salt"}


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    if isinstance(on, Mapping):
        return on
    return {name: name for name in ([on] if isinstance(on, str) else on)}
