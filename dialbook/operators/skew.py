"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, lit, posexplode, xxhash64

# Session setting: keys with fewer rows than this are never split.
MIN_SLICE_ROWS_CONF = "spark.dialbook.minSliceRows"
SAMPLES_PER_SLICE = 20
_DEFAULT_MIN_SLICE_ROWS = 20_000
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
# Join keys with placeholder values. Reports join a source on several, so sample them in one pass.
_JOINTLY_SAMPLED_KEYS = ("phone", "contact_phone", "national_id")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices per table: a few per shuffle partition, up to a cap."""
    return min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)


def get_min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS)))


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Hash the key columns to a single value. Supports null keys and an empty column list."""
    return xxhash64(lit(0), *keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the :func:`key_hash` of each key that fills a slice to the number of slices it needs.

    This scans the key columns once and shuffles a sample, 0.1% by default. Results are cached by
    query plan and input sizes, which is safe because they only affect load balancing.
    """
    spark, key_sets = df.sparkSession, (tuple(keys),)
    if len(keys) == 1 and keys[0] in _JOINTLY_SAMPLED_KEYS:
        key_sets = tuple(
            (name,) for name in _JOINTLY_SAMPLED_KEYS if name in df.columns
        )
    hashes = df.select(array(*map(key_hash, key_sets)).alias("keys"))
    plan = _Plan(hashes, (hashes.semanticHash(), *_input_sizes(hashes)))
    hot_keys = _sample_hot_keys(
        plan, len(key_sets), get_max_slices(spark), get_min_slice_rows(spark)
    )
    return hot_keys[key_sets.index(tuple(keys))]


@dataclass(frozen=True)
class _Plan:
    rows: DataFrame = field(compare=False)
    identity: tuple[int, ...]


@lru_cache(maxsize=32)
def _sample_hot_keys(
    hashes: _Plan, key_sets: int, slices: int, least: int
) -> list[dict[int, int]]:
    min_samples = min(SAMPLES_PER_SLICE, least)
    sample = hashes.rows.sample(min_samples / least, seed=0).select(posexplode("keys"))
    key_counts = sample.groupingSets([["pos", "col"], ["pos"]], "pos", "col").count()
    frequent_keys = key_counts.filter(col("count") >= min_samples).orderBy(
        desc("count")
    )
    top_counts = frequent_keys.head(key_sets * (slices + 1))
    samples_per_slice = max(
        min_samples, top_counts[0]["count"] // slices if top_counts else 0
    )
    hot_keys: list[dict[int, int]] = [{} for _ in range(key_sets)]
    for key_set_index, key, count in top_counts:
        if key is not None and count >= samples_per_slice:
            hot_keys[key_set_index][key] = count // samples_per_slice + 1
    return hot_keys


def reads_only_small_inputs(df: DataFrame) -> bool:
    """Return whether every input in the query plan is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return all(size <= threshold for size in _input_sizes(df))


def _input_sizes(df: DataFrame) -> list[int]:
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return [inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size())]
