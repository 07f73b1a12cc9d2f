"""Estimate distinct phones dialled over any date range from stored daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    trunc,
    unix_date,
    xxhash64,
)

from dialbook.operators.rows import filter_not_null, stack
from dialbook.sources.stored import Batch, StoredTable
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import new_folder

# 2**14 registers: at most 16 kB per campaign and day, and a standard error of 0.8%.
_HLL_PRECISION = 14


def daily_summaries(dialer_log: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of phones per campaign and day."""
    # Hash first so that an empty phone is counted; the sketch ignores empty strings.
    phone_sketch = hll_sketch_agg(xxhash64("phone"), _HLL_PRECISION)
    return (
        filter_not_null(dialer_log, "campaign", "phone", "call_ts")
        .groupBy("campaign", to_date("call_ts").alias("call_day"))
        .agg(count("*").alias("call_rows"), phone_sketch.alias("phones"))
    )


def merge_daily_summaries(
    table: StoredTable, dialer_log: DataFrame, batch: Batch
) -> None:
    """Merge newly loaded attempts into the stored summaries, applying each batch only once."""
    aggregates = [
        F.sum("call_rows").alias("call_rows"),
        hll_union_agg("phones").alias("phones"),
    ]
    table.merge(
        daily_summaries(dialer_log),
        lambda *dfs: stack(*dfs).groupBy("campaign", "call_day").agg(*aggregates),
        batch,
    )


def phone_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct phones per day, trailing week and month to date."""
    day = unix_date("call_day")
    merged_sketch = hll_union_agg("phones")
    week_window = Window.partitionBy("campaign").orderBy(day).rangeBetween(-6, 0)
    month_window = Window.partitionBy("campaign", trunc("call_day", "month")).orderBy(
        day
    )
    return summaries.select(
        "campaign",
        "call_day",
        "call_rows",
        hll_sketch_estimate("phones").alias("phones_day"),
        hll_sketch_estimate(merged_sketch.over(week_window)).alias("phones_week"),
        hll_sketch_estimate(merged_sketch.over(month_window)).alias("phones_month"),
    )


def approx_phone_reach(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Summarise the dialler log per campaign and day, and estimate reach from the summaries."""
    table = StoredTable(spark, f"{output or new_folder(spark, 'reach')}/daily_reach")
    table.replace(daily_summaries(open_tables(spark, source).dialer_log()))
    return phone_reach(table.read())
