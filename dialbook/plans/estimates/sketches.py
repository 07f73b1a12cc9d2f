"""Quantiles, frequent values and overlaps, estimated with Spark's mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import is_valid_period
from dialbook.operators.calls import filter_agent_calls
from dialbook.operators.cohort import join_campaign_codes
from dialbook.operators.rows import filter_not_null, stack
from dialbook.plans.dialing.capacity import PERCENTILES
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import stage

# Join keys used by the reports, per table.
_KEY_COLUMNS = {
    "leads": ("phone", "contact_phone", "national_id"),
    "calls": ("phone",),
    "dialer_log": ("phone",),
    "raw_sales": ("phone", "national_id"),
}
# Bounds a percentile's rank error to 1/2000 of the row count.
_QUANTILE_ACCURACY = 2_000
# 2**15 hashes per cohort sketch: 256 kB, with a standard error of 0.55%.
_OVERLAP_PRECISION = 15
# Partial sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def approx_handle_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and tail call durations per agent and month over the whole dialler log."""
    calls = filter_agent_calls(open_tables(spark, source).dialer_log()).filter(
        col("duration_sec") >= 0
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx("duration_sec", probabilities, _QUANTILE_ACCURACY)
    return calls.groupBy("agent_id", "work_month").agg(
        count("*").alias("call_rows"),
        *[
            quantiles[index].alias(f"p{level}_sec")
            for index, level in enumerate(PERCENTILES)
        ],
    )


def approx_hot_keys(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Find the hot keys in each join column, which are usually placeholder values.

    Includes every value with at least ``min_share`` of the rows, and none with less than half that.
    """
    # The sketch's count error is below 2.7 / max_items_tracked of the rows, which is under a
    # quarter of min_share. A threshold of 0.75 * min_share therefore satisfies both guarantees.
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    tables = open_tables(spark, source)
    partial_sketches = [
        filter_not_null(tables.read(table_name), key)
        .withColumn("group", pmod(spark_partition_id(), _MERGE_GROUPS))
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(key), lit(max_items_tracked)
            ).alias("sketch"),
            count("*").alias("rows"),
        )
        .withColumns({"source": lit(table_name), "column_name": lit(key)})
        for table_name, keys in _KEY_COLUMNS.items()
        for key in keys
    ]
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        stack(*partial_sketches)
        .groupBy("source", "column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select("*", inline(frequent_items).alias("key_value", "estimated_rows"))
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
        .select("source", "column_name", "key_value", "total_rows", "estimated_rows")
    )


def approx_cohort_overlap(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate how many phones each pair of monthly cohorts shares, to measure lead recycling.

    The leads are scanned once to build one theta sketch per cohort. Only the sketches are
    self-joined, and there is one per month and campaign regardless of the number of leads.
    """
    tables = open_tables(spark, source)
    cohort_sketches = stage(
        join_campaign_codes(tables.leads(), tables.campaign_codes(), campaign)
        .filter(is_valid_period("period"))
        .groupBy(concat_ws("/", "period", "lead_campaign").alias("list"))
        .agg(theta_sketch_agg("phone", _OVERLAP_PRECISION).alias("sketch"))
    )
    left, right = (
        cohort_sketches.toDF(f"list_{side}", f"sketch_{side}") for side in "ab"
    )
    pairs = left.join(right, col("list_a") < col("list_b"))
    size_a = theta_sketch_estimate("sketch_a")
    size_b = theta_sketch_estimate("sketch_b")
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "list_a",
        "list_b",
        size_a.alias("phones_a"),
        size_b.alias("phones_b"),
        least(intersection_size, size_a, size_b).alias("shared_phones"),
    )
