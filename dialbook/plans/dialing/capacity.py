"""Capacity planning metrics for shifts and telephone lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    min_by,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import seconds_interval
from dialbook.functions.numbers import is_set, sum_or_zero
from dialbook.operators.calls import deduplicate_calls
from dialbook.operators.intervals import count_overlaps_at_starts
from dialbook.operators.outcomes import Outcomes
from dialbook.operators.rows import filter_not_null
from dialbook.operators.sequences import RunningAggregate, Sequences
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import stage

PERCENTILES = (50, 90, 99)


def contact_rate_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Compute contact rates by campaign, weekday (1 is Monday) and hour.

    ``lift`` is the ratio of each rate to the campaign's overall contact rate.
    """
    group_keys = ["campaign", "weekday_no", "hour_of_day"]
    calls = deduplicate_calls(
        filter_not_null(open_tables(spark, source).calls(), "call_ts"),
        "campaign",
        (weekday("call_ts") + 1).alias("weekday_no"),
        hour("call_ts").alias("hour_of_day"),
        "phone",
        "contacted",
        "effective",
    )
    campaign_window = Window.partitionBy("campaign")
    baseline_rate = F.sum("contacts").over(campaign_window) / F.sum("attempts").over(
        campaign_window
    )
    return (
        calls.groupBy(*group_keys)
        .agg(
            count("*").alias("attempts"),
            count_distinct("phone").alias("phones"),
            count_if(is_set("contacted")).alias("contacts"),
            count_if(is_set("effective")).alias("effective_contacts"),
        )
        .withColumn("contact_rate", col("contacts") / col("attempts"))
        .withColumn("lift", try_divide("contact_rate", baseline_rate))
    )


def peak_concurrent_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak call concurrency per dialler campaign and day, and when it was first reached."""
    calls = filter_not_null(
        open_tables(spark, source).dialer_log(), "campaign", "call_ts"
    )
    intervals = calls.filter(col("duration_sec") > 0).select(
        "call_id",
        "campaign",
        col("call_ts").alias("started_at"),
        (col("call_ts") + seconds_interval(col("duration_sec"))).alias("ended_at"),
    )
    return (
        count_overlaps_at_starts(intervals, ["campaign"])
        .groupBy("campaign", to_date("at").alias("call_day"))
        .agg(
            F.sum("started").alias("calls_started"),
            F.max("open").alias("peak_calls"),
            min_by("at", struct(-col("open"), "at")).alias("peak_at"),
        )
    )


def handle_time_by_disposition(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute exact duration percentiles and the share of long calls for each disposition.

    Percentiles come from a histogram's cumulative counts, which avoids sorting individual calls.
    """
    tables = open_tables(spark, source)
    duration = col("duration_sec")
    call_count = col("count")
    calls = deduplicate_calls(
        tables.dialer_log().filter(duration >= 0), "status", duration
    )
    labelled_calls = Outcomes(tables.dispositions(), campaign).describe(
        calls, "disposition"
    )
    histogram = stage(labelled_calls.groupBy("disposition", duration).count())

    totals = histogram.groupBy(col("disposition").alias("outcome")).agg(
        F.sum(call_count).alias("n")
    )
    cumulative_histogram = (
        Sequences(histogram, ["disposition"], ["duration_sec"])
        .before(histogram, shorter=RunningAggregate.total(call_count))
        .join(totals, col("disposition").eqNullSafe(col("outcome")))
    )
    scaled_rank = 100 * (col("shorter") + call_count)
    percentiles = [
        F.min(when(scaled_rank >= level * col("n"), duration)) for level in PERCENTILES
    ]
    long_call_count = sum_or_zero(
        when(duration >= campaign.min_duration_sec, call_count)
    )
    return cumulative_histogram.groupBy("disposition").agg(
        F.sum(call_count).alias("call_count"),
        (F.sum(duration.cast("double") * call_count) / F.sum(call_count)).alias(
            "mean_sec"
        ),
        *[
            value.alias(f"p{level}_sec")
            for level, value in zip(PERCENTILES, percentiles)
        ],
        (long_call_count / F.sum(call_count)).alias("long_share"),
    )
