"""Compliance checks for opt-outs, dialling limits and callbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, struct, to_date, when

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import seconds_interval, seconds_between
from dialbook.operators.calls import CALL_ORDER, deduplicate_calls
from dialbook.operators.intervals import count_overlaps_at_starts
from dialbook.operators.joins import lookup_join
from dialbook.operators.outcomes import Outcomes
from dialbook.operators.rows import filter_not_null
from dialbook.operators.sequences import RunningAggregate, Sequences
from dialbook.sources.tables import Source, open_tables


def do_not_call_breaches(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return every dial attempt made after the customer opted out in any campaign."""
    tables = open_tables(spark, source)
    opt_outs = (
        Outcomes(tables.dispositions(), campaign)
        .only(tables.calls(), "is_opt_out")
        .groupBy("phone")
        .agg(F.min("call_ts").alias("requested_at"))
    )
    calls = lookup_join(tables.dialer_log(), opt_outs, "phone", "inner")
    breaches = calls.filter(col("call_ts") > col("requested_at"))
    days_after = datediff(to_date("call_ts"), to_date("requested_at")).alias(
        "days_after"
    )
    return deduplicate_calls(
        breaches, "phone", "campaign", "agent_id", "call_ts", "requested_at", days_after
    )


def overdialled_phones(
    spark: SparkSession, source: Source, limit: int = 10, within_hours: int = 168
) -> DataFrame:
    """Find phones dialled more than ``limit`` times in any sliding window of ``within_hours``.

    Calls are counted across campaigns. Each call opens an interval as long as the window, so the
    rolling call count is the number of the phone's intervals that overlap at the call's start.
    """
    intervals = filter_not_null(
        open_tables(spark, source).dialer_log(), "phone", "call_ts"
    ).select(
        "call_id",
        "phone",
        col("call_ts").alias("started_at"),
        (col("call_ts") + seconds_interval(within_hours * 3600)).alias("ended_at"),
    )
    return (
        count_overlaps_at_starts(intervals, ["phone"])
        .filter(col("open") > limit)
        .groupBy("phone")
        .agg(
            F.max("open").alias("peak_load"),
            F.sum("started").alias("calls_over_limit"),
            F.min("at").alias("first_breach_at"),
        )
    )


def callback_follow_up(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    due_hours: int = 48,
) -> DataFrame:
    """Classify each promised callback as on time, late or missed.

    The follow-up is the campaign's next call to the same phone. Promise events sort after all
    calls with the same timestamp, so only a strictly later call counts as a follow-up.
    """
    tables = open_tables(spark, source)
    keys = ["phone", "campaign"]
    calls = filter_not_null(tables.calls(), *keys, "call_ts")
    sort_keys = ["call_ts", "is_promise", "call_id"]
    timeline = Sequences(
        calls.withColumn("is_promise", lit(False)), keys, sort_keys, copies=True
    )
    promise_flags = when(col("is_callback"), lit([False, True])).otherwise(lit([False]))
    events = (
        Outcomes(tables.dispositions(), campaign)
        .describe(calls.select(*keys, *CALL_ORDER, "status"), "is_callback")
        .withColumn("is_promise", explode(promise_flags))
    )
    call_struct = when(~col("is_promise"), struct(*CALL_ORDER, "status"))
    wait_sec = seconds_between(col("call_ts"), col("next.call_ts")).cast("long")
    timeliness = when(wait_sec <= due_hours * 3600, "on_time").when(
        wait_sec.isNotNull(), "late"
    )
    return (
        timeline.after(events, next=RunningAggregate.least(call_struct))
        .filter("is_promise")
        .select(
            "call_id",
            "phone",
            "call_ts",
            col("next.call_id").alias("next_call_id"),
            col("next.status").alias("next_status"),
            wait_sec.alias("wait_sec"),
            timeliness.otherwise("missed").alias("verdict"),
        )
    )
