"""Filter, deduplicate and rank calls to select one per phone for reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from dialbook.config import Campaign
from dialbook.functions.dates import (
    EPOCH,
    timestamp_ntz_literal,
    month_of,
    time_in_month,
)
from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import filter_not_null
from dialbook.operators.sequences import Sequences

CALL_FLAG_COLUMNS = ("managed", "contacted", "effective")
BEST_CALL_COLUMNS = ("call_id", "status", "priority", "call_ts", *CALL_FLAG_COLUMNS)
LATEST_CALL_COLUMNS = ("call_id", "status", "duration_sec", "call_ts")
CALL_ORDER = ("call_ts", "call_id")
AGENT_MONTH_KEYS = ("work_month", "agent_id")


def filter_campaign_calls(
    calls: DataFrame, campaign: Campaign, cohort: DataFrame | None = None
) -> DataFrame:
    """Filter classified calls to the campaign and period, and optionally to a cohort's phones.

    Calls to a lead list run into the next month, so this filters on ``period``, not ``call_ts``.
    """
    calls = calls.filter(
        (col("period") == campaign.period) & (col("campaign") == campaign.call_campaign)
    )
    if cohort is None:
        return calls
    return lookup_join(calls, cohort.select("phone").distinct(), "phone", "semi")


def filter_campaign_dials(dialer_log: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the campaign's raw dial attempts within the calendar month."""
    in_campaign = col("campaign") == campaign.dialer_campaign
    return dialer_log.filter(in_campaign & time_in_month("call_ts", campaign.period))


def filter_agent_calls(dialer_log: DataFrame) -> DataFrame:
    """Keep dial attempts that have an agent and a timestamp, and add ``work_month``."""
    return filter_not_null(dialer_log, "agent_id", "call_ts").withColumn(
        "work_month", month_of("call_ts")
    )


def deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``call_id`` and the given columns, dropping duplicates from repeated loads."""
    return calls.select("call_id", *columns).distinct()


def build_call_sequences(calls: DataFrame, keys: Sequence[str]) -> Sequences:
    """Build a chronological, deduplicated sequence of calls for each key."""
    return Sequences(calls, keys, CALL_ORDER, copies=True)


def best_call_sort_key(calls: DataFrame) -> Column:
    """Build a call struct that sorts by lowest priority (nulls first), then latest (nulls last).

    Ties are broken by the lowest ``call_id`` or, if the source has none, the remaining columns.
    """
    priority = col("priority").alias("_priority")
    return struct(
        priority, *_recency_sort_columns(), *_existing_columns(calls, BEST_CALL_COLUMNS)
    )


def latest_call_sort_key(*columns: str) -> Column:
    """Build a struct that sorts calls by ``call_ts`` descending, then by ``columns``."""
    return struct(*_recency_sort_columns(), *columns)


def get_best_calls(
    calls: DataFrame, by: Sequence[str] = (), attempts: Column | None = None
) -> DataFrame:
    """Return each phone's best call and number of ``attempts`` in a single aggregation.

    Earlier results can be merged by passing their union with ``attempts=F.sum("attempts")``.
    """
    keys = [*by, "phone"]
    columns = _existing_columns(calls, BEST_CALL_COLUMNS)
    attempts = count("*") if attempts is None else attempts
    return (
        filter_not_null(calls, *keys)
        .groupBy(*keys)
        .agg(attempts.alias("attempts"), F.min(best_call_sort_key(calls)).alias("call"))
        .select(*keys, "attempts", *[f"call.{name}" for name in columns])
    )


def get_latest_calls(dials: DataFrame) -> DataFrame:
    """Return each phone's latest dial attempt, breaking ties as in :func:`best_call_sort_key`."""
    columns = _existing_columns(dials, LATEST_CALL_COLUMNS)
    return (
        filter_not_null(dials, "phone")
        .groupBy("phone")
        .agg(F.min(latest_call_sort_key(*columns)).alias("call"))
        .select("phone", *[f"call.{name}" for name in columns])
    )


def count_attempts_per_phone(calls: DataFrame) -> DataFrame:
    """Count call rows per phone, including duplicates."""
    return (
        filter_not_null(calls, "phone")
        .groupBy("phone")
        .agg(count("*").alias("attempts"))
    )


def _existing_columns(calls: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in calls.columns]


def _recency_sort_columns() -> list[Column]:
    call_ts = col("call_ts")
    return [
        call_ts.isNull().alias("_undated"),
        (timestamp_ntz_literal(EPOCH) - call_ts).alias("_age"),
    ]
