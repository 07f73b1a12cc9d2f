"""Call journey analysis. A journey is the ordered calls for one period, campaign and phone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import seconds_between
from dialbook.functions.numbers import is_set
from dialbook.operators.calls import CALL_ORDER, build_call_sequences
from dialbook.operators.markov import compute_expected_rewards
from dialbook.operators.outcomes import Outcomes
from dialbook.operators.rows import filter_not_null
from dialbook.operators.sequences import RunningAggregate
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import stage

_JOURNEY_KEYS = ("period", "campaign", "phone")


def attempts_to_contact_curve(
    spark: SparkSession, source: Source, max_attempt_no: int = 20
) -> DataFrame:
    """Compute the first-contact rate by campaign and attempt number.

    The curve shows the diminishing returns of redialling. Attempts numbered ``max_attempt_no``
    or higher are grouped into one row.
    """
    calls = filter_not_null(
        open_tables(spark, source).calls(), *_JOURNEY_KEYS, "call_ts"
    )
    numbered_calls = build_call_sequences(calls, _JOURNEY_KEYS).before(
        calls.select(
            *_JOURNEY_KEYS, *CALL_ORDER, is_set("contacted").alias("answered")
        ),
        earlier_calls=RunningAggregate.count(),
        earlier_contacts=RunningAggregate.count(col("answered")),
    )
    attempt_no = least(col("earlier_calls") + 1, lit(max_attempt_no)).cast("int")
    cumulative_window = Window.partitionBy("campaign").orderBy("attempt_no")
    reached_share = F.sum("first_contacts").over(cumulative_window) / first(
        "attempts"
    ).over(cumulative_window)
    return (
        numbered_calls.filter(col("earlier_contacts") == 0)
        .groupBy("campaign", attempt_no.alias("attempt_no"))
        .agg(count("*").alias("attempts"), count_if("answered").alias("first_contacts"))
        .withColumn("contact_rate", col("first_contacts") / col("attempts"))
        .withColumn("reached_share", reached_share)
    )


def outcome_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, share and mean time gap of each status transition within journeys."""
    calls = filter_not_null(
        open_tables(spark, source).calls(), *_JOURNEY_KEYS, "status", "call_ts"
    )
    steps = build_call_sequences(calls, _JOURNEY_KEYS).before(
        calls.select(*_JOURNEY_KEYS, *CALL_ORDER, "status"),
        previous=RunningAggregate.greatest(struct(*CALL_ORDER, "status")),
    )
    gap_sec = seconds_between(col("previous.call_ts"), col("call_ts")).cast("double")
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status")
    )
    return (
        filter_not_null(steps, "previous")
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(count("*").alias("transitions"), avg(gap_sec).alias("mean_gap_sec"))
        .select(
            "from_status",
            "to_status",
            "transitions",
            share.alias("share"),
            "mean_gap_sec",
        )
    )


def outcome_sale_probability(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate the probability of an eventual sale and the expected remaining calls per status.

    Journeys are truncated after their first sale and modelled as a first-order Markov chain over
    statuses.
    """
    tables = open_tables(spark, source)
    calls = filter_not_null(tables.calls(), *_JOURNEY_KEYS, "status", "call_ts")
    outcomes = Outcomes(tables.dispositions(), campaign)
    steps = build_call_sequences(calls, _JOURNEY_KEYS).before(
        outcomes.describe(
            calls.select(*_JOURNEY_KEYS, *CALL_ORDER, "status"), "is_sale"
        ),
        previous=RunningAggregate.greatest(struct(*CALL_ORDER, "status")),
        earlier_sales=RunningAggregate.count(col("is_sale")),
    )
    transitions = stage(
        steps.filter(col("earlier_sales") == 0)
        .groupBy(
            col("previous.status").alias("state"),
            col("status").alias("next"),
            "is_sale",
        )
        .agg(count("*").alias("moves"))
    )
    # A journey ends at its first sale, so the expected number of sales equals the sale probability.
    states = transitions.groupBy(col("next").alias("state")).agg(
        F.sum("moves").alias("visits"),
        F.max("is_sale").cast("double").alias("sales"),
        lit(1.0).alias("calls"),
    )
    return compute_expected_rewards(
        states, filter_not_null(transitions, "state"), ["sales", "calls"]
    ).select(
        col("state").alias("status"),
        "visits",
        least(greatest("sales", lit(0.0)), lit(1.0)).alias("sale_probability"),
        greatest(col("calls") - 1, lit(0.0)).alias("expected_calls"),
    )


def unreachable_phone_streaks(
    spark: SparkSession, source: Source, min_attempts: int = 10
) -> DataFrame:
    """Find long streaks of unanswered attempts across campaigns, to identify numbers to retire."""
    calls = filter_not_null(open_tables(spark, source).calls(), "phone", "call_ts")
    is_answered = col("answered")
    # Gaps and islands: a streak and the contact that ends it share the same prior contact count.
    calls_with_run_id = build_call_sequences(calls, ["phone"]).before(
        calls.select("phone", *CALL_ORDER, is_set("contacted").alias("answered")),
        run=RunningAggregate.count(is_answered),
    )
    return (
        calls_with_run_id.groupBy("phone", "run")
        .agg(
            min_by("call_id", struct(*CALL_ORDER)).alias("first_call_id"),
            F.min("call_ts").alias("started_at"),
            F.max(when(~is_answered, col("call_ts"))).alias("ended_at"),
            count_if(~is_answered).alias("attempts"),
            bool_and(~is_answered).alias("still_open"),
        )
        .filter(col("attempts") >= min_attempts)
        .drop("run")
    )
