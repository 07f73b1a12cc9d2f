"""Call audit sampling and agent anomaly detection for quality control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.numbers import zero_if_null
from dialbook.operators.calls import (
    AGENT_MONTH_KEYS,
    filter_agent_calls,
    deduplicate_calls,
)
from dialbook.operators.claims import confirm_claims, get_first_daily_orders
from dialbook.operators.outcomes import Outcomes
from dialbook.operators.rows import stack
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import stage

# Calls within this many seconds of the minimum duration are used to detect duration padding.
_NEAR_THRESHOLD_SEC = 20
# Calls under this duration are too short to explain an offer.
_TOO_SHORT_SEC = 30


def call_audit_sample(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    per_agent: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample long effective calls, stratified by agent and month, and add sampling weights.

    Calls are ranked by a seeded hash of their ID, so the sample is deterministic for a given seed.
    Spark keeps only each task's top-ranked candidates before the shuffle.
    """
    tables = open_tables(spark, source)
    calls = filter_agent_calls(tables.dialer_log())
    long_calls = calls.filter(col("duration_sec") >= campaign.min_duration_sec)
    eligible = deduplicate_calls(
        Outcomes(tables.dispositions(), campaign).only(long_calls, "is_effective"),
        *AGENT_MONTH_KEYS,
    )
    sample_window = Window.partitionBy(*AGENT_MONTH_KEYS).orderBy(
        xxhash64(lit(seed), "call_id"), "call_id"
    )
    stratum_size = col("count")
    return (
        eligible.withColumn("turn", row_number().over(sample_window))
        .filter(col("turn") <= per_agent)
        .join(eligible.groupBy(*AGENT_MONTH_KEYS).count(), list(AGENT_MONTH_KEYS))
        .select(
            "call_id",
            "agent_id",
            "work_month",
            stratum_size.alias("eligible_calls"),
            (stratum_size / least(stratum_size, lit(per_agent))).alias("weight"),
        )
    )


def agent_anomaly_scores(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    flag_above: float = 3.5,
) -> DataFrame:
    """Return one row per agent with anomaly scores for three signals of metric manipulation.

    * ``stretched``: the share of effective calls near the minimum duration that just reach it.
    * ``unconfirmed``: the share of sales claimed on a call that have no matching order.
    * ``rushed``: the share of effective calls that are too short to explain an offer.

    Each signal has a case count, a rate and a z-score against all *other* agents, so an agent with
    few calls needs a larger deviation to be flagged. ``anomaly_score`` is the highest z-score,
    floored at 0, and ``main_signal`` names the corresponding signal.
    """
    tables = open_tables(spark, source)
    duration = col("duration_sec")
    threshold = campaign.min_duration_sec
    outcomes = Outcomes(tables.dispositions(), campaign)
    agent_calls = filter_agent_calls(tables.dialer_log())
    calls = deduplicate_calls(
        outcomes.describe(agent_calls, "is_effective"),
        "agent_id",
        "is_effective",
        duration,
    )
    claims = deduplicate_calls(
        outcomes.only(agent_calls, "is_sale"), "agent_id", "phone", "call_ts"
    )

    # Each signal is true or false on the rows where it applies, and null elsewhere.
    is_eligible = col("is_effective") & (duration >= 0)
    is_near_threshold = duration.between(
        threshold - _NEAR_THRESHOLD_SEC, threshold + _NEAR_THRESHOLD_SEC - 1
    )
    cases = stack(
        calls.select(
            "agent_id",
            when(is_eligible & is_near_threshold, duration >= threshold).alias(
                "stretched"
            ),
            when(is_eligible, duration < _TOO_SHORT_SEC).alias("rushed"),
        ),
        confirm_claims(claims, get_first_daily_orders(tables.sales())).select(
            "agent_id", (~col("confirmed")).alias("unconfirmed")
        ),
    )
    signals = ("stretched", "unconfirmed", "rushed")
    counts = {f"{signal}_cases": count(signal) for signal in signals}
    counts |= {f"{signal}_hits": count_if(signal) for signal in signals}
    agents = stage(
        cases.groupBy("agent_id").agg(
            *[expr.alias(name) for name, expr in counts.items()]
        )
    )
    totals = agents.agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in counts]
    ).first()

    columns, signal_scores = [], []
    for signal in signals:
        hits = col(f"{signal}_hits")
        case_count = col(f"{signal}_cases")
        score = _two_proportion_z_score(
            hits, case_count, totals[f"{signal}_hits"], totals[f"{signal}_cases"]
        )
        rate = try_divide(hits, case_count)
        columns += [
            case_count,
            rate.alias(f"{signal}_rate"),
            score.alias(f"{signal}_z"),
        ]
        signal_scores.append(struct(score.alias("score"), lit(signal).alias("sign")))
    top_signal = greatest(*signal_scores)
    return agents.select(
        "agent_id",
        *columns,
        greatest(top_signal["score"], lit(0.0)).alias("anomaly_score"),
        when(top_signal["score"] > 0, top_signal["sign"]).alias("main_signal"),
        (top_signal["score"] > flag_above).alias("flagged"),
    )


def _two_proportion_z_score(
    hits: Column, cases: Column, total_hits: int, total_cases: int
) -> Column:
    """Return the two-proportion z-score of one agent against the rest, or 0 if it is undefined."""
    pooled_rate = total_hits / max(total_cases, 1)
    other_cases = total_cases - cases
    difference = try_divide(hits, cases) - try_divide(total_hits - hits, other_cases)
    variance = try_divide(
        lit(pooled_rate * (1 - pooled_rate) * total_cases),
        cases.cast("double") * other_cases,
    )
    return zero_if_null(try_divide(difference, sqrt(variance)))
