"""Assign open leads to agents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_json,
    try_element_at,
    zip_with,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import timestamp_ntz_literal
from dialbook.functions.numbers import zero_if_null
from dialbook.models.transport import solve_allocation
from dialbook.operators.rows import filter_not_null, get_latest_per_key, stack
from dialbook.operators.sequences import RunningAggregate, Sequences
from dialbook.plans.dialing.queues import get_open_leads
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source
from dialbook.sources.workspace import stage

# Pseudo-count used to smooth an agent's conversion rate towards the segment's overall rate.
_PRIOR_TRIALS = 20
_TURNS_PER_BLOCK = 10_000


def lead_agent_assignment(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    days: int = 4,
) -> DataFrame:
    """Assign each open lead to an agent for the next ``days``, maximizing expected sales.

    ``expected_sales`` is the agent's smoothed conversion rate in the lead's segment. Leads are left
    unassigned, with a null agent, only if every rostered agent is at capacity.

    Leads within a segment are interchangeable, so the solver only allocates counts. The allocation
    is globally optimal for any number of agents.
    """
    month = CampaignMonth(spark, source, campaign)
    tables = month.tables
    # Encode the segment as JSON to get a non-null join key.
    segment_key = to_json(array("segment"))
    segments = get_latest_per_key(
        filter_not_null(tables.leads(), "phone"), ["phone"], "lead_id", ["segment"]
    )
    segments = stage(segments.withColumn("kind", segment_key))
    stats = stage(agent_conversion_stats(tables.dialer_log(), tables.sales(), segments))
    agents = rostered_capacity(tables.read("agent_shifts"), campaign, days)
    leads = stage(get_open_leads(month).select("phone").join(segments, "phone"))

    rates = stats.groupBy("kind").agg((F.sum("wins") / F.sum("trials")).alias("rate"))
    demand = sorted(leads.groupBy("kind").count().join(rates, "kind", "left").collect())
    segment_rates = {row.kind: row.rate or 0.0 for row in demand}
    allocations = solve_allocation(
        stage(_with_expected_sales(agents, stats, segment_rates)),
        [row["count"] for row in demand],
    )
    allocations = allocations.withColumn(
        "kind", get(lit(list(segment_rates)).cast("array<string>"), "kind_no")
    )
    ranked_leads = Sequences(leads, ["kind"], ["phone"]).before(
        leads, turn=RunningAggregate.count()
    )
    assignments = ranked_leads.join(
        _explode_turns(allocations), ["kind", "turn"], "left"
    )
    return assignments.select(
        "phone", "segment", "agent_id", col("value").alias("expected_sales")
    )


def rostered_capacity(shifts: DataFrame, campaign: Campaign, days: int) -> DataFrame:
    """Sum each agent's lead capacity over shifts starting in the ``days`` after month end."""
    start, end = (
        timestamp_ntz_literal(campaign.last_day + timedelta(n)) for n in (1, days + 1)
    )
    upcoming_shifts = shifts.filter(
        (col("starts_at") >= start) & (col("starts_at") < end)
    )
    return (
        filter_not_null(upcoming_shifts.filter(col("lead_capacity") > 0), "agent_id")
        .select("shift_id", "agent_id", "lead_capacity")
        .distinct()
        .groupBy("agent_id")
        .agg(F.sum("lead_capacity").alias("capacity"))
    )


def agent_conversion_stats(
    dialer_log: DataFrame, sales: DataFrame, segments: DataFrame
) -> DataFrame:
    """Count phones dialled (``trials``) and converted (``wins``) per agent and segment key."""
    keys = ("agent_id", "phone")
    events = stack(
        dialer_log.select(*keys, lit(True).alias("dialled")),
        sales.select(*keys, lit(True).alias("won")),
    )
    trials = (
        filter_not_null(events, *keys)
        .groupBy(*keys)
        .agg(bool_or("dialled").alias("dialled"), bool_or("won").alias("won"))
        .filter("dialled")
    )
    return (
        trials.join(segments, "phone")
        .groupBy("agent_id", "kind")
        .agg(count_if("won").alias("wins"), count("*").alias("trials"))
    )


def _with_expected_sales(
    agents: DataFrame, stats: DataFrame, rates: dict[str, float]
) -> DataFrame:
    """Add ``values``: the agent's expected sales per lead for each segment, in ``rates`` order."""

    def smoothed_rate(segment_key: Column, prior_rate: Column) -> Column:
        counts = try_element_at("records", segment_key)
        conversions = zero_if_null(counts["wins"])
        trials = zero_if_null(counts["trials"])
        return (conversions + _PRIOR_TRIALS * prior_rate) / (trials + _PRIOR_TRIALS)

    entries = collect_list(struct("kind", struct("wins", "trials")))
    by_agent = stats.groupBy("agent_id").agg(map_from_entries(entries).alias("records"))
    segment_keys = lit(list(rates)).cast("array<string>")
    expected_sales = zip_with(
        segment_keys, lit(list(rates.values())).cast("array<double>"), smoothed_rate
    )
    return agents.join(by_agent, "agent_id", "left").select(
        *agents.columns, expected_sales.alias("values")
    )


def _explode_turns(allocations: DataFrame) -> DataFrame:
    """Explode each allocation into one row per queue position (``turn``).

    Positions are generated in blocks to spread large allocations across tasks and avoid skew.
    """
    last_position = col("first") + col("size") - 1
    block_start = col("block")
    positions = sequence(
        block_start, least(block_start + _TURNS_PER_BLOCK - 1, last_position)
    )
    return (
        allocations.withColumn(
            "block", explode(sequence("first", last_position, lit(_TURNS_PER_BLOCK)))
        )
        .repartition("agent_id", "block")
        .withColumn("turn", explode(positions))
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it would
        # otherwise broadcast one row per lead.
        .hint("merge")
    )
