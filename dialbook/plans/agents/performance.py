"""Agent performance reports: call volume, sales and occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import month_of, seconds_interval, seconds_between
from dialbook.functions.numbers import zero_if_null
from dialbook.operators.attribution import current_orders
from dialbook.operators.calls import (
    AGENT_MONTH_KEYS,
    CALL_ORDER,
    filter_agent_calls,
    build_call_sequences,
    deduplicate_calls,
)
from dialbook.operators.intervals import sessionize
from dialbook.operators.outcomes import Outcomes
from dialbook.operators.rows import filter_not_null
from dialbook.operators.sequences import RunningAggregate
from dialbook.sources.tables import Source, open_tables


def agent_scorecard(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Report calls, long effective contacts, claimed and booked sales, and rank per agent-month."""
    tables = open_tables(spark, source)
    duration = col("duration_sec")
    is_long = duration >= campaign.min_duration_sec
    calls = deduplicate_calls(
        filter_agent_calls(tables.dialer_log()), *AGENT_MONTH_KEYS, "status", duration
    )
    call_metrics = (
        Outcomes(tables.dispositions(), campaign)
        .describe(calls, "is_effective", "reads_as_sale")
        .groupBy(*AGENT_MONTH_KEYS)
        .agg(
            count("*").alias("handled"),
            count_if(col("is_effective") & is_long).alias("long_effective"),
            count_if("reads_as_sale").alias("claimed_sales"),
            avg(when(duration >= 0, duration)).alias("mean_duration_sec"),
        )
    )
    booked_sales = (
        filter_not_null(
            current_orders(tables.sales(), "agent_id", "sale_date"),
            "agent_id",
            "sale_date",
        )
        .withColumn("work_month", month_of("sale_date"))
        .groupBy(*AGENT_MONTH_KEYS)
        .agg(count("*").alias("booked_sales"))
    )
    count_cols = ("handled", "long_effective", "claimed_sales", "booked_sales")
    agents = call_metrics.join(booked_sales, list(AGENT_MONTH_KEYS), "full")
    agents = agents.withColumns({name: zero_if_null(name) for name in count_cols})
    ranked = agents.join(
        _count_higher_ranked_agents(booked_sales),
        ["work_month", "booked_sales"],
        "left",
    )
    return ranked.select(
        *agents.columns, (zero_if_null("ahead") + 1).alias("sales_rank")
    )


def _count_higher_ranked_agents(booked_sales: DataFrame) -> DataFrame:
    """For each month and order count, including 0, count the agents who booked more orders.

    Ranking the distinct counts avoids sorting all of a month's agents in a single task.
    """
    order_count = explode(array("booked_sales", lit(0).cast("long"))).alias(
        "booked_sales"
    )
    rank_window = Window.partitionBy("work_month").orderBy(desc("booked_sales"))
    agents_ahead = F.sum("count").over(rank_window) - col("count")
    histogram = (
        booked_sales.select("work_month", order_count)
        .groupBy("work_month", "booked_sales")
        .count()
    )
    return histogram.select("work_month", "booked_sales", agents_ahead.alias("ahead"))


def agent_work_sessions(
    spark: SparkSession, source: Source, break_sec: int = 1800
) -> DataFrame:
    """Sessionize each agent's calls by inactivity gap and compute each session's occupancy.

    Calls can overlap, so each contributes only its duration after all earlier calls have ended.
    """
    agent_calls = filter_not_null(
        open_tables(spark, source).dialer_log(), "agent_id", "call_ts"
    )
    start, end = col("call_ts"), col("ended_at")
    call_end_ts = start + seconds_interval(greatest("duration_sec", lit(0)))
    calls = build_call_sequences(agent_calls, ["agent_id"]).before(
        agent_calls.select("agent_id", *CALL_ORDER, call_end_ts.alias("ended_at")),
        busy_until=RunningAggregate.greatest(end),
    )
    non_overlapping_sec = greatest(
        seconds_between(greatest(start, "busy_until"), end), lit(0)
    )
    intervals = calls.withColumns(
        {"started_at": start, "handled": lit(1), "busy_sec": non_overlapping_sec}
    )
    busy_sec = col("busy_sec").cast("double")
    return sessionize(
        intervals, ["agent_id"], break_sec, ["handled", "busy_sec"]
    ).withColumns(
        {
            "busy_sec": busy_sec,
            "occupancy": try_divide(busy_sec, seconds_between(col("started_at"), end)),
        }
    )
