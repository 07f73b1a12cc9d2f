"""Roster adherence: compare scheduled shifts with the dialler log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from dialbook.functions.dates import seconds_between
from dialbook.functions.numbers import false_if_null, sum_or_zero
from dialbook.operators.calls import filter_agent_calls, deduplicate_calls
from dialbook.operators.rows import filter_not_null, stack
from dialbook.operators.sequences import RunningAggregate, Sequences
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import stage


def agent_roster_adherence(spark: SparkSession, source: Source) -> DataFrame:
    """Report idle shifts, rostered time and off-roster calls per agent and day.

    To avoid a range join, shifts and calls are unioned into one timeline per agent. A call is on
    the roster if an earlier shift is still active, and a shift is idle if no call starts during it.
    """
    tables = open_tables(spark, source)
    event_ts = col("at")
    ends_at = col("ends_at")
    shifts = filter_not_null(tables.read("agent_shifts"), "agent_id").filter(
        ends_at > col("starts_at")
    )
    calls = deduplicate_calls(
        filter_agent_calls(tables.dialer_log()), "agent_id", "call_ts"
    )
    events = stage(
        stack(
            shifts.selectExpr(
                "agent_id", "starts_at AS at", "shift_id", "ends_at"
            ).distinct(),
            calls.withColumnRenamed("call_ts", "at"),
        )
    )
    # A shift has a null call_id, so it sorts before any call with the same timestamp.
    timeline = Sequences(events, ["agent_id"], ["at", "call_id", "shift_id"])
    is_call = col("call_id").isNotNull()
    day = to_date(event_ts)
    events = timeline.before(
        events,
        on_duty_until=RunningAggregate.greatest(ends_at),
        last_day=RunningAggregate.greatest(
            when(~is_call, struct(day.alias("day"), ends_at))
        ),
    )
    events = timeline.after(
        stage(events), next_call=RunningAggregate.least(when(is_call, event_ts))
    )

    prior_shift_end = when(col("last_day.day") == day, col("last_day.ends_at"))
    non_overlapping_sec = greatest(
        seconds_between(greatest(event_ts, prior_shift_end), ends_at), lit(0)
    )
    return events.groupBy("agent_id", day.alias("work_day")).agg(
        count("shift_id").alias("shifts"),
        count_if(~is_call & ~false_if_null(col("next_call") < ends_at)).alias(
            "idle_shifts"
        ),
        floor(sum_or_zero(non_overlapping_sec)).cast("long").alias("rostered_sec"),
        count("call_id").alias("handled"),
        count_if(is_call & ~false_if_null(event_ts < col("on_duty_until"))).alias(
            "off_roster_calls"
        ),
    )
