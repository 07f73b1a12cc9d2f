"""Overlap counts and sessionization for intervals with ``started_at`` and ``ended_at`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from dialbook.functions.dates import floor_time, seconds_interval
from dialbook.functions.numbers import false_if_null
from dialbook.operators.sequences import RunningAggregate, Sequences


def count_overlaps_at_starts(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the intervals that ``started`` and are ``open`` for each key and start time (``at``).

    Intervals are half-open (end excluded), and exact duplicate rows count once. The count is a
    running sum of start and end events (a sweep line), which avoids a self-join.
    """

    def make_event(timestamp_col: str, delta: int) -> Column:
        return struct(col(timestamp_col).alias("at"), lit(delta).alias("change"))

    events = (
        intervals.distinct()
        .select(
            *keys,
            inline(array(make_event("started_at", 1), make_event("ended_at", -1))),
        )
        .groupBy(*keys, "at")
        .agg(
            count_if(col("change") > 0).alias("started"),
            F.sum("change").alias("change"),
        )
    )
    timeline = Sequences(intervals.withColumnRenamed("started_at", "at"), keys, ["at"])
    return (
        timeline.before(events, was_open=RunningAggregate.total("change"))
        .filter(col("started") > 0)
        .select(*keys, "at", "started", (col("was_open") + col("change")).alias("open"))
    )


def sessionize(
    intervals: DataFrame, keys: Sequence[str], gap_sec: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals into sessions, splitting on gaps longer than ``gap_sec``.

    The ``sum_cols`` are summed, so sessions can be merged again with later intervals. Intervals
    that start in the same ``gap_sec`` time bucket always share a session and are pre-aggregated
    before the shuffle. The window therefore sees one row per bucket, even for a hot key.
    """
    aggregates = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    window = Window.partitionBy(*keys).orderBy("slot")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, floor_time(col("started_at"), gap_sec).alias("slot"))
        .agg(*aggregates)
        .withColumn(
            "opens",
            ~false_if_null(
                col("started_at") <= prev_max_end + seconds_interval(gap_sec)
            ),
        )
        .withColumn("session", count_if("opens").over(window))
        .groupBy(*keys, "session")
        .agg(*aggregates)
        .drop("session")
    )
