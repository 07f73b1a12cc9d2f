"""Daily ingestion latency metrics for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, struct, to_date, when

from dialbook.functions.dates import seconds_interval
from dialbook.functions.numbers import sum_or_zero
from dialbook.operators.rows import filter_not_null, stack
from dialbook.sources.tables import Source, open_tables

# Record ID and event time columns for each source.
_ID_AND_TIME_COLUMNS = {
    "calls": ("call_id", "call_ts"),
    "dialer_log": ("call_id", "call_ts"),
    "raw_sales": ("sale_id", "sale_date"),
}


def source_arrival_delay(
    spark: SparkSession,
    source: Source,
    refresh_hour: int = 6,
    settled_percent: int = 99,
) -> DataFrame:
    """Report completeness at the next day's refresh and arrival delays per source and event day.

    A record's delay is the number of days from its event date to the first refresh after it is
    loaded, with a minimum of one. Orders use their earliest version. ``settled_days`` is the
    ``settled_percent`` percentile of the delay, computed from a histogram so that it is exact
    without sorting the records.
    """
    tables = open_tables(spark, source)
    loaded_at = col("first.loaded_at")
    first_arrival_dfs = [
        tables.read(name)
        .groupBy(id_col)
        .agg(F.min(struct("loaded_at", to_date(time_col).alias("day"))).alias("first"))
        .select(lit(name).alias("source"), col("first.day").alias("event_day"), "first")
        for name, (id_col, time_col) in _ID_AND_TIME_COLUMNS.items()
    ]
    missed_refresh = loaded_at > to_date(loaded_at).cast(
        "timestamp_ntz"
    ) + seconds_interval(3600 * refresh_hour)
    delay_days = greatest(
        datediff(to_date(loaded_at), "event_day") + missed_refresh.cast("int"), lit(1)
    )
    day_window = Window.partitionBy("source", "event_day")
    running_count = F.sum("count").over(day_window.orderBy("wait"))
    total_count = F.sum("count").over(day_window)
    on_time_count = sum_or_zero(when(col("wait") == 1, col("count")))
    return (
        filter_not_null(stack(*first_arrival_dfs), "event_day")
        .groupBy("source", "event_day", delay_days.alias("wait"))
        .count()
        .withColumn("settled", 100 * running_count >= settled_percent * total_count)
        .groupBy("source", "event_day")
        .agg(
            F.sum("count").alias("records"),
            on_time_count.alias("on_time"),
            (on_time_count / F.sum("count")).alias("on_time_share"),
            F.min(when(col("settled"), col("wait"))).alias("settled_days"),
            F.max("wait").alias("max_days"),
        )
    )
