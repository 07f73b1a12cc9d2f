"""Streaming jobs over the raw dialler log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, to_date, window

from dialbook.functions.dates import month_of, seconds_interval
from dialbook.functions.numbers import sum_or_zero
from dialbook.operators.intervals import sessionize
from dialbook.operators.rows import filter_not_null, stack
from dialbook.sources.stored import Batch, StoredTable
from dialbook.streaming.runner import StreamJob

_LATE_AFTER_SEC = 24 * 3600


def store_new_attempts(
    attempts: StoredTable, batch_df: DataFrame, batch: Batch
) -> DataFrame:
    """Deduplicate, append and return the new attempts. A replayed batch returns the same rows.

    Duplicates share a call day, so only the batch's day partitions are checked.
    """
    if not attempts.has_applied(batch):
        batch_df = batch_df.withColumn(attempts.split_by, to_date("call_ts"))
        new_attempts = batch_df.distinct()
        if attempts.exists:
            existing_ids = attempts.read(attempts.parts_of(batch_df)).select("call_id")
            new_attempts = new_attempts.join(existing_ids, "call_id", "anti")
        attempts.append(new_attempts, batch)
    return attempts.last_batch()


class DialerIngest(StreamJob):
    """Maintains a deduplicated table of dial attempts, partitioned by call date."""

    streams = ("dialer_log",)

    def attempts(self) -> StoredTable:
        return self.table("attempts", "call_day")

    def prepare(self, dialer_log: DataFrame) -> DataFrame:
        return dialer_log

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        store_new_attempts(self.attempts(), batch_df, batch)

    def result(self) -> DataFrame:
        """Total the attempts, line time and attempts loaded over a day late by day and campaign."""
        is_late = col("loaded_at") > col("call_ts") + seconds_interval(_LATE_AFTER_SEC)
        grouped = self.attempts().read().groupBy("call_day", "campaign")
        return grouped.agg(
            count("*").alias("attempts"),
            sum_or_zero(greatest("duration_sec", lit(0))).alias("line_sec"),
            count_if(is_late).alias("late_attempts"),
        )


class DialRateWindows(StreamJob):
    """Tracks campaign dial volume and answer rate in one-hour windows sliding every 15 minutes."""

    streams = ("dialer_log",)
    _COUNTS = ("attempts", "answered", "long_calls")

    def prepare(self, dialer_log: DataFrame) -> DataFrame:
        valid_attempts = filter_not_null(dialer_log, "call_ts")
        return valid_attempts.select(
            "call_id", "call_ts", "campaign", "agent_id", "duration_sec"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        new_attempts = store_new_attempts(
            self.table("attempts", "call_day"), batch_df, batch
        )
        # Pre-aggregate into 15-minute buckets so only the counts fan out to four sliding windows.
        is_long = col("duration_sec") >= self.campaign.min_duration_sec
        bucket_start = window("call_ts", "15 minutes").start.alias("at")
        bucket_counts = new_attempts.groupBy("campaign", bucket_start).agg(
            count("*").alias("attempts"),
            count("agent_id").alias("answered"),
            count_if(is_long).alias("long_calls"),
        )
        window_start = window("at", "1 hour", "15 minutes").start.alias("window_start")
        changes = bucket_counts.select("campaign", window_start, *self._COUNTS)
        changes = changes.withColumn("month", month_of("window_start"))
        self.table("windows", "month").merge(changes, self._added_up, batch)

    def result(self) -> DataFrame:
        windows = self.table("windows").read().drop("month")
        return windows.withColumn("answer_rate", col("answered") / col("attempts"))

    def _added_up(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        windows = stack(existing, changes).groupBy("month", "campaign", "window_start")
        return windows.agg(*[F.sum(name).alias(name) for name in self._COUNTS])


class RedialBursts(StreamJob):
    """Sessionizes rapid redials per phone. A late call can extend a session or merge two."""

    streams = ("dialer_log",)
    gap_sec = 1800
    min_attempts = 3

    def prepare(self, dialer_log: DataFrame) -> DataFrame:
        valid_attempts = filter_not_null(dialer_log, "phone", "call_ts")
        return valid_attempts.select("call_id", "phone", "call_ts", "agent_id")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Append the batch's sessions of any length. They are merged with existing ones on read."""
        new_attempts = store_new_attempts(
            self.table("attempts", "call_day"), batch_df, batch
        )
        intervals = new_attempts.select(
            "phone",
            col("call_ts").alias("started_at"),
            col("call_ts").alias("ended_at"),
            lit(1).alias("attempts"),
            col("agent_id").isNotNull().cast("int").alias("answered"),
        )
        self._runs().append(self._joined(intervals), batch)

    def result(self) -> DataFrame:
        return (
            self._runs()
            .read()
            .drop("end_day")
            .filter(col("attempts") >= self.min_attempts)
        )

    def _runs(self) -> StoredTable:
        return self.table("runs", "end_day", self._joined)

    def _joined(self, intervals: DataFrame) -> DataFrame:
        sessions = sessionize(
            intervals, ["phone"], self.gap_sec, ["attempts", "answered"]
        )
        return sessions.withColumn("end_day", to_date("ended_at"))
