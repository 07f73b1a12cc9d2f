"""Check sliced running aggregates, overlaps and sessions against brute force on generated data."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from dialbook.operators.intervals import count_overlaps_at_starts, sessionize
from dialbook.operators.rows import stack
from dialbook.operators.sequences import RunningAggregate, Sequences, with_row_number
from dialbook.operators.skew import MIN_SLICE_ROWS_CONF
from tests.support import assert_same_rows, settings

SPAN_SCHEMA = "key string, started_at timestamp_ntz, ended_at timestamp_ntz, n long"


@pytest.fixture(params=["1", "7", "100000"], autouse=True)
def slice_rows(spark, request):
    with settings(spark, {MIN_SLICE_ROWS_CONF: request.param}):
        yield int(request.param)


@pytest.mark.parametrize("side", ["before", "after"])
@pytest.mark.parametrize("copies", [0, 1, 200])
def test_running_aggregates(spark, side, copies):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, None, "", "a", "b"]
    values = [None, None, -4, 0, 3, 9]
    data = [
        (rng.choice(keys), rng.choice([None, 1, 2]), n, rng.choice(values))
        for n in range(400)
    ]
    df = spark.createDataFrame(
        data + data[:9] * copies, "key string, time int, n int, value int"
    )
    actual_df = getattr(Sequences(df, ["key"], ["time", "n"], copies > 0), side)(
        df,
        rows_seen=RunningAggregate.count(),
        total=RunningAggregate.total("value"),
        least=RunningAggregate.least("value"),
        greatest=RunningAggregate.greatest("value"),
    )

    data.sort(key=lambda row: (row[1] or 0, row[2]), reverse=side == "after")
    expected = []
    for index, row in enumerate(data):
        window_values = [other[3] for other in data[:index] if other[0] == row[0]]
        non_null_values = [value for value in window_values if value is not None]
        min_max = min(non_null_values, default=None), max(non_null_values, default=None)
        expected.append((*row, len(window_values), sum(non_null_values), *min_max))
    assert_same_rows(actual_df, expected)


def test_hot_key_with_identical_timestamps_is_split_across_partitions(
    spark, slice_rows
):
    key = when(col("id") < 20_000, -1).otherwise(col("id"))
    df = spark.range(30_000).select("id", key.alias("key"), lit(0).alias("time"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts_df = Sequences(df, ["key"], ["time", "id"]).before(
            df, n=RunningAggregate.count()
        )
        partition_stats = (
            counts_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("n"))
            .collect()
        )
    assert max(row[2] for row in partition_stats) == 19_999
    assert (max(row[1] for row in partition_stats) < 10_000) == (slice_rows < 20_000)


def test_assigns_global_row_numbers(spark):
    words = random.Random(1).sample([f'w{n}ñ"' for n in range(300)], 300)
    df = spark.createDataFrame([(word,) for word in words], "word string")
    expected = [(word, number) for number, word in enumerate(sorted(words), start=1)]
    assert_same_rows(with_row_number(df, ["word"], "number"), expected)


def random_spans(shortest):
    rng = random.Random(5)
    base_ts = datetime(1969, 12, 31, 20)
    starts = [base_ts + timedelta(minutes=5 * rng.randrange(400)) for _ in range(200)]
    return [
        (
            rng.choice("aaab"),
            start,
            start + timedelta(minutes=rng.choice([shortest, 5, 40])),
            n,
        )
        for n, start in enumerate(starts)
    ]


def test_counts_overlaps_ignoring_duplicates(spark):
    spans = random_spans(shortest=1)
    expected = {
        (
            key,
            ts,
            sum(k == key and start == ts for k, start, _, _ in spans),
            sum(k == key and start <= ts < end for k, start, end, _ in spans),
        )
        for key, ts, _, _ in spans
    }
    with_duplicates_df = spark.createDataFrame(spans + spans[:50], SPAN_SCHEMA)
    assert_same_rows(
        count_overlaps_at_starts(with_duplicates_df, ["key"]), list(expected)
    )


def test_sessionize_merges_new_spans_incrementally(spark):
    spans, expected = random_spans(shortest=0), []
    for key, start, end, n in sorted(spans):
        if (
            expected
            and expected[-1][0] == key
            and start - expected[-1][2] <= timedelta(minutes=10)
        ):
            _, start, session_end, total = expected.pop()
            end, n = max(end, session_end), n + total
        expected.append((key, start, end, n))

    initial_df = spark.createDataFrame(spans[:120], SPAN_SCHEMA)
    new_df = spark.createDataFrame(spans[120:], SPAN_SCHEMA)
    merged_df = sessionize(
        stack(sessionize(initial_df, ["key"], 600, ["n"]), new_df), ["key"], 600, ["n"]
    )
    assert_same_rows(merged_df, expected)
