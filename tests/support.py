"""Helpers for building small test tables and comparing results with their reference SQL."""

import atexit
import uuid
from contextlib import contextmanager
from functools import cache
from itertools import count
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import raise_error, rand, when

from dialbook.operators.skew import MIN_SLICE_ROWS_CONF
from dialbook.sources.ledger import Ledger
from dialbook.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Spark settings that make small tables exercise the code paths for very large inputs.
LARGE_INPUT_CONF = {
    MIN_SLICE_ROWS_CONF: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(name, rows):
    """Build an Arrow source table from dicts, filling missing columns with null."""
    types = SCHEMAS[name].types
    return pa.Table.from_pylist(
        rows, pa.schema({c: ARROW_TYPES[t] for c, t in types.items()})
    )


def sources(spark, **rows_by_table):
    """Build a DataFrame for every source table; unspecified tables are empty."""
    return {
        name: make_source_df(spark, name, rows_by_table.get(name, []))
        for name in SCHEMAS
    }


def make_source_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name].ddl)


def with_read_failure(df):
    """Make the DataFrame raise an error when evaluated, simulating an interrupted job."""
    return df.filter(
        when(rand() < 2, raise_error("stopped on purpose")).cast("boolean")
    )


@contextmanager
def stop_at_commit(number, after=False):
    """Interrupt the enclosed job just before, or just after, commit `number` (1-based)."""
    original_append = Ledger.append
    commit_counter = count(1)

    def append_with_failure(ledger, entry):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_append(ledger, entry)
        if should_fail:
            raise InterruptedError("stopped on purpose")

    with mock.patch.object(Ledger, "append", append_with_failure):
        yield


@cache
def database(folder):
    """Return an in-memory DuckDB connection with the folder's source tables as views."""
    connection = duckdb.connect()
    atexit.register(database.cache_clear)
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def to_sorted_tuples(rows):
    """Return the rows of a DataFrame or list as tuples in a deterministic order."""
    rows = rows if isinstance(rows, list) else rows.collect()

    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def assert_matches_sql(result_df, sql, folder):
    """Check column names, types and rows against a DuckDB query over the same folder."""
    expected = database(folder).sql(sql).to_arrow_table()
    assert [(name, ARROW_TYPES[dtype]) for name, dtype in result_df.dtypes] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(result_df, [tuple(row.values()) for row in expected.to_pylist()])


def get_executed_plan(df):
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_broadcast_rows(df):
    """Run a query and return the number of rows in its largest broadcast; 0 if it has none."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    max_rows = 0
    for node in nodes:
        name, children = node.nodeName(), node.children()
        nodes.extend(children.apply(n) for n in range(children.size()))
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "BroadcastExchange":
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
    return max_rows


def collect_stage_metrics(spark, action):
    """Call `action` and return Spark's metrics for each stage that it ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [stage for stage in stages if stage.numCompleteTasks()]


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
