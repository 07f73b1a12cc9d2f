"""Tests for reconciling classified calls with the dialer log: edge cases and shuffle volume."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from dialbook import plans
from dialbook.operators.rows import stack
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    settings,
    sources,
    collect_stage_metrics,
)

FIRST = datetime(2026, 7, 1, 9)
SECOND = datetime(2026, 7, 2, 9)
DAY_1, DAY_2 = date(2026, 7, 1), date(2026, 7, 2)


def make_call(call_id, phone="1", status="A", call_ts=FIRST):
    return {"call_id": call_id, "phone": phone, "status": status, "call_ts": call_ts}


def run_reconciliation_stages(spark, distinct_calls):
    """Reconcile two identical 40,000-row tables and return the stage metrics."""
    call_id = col("id") % distinct_calls
    columns = {"call_id": call_id, "phone": call_id.cast("string")}
    tables = sources(spark)
    # Use different partition counts so Spark cannot reuse one exchange for both tables.
    for name, num_partitions in (("calls", 3), ("dialer_log", 4)):
        df = spark.range(40_000, numPartitions=num_partitions).withColumns(columns)
        tables[name] = stack(tables[name].limit(0), df)
    with settings(spark, LARGE_INPUT_CONF):
        return collect_stage_metrics(
            spark, plans.calls_dialer_reconciliation(spark, tables).collect
        )


@pytest.mark.parametrize("size", [{}, LARGE_INPUT_CONF], ids=["small", "as if large"])
@pytest.mark.parametrize(
    "calls, log, issues",
    [
        pytest.param([], [], [], id="empty"),
        pytest.param(
            [make_call(1), make_call(1), make_call(2), make_call(2)],
            [make_call(1), make_call(3), make_call(3)],
            [(2, "not_in_log", DAY_1), (3, "not_classified", DAY_1)],
            id="copies",
        ),
        pytest.param(
            [
                make_call(1, None, None, None),
                make_call(2, None, ""),
                make_call(3, None, None, None),
            ],
            [make_call(1, None, None, None), make_call(2, "", None, None)],
            [(2, name, DAY_1) for name in ("phone", "status", "call_ts")]
            + [(3, "not_in_log", None)],
            id="null values",
        ),
        pytest.param(
            [
                make_call(1),
                make_call(1, status="B"),
                make_call(2),
                make_call(2, phone="2"),
            ],
            [
                make_call(1),
                make_call(2),
                make_call(2, phone="2"),
                make_call(3),
                make_call(3, call_ts=SECOND),
            ],
            [(1, "status", DAY_1), (2, "phone", DAY_1), (2, "phone", DAY_1)]
            + [(3, "not_classified", DAY_1), (3, "not_classified", DAY_2)],
            id="one ID with different values",
        ),
        pytest.param(
            [make_call(None), make_call(None)],
            [make_call(None)],
            [(None, "not_in_log", DAY_1), (None, "not_classified", DAY_1)],
            id="equal rows without an ID",
        ),
        pytest.param(
            [make_call(None), make_call(None, phone="2")],
            [make_call(None, call_ts=SECOND)],
            [(None, "not_in_log", DAY_1)] * 2 + [(None, "not_classified", DAY_2)],
            id="different rows without an ID",
        ),
    ],
)
def test_reconciles_edge_cases(spark, size, calls, log, issues):
    tables = sources(spark, calls=calls, dialer_log=log)
    with settings(spark, size):
        assert_same_rows(plans.calls_dialer_reconciliation(spark, tables), issues)


def test_matching_calls_collapse_to_one_row_after_first_shuffle(spark):
    stages = run_reconciliation_stages(spark, distinct_calls=40_000)
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= 120_000
    assert sum(stage.shuffleReadRecords() for stage in stages) <= 120_000


def test_deduplicates_calls_before_shuffle(spark):
    stages = run_reconciliation_stages(spark, distinct_calls=2)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 50
