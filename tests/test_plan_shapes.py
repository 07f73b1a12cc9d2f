"""Tests for physical plan properties that affect report scalability."""

import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    lit,
    md5,
    rand,
    spark_partition_id,
    substr,
    when,
)

from dialbook import models, plans
from dialbook.jobs.history import best_call_versions
from dialbook.operators import skew
from dialbook.operators.joins import lookup_join
from dialbook.operators.sequences import RunningAggregate, Sequences
from dialbook.operators.skew import MIN_SLICE_ROWS_CONF
from dialbook.operators.typos import find_one_edit_pairs
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    get_executed_plan,
    get_max_broadcast_rows,
    settings,
)

VERBOSE_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


@pytest.mark.parametrize("name", plans.__all__)
def test_reports_avoid_cross_joins_and_python_udfs(spark, messy_folder, name):
    plan = (
        getattr(plans, name)(spark, messy_folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EvalPython" not in plan
    # approx_cohort_overlap compares all monthly cohort pairs, but cross joins only their sketches.
    assert name == "approx_cohort_overlap" or not re.search(
        "CartesianProduct|NestedLoopJoin", plan
    )


def test_best_call_history_does_not_recompute_earlier_passes(spark, frames):
    with settings(spark, LARGE_INPUT_CONF):
        plan = get_executed_plan(best_call_versions(frames["calls"]))
    assert plan.count(" Exchange ") <= 7 and "calls.parquet" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy_folder):
    with settings(spark, VERBOSE_PLAN_CONF):
        plan = get_executed_plan(plans.campaign_kpis(spark, messy_folder))
        plan += get_executed_plan(plans.long_effective_contacts(spark, messy_folder))

    def find_scans(table):
        return [line for line in plan.splitlines() if f"/{table}.parquet" in line]

    (calls_scan,), (dialer_scan,) = find_scans("calls"), find_scans("dialer_log")
    assert (
        "EqualTo(period,202607)" in calls_scan
        and "EqualTo(campaign,HOME)" in calls_scan
    )
    assert (
        "LessThan(call_ts,2026-08-01" in dialer_scan and "comments" not in dialer_scan
    )
    assert all(
        "EqualTo(campaign,XSELL)" in scan and "notes" not in scan
        for scan in find_scans("leads")
    )
    assert all(
        "GreaterThanOrEqual(sale_date,2026-07-01)" in scan
        for scan in find_scans("raw_sales")
    )


def test_best_calls_uses_partial_aggregation_and_single_shuffle(spark, messy_folder):
    plan = get_executed_plan(plans.best_calls(spark, messy_folder))
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan and "Window" not in plan
    )


def test_campaign_kpis_does_not_force_broadcast(spark, messy_folder):
    with settings(spark, LARGE_INPUT_CONF):
        assert "Broadcast" not in get_executed_plan(
            plans.campaign_kpis(spark, messy_folder)
        )


def test_typo_search_broadcast_does_not_exceed_input_row_count(spark):
    """Use synthetic strings covering deletion, substitution and insertion at every position."""
    text = md5(col("id").cast("string"))
    pos = col("id") % 32
    edit_type = col("id") % 3
    new_char = when(edit_type > 0, "x").otherwise("")
    suffix_start = pos + when(edit_type < 2, 2).otherwise(1)
    typo = concat(left(text, pos), new_char, substr(text, suffix_start))
    pairs_df = spark.range(960).select(typo.alias("one"), text.alias("other"))
    result_df = find_one_edit_pairs(pairs_df.select("one"), pairs_df.select("other"))
    assert get_max_broadcast_rows(result_df) <= 960
    assert_same_rows(result_df, pairs_df)


def test_linkage_does_not_broadcast_token_combinations(spark, messy_folder):
    plan = get_executed_plan(models.sale_lead_record_linkage(spark, messy_folder))
    assert re.findall(r"(\w+Join) \[combination#", plan) == ["SortMergeJoin"]


def test_audit_sample_applies_group_limit_before_shuffle(spark, messy_folder):
    with settings(spark, LARGE_INPUT_CONF):
        plan = get_executed_plan(plans.call_audit_sample(spark, messy_folder))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("hot", [3, 4, None])
def test_lookup_join_mitigates_skew_and_matches_plain_join(spark, how, hot):
    """Hot-key rows are exact duplicates; the lookup side is aggregated on a key of another type."""
    key = when(rand(1) < 1 / 3, hot).otherwise(col("id")).alias("key")
    skewed_df = spark.range(300_000, numPartitions=32).select(key)
    lookup_df = (
        spark.range(0, 300_000, 2).groupBy(col("id").cast("int").alias("key")).count()
    )
    skew_conf = {"spark.sql.shuffle.partitions": "32", MIN_SLICE_ROWS_CONF: "1000"}
    with settings(spark, LARGE_INPUT_CONF | skew_conf):
        joined_df = lookup_join(skewed_df, lookup_df, "key", how)
        agg_exprs = [count("*"), *map(F.sum, joined_df.columns)]
        partition_stats = (
            joined_df.groupBy(spark_partition_id()).agg(*agg_exprs).collect()
        )
        assert max(row[1] for row in partition_stats) < 40_000
        assert_same_rows(
            joined_df.agg(*agg_exprs),
            skewed_df.join(lookup_df, "key", how).agg(*agg_exprs),
        )


def test_lookup_join_mitigates_skew_when_input_is_partitioned_by_join_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(300_000).withColumn("key", key).repartition(32, "key")
    skew_conf = {"spark.sql.shuffle.partitions": "32", MIN_SLICE_ROWS_CONF: "1000"}
    with settings(spark, LARGE_INPUT_CONF | skew_conf):
        joined_df = lookup_join(skewed_df, spark.range(300_000).toDF("key"), "key")
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 40_000


@pytest.mark.parametrize(
    "name, exchanges",
    [("campaign_kpis", 14), ("worked_lead_rows", 16), ("disposition_scorecard", 17)],
)
def test_large_report_samples_leads_and_sales_once_each(
    spark, messy_folder, name, exchanges
):
    skew._sample_hot_keys.cache_clear()
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    ):
        plan = (
            getattr(plans, name)(spark, messy_folder)
            ._jdf.queryExecution()
            .executedPlan()
        )
    assert skew._sample_hot_keys.cache_info().misses == 2
    assert plan.toString().count(" Exchange ") <= exchanges


def test_query_planning_is_fast_for_hot_key_with_thousands_of_slices(spark):
    skewed_df = spark.range(100_000).withColumn("key", lit("hot"))
    with settings(
        spark, {"spark.sql.shuffle.partitions": "4000", MIN_SLICE_ROWS_CONF: "10"}
    ):
        result_df = Sequences(skewed_df, ["key"], ["id"]).before(
            skewed_df, earlier=RunningAggregate.count()
        )
        start_time = time.monotonic()
        result_df._jdf.queryExecution().executedPlan()
        assert time.monotonic() - start_time < 30
        assert result_df.filter("earlier <> id").count() == 0
