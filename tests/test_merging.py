"""Tests for stored tables with out-of-order batches, replays, interruptions and restarts."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import day

from dialbook import DEFAULT_CAMPAIGN, jobs, plans
from dialbook.jobs.history import get_closed_facts_table
from dialbook.jobs.masters import (
    best_call_table,
    lead_master_table,
    read_lead_master,
    read_order_master,
    merge_assignments,
    merge_best_calls,
    merge_orders,
    order_table,
)
from dialbook.sources.stored import Batch, StoredTable
from dialbook.sources.tables import Tables
from dialbook.sql import build_query
from tests.messy import SENTINEL_TIMESTAMPS
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    assert_same_rows,
    settings,
    make_source_df,
    stop_at_commit,
)


def test_lead_master_upsert_is_order_independent(spark, messy_folder, tmp_path):
    master = lead_master_table(spark, tmp_path)
    tables = Tables(spark, messy_folder)
    for period in ("202607", "202604", "202606", "202607", "202605"):
        merge_assignments(master, tables.leads(period), DEFAULT_CAMPAIGN)
    assert_matches_sql(
        read_lead_master(master), build_query("lead_master_upsert"), messy_folder
    )


def test_lead_master_upsert_writes_only_changed_rows(spark, frames, tmp_path):
    jobs.lead_master_upsert(spark, frames, str(tmp_path))
    version = lead_master_table(spark, tmp_path).version
    jobs.lead_master_upsert(
        spark, {"leads": frames["leads"].repartition(3)}, str(tmp_path)
    )
    assert lead_master_table(spark, tmp_path).version == version

    august_df = make_source_df(
        spark, "leads", [{"lead_id": -1, "phone": "3000000001", "period": "202608"}]
    )
    merged_df = jobs.lead_master_upsert(
        spark, {"leads": frames["leads"].union(august_df)}, str(tmp_path)
    )
    master = lead_master_table(spark, tmp_path)
    assert (master.version, master.last_batch().count()) == (version + 1, 1)
    assert [
        row.phone for row in merged_df.filter("last_period = '202608'").collect()
    ] == ["3000000001"]


def test_sales_merge_handles_partial_batches_and_sentinel_timestamps(spark, tmp_path):
    def merge_batch(*versions):
        rows = [
            dict(zip(("sale_id", "plan", "loaded_at"), version)) for version in versions
        ]
        tables = {"raw_sales": make_source_df(spark, "raw_sales", rows)}
        return jobs.sales_corrections_merge(spark, tables, str(tmp_path))

    early_ts = datetime(2026, 7, 1)
    late_ts = datetime(2026, 7, 20)
    merge_batch((1, "a", early_ts), (2, "a", early_ts), (3, "a", early_ts))
    merge_batch((1, "corrected", late_ts), (4, "new", late_ts))
    orders_df = merge_batch(
        (2, "oldest", SENTINEL_TIMESTAMPS[0]), (3, "newest", SENTINEL_TIMESTAMPS[1])
    )
    expected = [(1, "corrected", 2), (2, "a", 2), (3, "newest", 2), (4, "new", 1)]
    assert_same_rows(orders_df.select("sale_id", "plan", "versions"), expected)


def test_older_order_version_does_not_overwrite_newer(
    spark, frames, messy_folder, tmp_path
):
    orders = order_table(spark, tmp_path)
    for month in (8, 7, 6, 7):
        merge_orders(orders, frames["raw_sales"].filter(F.month("loaded_at") == month))
    assert_matches_sql(
        read_order_master(orders), build_query("sales_corrections_merge"), messy_folder
    )


@pytest.mark.parametrize("commit", [3, 4])
def test_sales_merge_resumes_from_interrupted_batch(
    spark, messy_folder, tmp_path, commit
):
    """Interrupt the second batch before its version log commit, or just before its table commit."""
    with stop_at_commit(commit), pytest.raises(InterruptedError):
        jobs.sales_corrections_merge(spark, messy_folder, str(tmp_path))
    assert order_table(spark, tmp_path).parts == {"202606"}
    merged_df = jobs.sales_corrections_merge(spark, messy_folder, str(tmp_path))
    assert order_table(spark, tmp_path).version == 3
    assert_matches_sql(merged_df, build_query("sales_corrections_merge"), messy_folder)


def test_sales_merge_reprocesses_month_with_new_rows(
    spark, frames, messy_folder, tmp_path
):
    partial_tables = {
        "raw_sales": frames["raw_sales"].filter("loaded_at < '2026-07-12'")
    }
    jobs.sales_corrections_merge(spark, partial_tables, str(tmp_path))
    merged_df = jobs.sales_corrections_merge(spark, frames, str(tmp_path))
    assert_matches_sql(merged_df, build_query("sales_corrections_merge"), messy_folder)


def test_best_calls_merge_handles_interrupted_and_replayed_batches(
    spark, folder, tmp_path
):
    calls_df = Tables(spark, folder).calls()
    batch_filters = {"early": day("loaded_at") <= 15, "late": day("loaded_at") > 15}

    def merge_batch(name):
        merge_best_calls(
            best_call_table(spark, tmp_path),
            calls_df.filter(batch_filters[name]),
            Batch(name),
        )
        return best_call_table(spark, tmp_path).read()

    initial_rows = merge_batch("late").collect()
    with stop_at_commit(1), pytest.raises(InterruptedError):
        merge_batch("early")
    assert_same_rows(merge_batch("late"), initial_rows)
    assert_matches_sql(
        merge_batch("early").drop("data_month"), build_query("all_best_calls"), folder
    )


def test_backfill_skips_finished_periods_and_recomputes_on_request(
    spark, frames, tmp_path
):
    def list_files(period):
        return StoredTable(spark, tmp_path / "metrics").read([period]).inputFiles()

    periods = ["202606", "202607"]
    with stop_at_commit(2), pytest.raises(InterruptedError):
        jobs.kpi_backfill_all_cohorts(spark, frames, str(tmp_path), periods=periods)
    june_files = list_files("202606")
    jobs.kpi_backfill_all_cohorts(spark, frames, str(tmp_path), periods=periods)
    july_files = list_files("202607")
    jobs.kpi_backfill_all_cohorts(
        spark, frames, str(tmp_path), periods=periods[1:], recompute=True
    )
    assert (
        june_files
        and list_files("202606") == june_files
        and list_files("202607") != july_files
    )
    assert StoredTable(spark, tmp_path / "metrics").read().count() == 2 * 3 * 31


def test_restatement_retry_does_not_duplicate_change_log(spark, messy_folder, tmp_path):
    with stop_at_commit(3), pytest.raises(InterruptedError):
        jobs.closed_month_restatement(spark, messy_folder, str(tmp_path))
    jobs.closed_month_restatement(spark, messy_folder, str(tmp_path))
    change_log_df = StoredTable(
        spark, tmp_path / "closed_months" / "202607" / "changes"
    ).read()
    assert_matches_sql(
        change_log_df.drop("restates"),
        build_query("closed_month_restatement"),
        messy_folder,
    )
    restated_df = get_closed_facts_table(spark, tmp_path, "202607").read()
    assert_same_rows(restated_df, plans.lead_facts(spark, messy_folder))


def test_dial_list_is_written_in_dial_order(spark, messy_folder, tmp_path):
    with settings(spark, LARGE_INPUT_CONF):
        files = sorted(
            jobs.next_dial_list(spark, messy_folder, str(tmp_path)).inputFiles()
        )
    dial_order = [
        row.dial_order for file in files for row in spark.read.parquet(file).collect()
    ]
    assert len(files) > 1 and dial_order == list(range(1, len(dial_order) + 1))
