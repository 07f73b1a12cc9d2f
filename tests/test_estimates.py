"""Tests that compare estimates and samples with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from dialbook import jobs, plans
from dialbook.jobs.reach import merge_daily_summaries, phone_reach
from dialbook.operators.bloom import build_bloom_filter, probe_bloom_filter
from dialbook.sources.stored import Batch, StoredTable
from dialbook.sources.tables import Tables
from dialbook.sql import prepend_ctes
from tests.support import assert_same_rows, database, sources, to_sorted_tuples


@pytest.fixture(params=["sf0.1", "messy", "empty"])
def folder(request, data_root, messy_folder, empty_folder):
    generated_folders = {"messy": messy_folder, "empty": empty_folder}
    return generated_folders.get(request.param) or str(data_root / request.param)


def run_query(folder, sql):
    return database(folder).sql(prepend_ctes(sql)).fetchall()


def approx_within(expected, rel_tol, abs_tol=2):
    return pytest.approx(expected, rel=rel_tol, abs=abs_tol)


def assert_reach_estimates(rows, folder):
    days = run_query(
        folder,
        """SELECT campaign, call_ts::DATE, count(*), list(DISTINCT phone) FROM dialer_log
           WHERE COLUMNS(['campaign', 'phone', 'call_ts']) IS NOT NULL GROUP BY ALL""",
    )
    daily_phones = {(campaign, day): phones for campaign, day, _, phones in days}
    assert_same_rows([row[:3] for row in rows], [day[:3] for day in days])
    for campaign, day, _, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, day.day)):
            days = [
                day - timedelta(offset)
                for offset in range(min(window_days, day.toordinal()))
            ]
            dialled = [
                daily_phones.get((campaign, call_date), []) for call_date in days
            ]
            assert estimate == approx_within(len(set().union(*dialled)), 0.05)


def test_phone_reach(spark, folder):
    assert_reach_estimates(jobs.approx_phone_reach(spark, folder).collect(), folder)


def test_reach_summaries_can_be_built_incrementally(spark, messy_folder, tmp_path):
    log_df = Tables(spark, messy_folder).dialer_log()
    summaries = StoredTable(spark, tmp_path)
    for month in (7, 6, 8, 7):
        merge_daily_summaries(
            summaries, log_df.filter(F.month("loaded_at") == month), Batch(str(month))
        )
    assert_reach_estimates(phone_reach(summaries.read()).collect(), messy_folder)


def test_handle_time_quantiles(spark, folder):
    groups = run_query(
        folder,
        """SELECT (agent_id, strftime(call_ts, '%Y%m')), list(duration_sec) FROM dialer_log
           WHERE agent_id IS NOT NULL AND call_ts IS NOT NULL AND duration_sec >= 0 GROUP BY ALL""",
    )
    rows = plans.approx_handle_time_quantiles(spark, folder).collect()
    actual = {row[:2]: row[2:] for row in rows}
    assert len(actual) == len(groups)
    for key, durations in groups:
        size, *estimates = actual[key]
        assert size == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in durations
            assert (
                sum(duration < estimate for duration in durations)
                <= (quantile + 0.005) * size + 1
            )
            assert (
                sum(duration <= estimate for duration in durations)
                >= (quantile - 0.005) * size - 1
            )


def test_hot_keys(spark, folder):
    actual = defaultdict(dict)
    for table, column, value, *sizes in plans.approx_hot_keys(spark, folder).collect():
        actual[table, column][value] = sizes
    key_columns = [
        (table, "phone") for table in ("leads", "calls", "dialer_log", "raw_sales")
    ]
    key_columns += [
        ("leads", "contact_phone"),
        ("leads", "national_id"),
        ("raw_sales", "national_id"),
    ]
    for table, column in key_columns:
        counts = dict(
            run_query(folder, f"SELECT {column}, count(*) FROM {table} GROUP BY ALL")
        )
        counts.pop(None, None)
        total, hot_keys = sum(counts.values()), actual.pop((table, column), {})
        assert {
            value for value, count in counts.items() if count >= 0.002 * total
        } <= set(hot_keys)
        for value, (total_rows, estimate) in hot_keys.items():
            assert total_rows == total and counts[value] >= 0.001 * total
            assert abs(estimate - counts[value]) <= 0.001 * total
    assert not actual


def test_cohort_overlap(spark, folder):
    cohorts_sql = """
        SELECT period || '/' || campaign, list(DISTINCT phone)
        FROM leads JOIN campaign_codes ON campaign = lead_campaign
        WHERE strlen(phone) = 10 AND regexp_full_match(period, '[0-9]{6}') GROUP BY ALL"""
    cohorts = {name: set(phones) for name, phones in run_query(folder, cohorts_sql)}
    rows = plans.approx_cohort_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(cohorts), 2))
    for a, b, size_a, size_b, overlap in rows:
        assert (size_a, size_b) == (
            approx_within(len(cohorts[a]), 0.05),
            approx_within(len(cohorts[b]), 0.05),
        )
        assert abs(overlap - len(cohorts[a] & cohorts[b])) <= max(
            2, 0.03 * len(cohorts[a] | cohorts[b])
        )


def test_cohort_overlap_when_cohorts_exceed_sketch_size(spark):
    def make_leads_df(period, start, end):
        phone = (col("id") + 3_000_000_000).cast("string")
        key_cols = dict.fromkeys(("phone", "contact_phone", "national_id"), phone)
        cohort_cols = {"period": lit(period), "campaign": lit("XSELL")}
        return spark.range(start, end).withColumns(key_cols | cohort_cols)

    tables = sources(spark, campaign_codes=[{"lead_campaign": "XSELL"}])
    tables["leads"] = make_leads_df("202606", 0, 600_000).union(
        make_leads_df("202607", 200_000, 900_000)
    )
    (row,) = plans.approx_cohort_overlap(spark, tables).collect()
    assert row[2:] == (
        approx_within(600_000, 0.03),
        approx_within(700_000, 0.03),
        approx_within(400_000, 0.03),
    )


def test_suppression_screen(spark, folder, tmp_path):
    expected = run_query(
        folder,
        """-- uses: statuses
        WITH barred AS (
            SELECT phone FROM raw_sales WHERE sale_date < '2026-07-01'
            UNION SELECT phone FROM calls JOIN statuses USING (status)
            WHERE is_opt_out AND call_ts < '2026-07-01')
        SELECT DISTINCT phone, EXISTS (FROM barred WHERE barred.phone = leads.phone)
        FROM leads WHERE period = '202607' AND strlen(phone) = 10""",
    )
    actual = jobs.approx_suppression_screen(spark, folder, str(tmp_path)).collect()
    assert sorted(phone for phone, _ in actual) == sorted(
        phone for phone, _ in expected
    )
    suppressed = dict(actual)
    assert all(
        suppressed[phone] for phone, should_suppress in expected if should_suppress
    )
    false_positive_flags = [
        suppressed[phone] for phone, should_suppress in expected if not should_suppress
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5
    filter_df = StoredTable(spark, tmp_path / "suppression_filter" / "202607").read()
    assert {dtype for _, dtype in filter_df.dtypes} == {"bigint"}


def test_bloom_filter_error_rates(spark):
    keys_df = spark.range(400_000).select("id", col("id").cast("string").alias("key"))
    is_member = col("id") < 100_000
    probed_df = probe_bloom_filter(
        keys_df, "key", build_bloom_filter(keys_df.filter(is_member), "key"), "hit"
    )
    hit_rates = dict(
        probed_df.groupBy(is_member).agg(avg(col("hit").cast("int"))).collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.003


def test_audit_sample(spark, folder):
    strata = run_query(
        folder,
        """-- uses: statuses
        SELECT (agent_id, strftime(call_ts, '%Y%m')), list(call_id ORDER BY call_ts)
        FROM (SELECT DISTINCT * FROM dialer_log) JOIN statuses USING (status)
        WHERE is_effective AND duration_sec >= 180 AND agent_id IS NOT NULL AND call_ts IS NOT NULL
        GROUP BY ALL""",
    )
    eligible = dict(strata)
    sample = plans.call_audit_sample(spark, folder).collect()
    sample_sizes = {key: min(5, len(calls)) for key, calls in strata}
    assert Counter(row[1:3] for row in sample) == sample_sizes
    assert len({row.call_id for row in sample}) == len(sample)
    in_first_half = []
    for row in sample:
        calls = eligible[row[1:3]]
        assert (row.eligible_calls, row.weight) == (
            len(calls),
            len(calls) / sample_sizes[row[1:3]],
        )
        in_first_half.append(calls.index(row.call_id) < len(calls) / 2)
    assert (
        len(in_first_half) < 500 or 0.4 < sum(in_first_half) / len(in_first_half) < 0.6
    )


def test_audit_sample_depends_on_seed_not_input_order(spark, messy_folder):
    tables = Tables(spark, messy_folder)
    shuffled = {
        "dialer_log": tables.dialer_log().repartition(5).sortWithinPartitions("phone"),
        "dispositions": tables.dispositions(),
    }
    baseline = to_sorted_tuples(plans.call_audit_sample(spark, tables, seed=1))
    assert baseline == to_sorted_tuples(
        plans.call_audit_sample(spark, shuffled, seed=1)
    )
    assert baseline != to_sorted_tuples(plans.call_audit_sample(spark, tables, seed=2))
