"""Tests that each job's output matches its reference SQL, including on a rerun."""

import pytest

from dialbook import jobs
from dialbook.sql import build_query, statements
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, settings

JOBS_WITH_SQL = [name for name in jobs.__all__ if name in statements()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(spark, data_root, name):
    folder = str(data_root / "sf0.01")
    assert_matches_sql(getattr(jobs, name)(spark, folder), build_query(name), folder)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_on_messy_data_and_rerun_into_same_folder(
    spark, messy_folder, tmp_path, name
):
    job, sql = getattr(jobs, name), build_query(name)
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.session.timeZone": "Europe/Madrid"}
    ):
        assert_matches_sql(job(spark, messy_folder, str(tmp_path)), sql, messy_folder)
    rerun_df = job(spark, messy_folder, str(tmp_path))
    if name == "closed_month_restatement":
        assert rerun_df.isEmpty()
    else:
        assert_matches_sql(rerun_df, sql, messy_folder)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, empty_folder), build_query(name), empty_folder
    )
