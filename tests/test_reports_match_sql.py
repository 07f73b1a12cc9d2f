"""Tests that each report with a reference SQL query returns the same result as that query."""

import pytest

from dialbook import plans
from dialbook.sql import build_query, statements
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, database, settings

REPORTS_WITH_SQL = [name for name in plans.__all__ if name in statements()]
ORDERED_REPORTS = [
    "campaign_kpis",
    "attributed_sales_by_plan",
    "disposition_scorecard",
    "sales_origin",
    "sales_origin_by_national_id",
    "period_scorecard",
    "period_scorecard_by_national_id",
]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql(spark, folder, name):
    assert_matches_sql(getattr(plans, name)(spark, folder), build_query(name), folder)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_with_sliced_keys_and_different_time_zone(
    spark, messy_folder, name
):
    assert database(messy_folder).sql(build_query(name)).fetchall()
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.session.timeZone": "Europe/Madrid"}
    ):
        assert_matches_sql(
            getattr(plans, name)(spark, messy_folder), build_query(name), messy_folder
        )


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        getattr(plans, name)(spark, empty_folder), build_query(name), empty_folder
    )
