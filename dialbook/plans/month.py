"""Intermediate DataFrames shared by the reports for one campaign and month."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dialbook.config import Campaign
from dialbook.operators.attribution import (
    PRODUCT_COLUMNS,
    converted_contacts,
    attribute_sales,
)
from dialbook.operators.calls import (
    CALL_FLAG_COLUMNS,
    get_best_calls,
    filter_campaign_calls,
    filter_campaign_dials,
    get_latest_calls,
)
from dialbook.operators.cohort import (
    filter_assigned_leads,
    filter_cohort_leads,
    deduplicate_cohort,
)
from dialbook.operators.facts import with_best_call
from dialbook.operators.outcomes import Outcomes
from dialbook.sources.schemas import SCHEMAS
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import cached

FACT_COLUMNS = (
    "phone",
    "national_id",
    "status",
    *CALL_FLAG_COLUMNS,
    "disposition",
    "sold",
    *PRODUCT_COLUMNS,
)


class CampaignMonth:
    """Lazy DataFrames for one campaign and month. Source tables are opened on demand."""

    def __init__(self, spark: SparkSession, source: Source, campaign: Campaign) -> None:
        self.tables = open_tables(spark, source)
        self.campaign = campaign

    @contextmanager
    def read_once(self) -> Iterator[CampaignMonth]:
        """Yield a cached copy of this month so multiple core reports scan each source only once.

        Facts are cached before outcomes are added, so reports that run as a single query share one
        scan of the disposition tree.
        """
        month = CampaignMonth(self.leads.sparkSession, self.tables, self.campaign)
        month.leads = self.leads.select(*SCHEMAS["leads"].required)
        month.sales = self.sales.select(*SCHEMAS["raw_sales"].required)
        with cached(month.leads, month.sales, month.best_calls), cached(month.credited):
            yield month

    @cached_property
    def leads(self) -> DataFrame:
        """The month's leads across all campaigns."""
        return self.tables.leads(self.campaign.period)

    @cached_property
    def assigned(self) -> DataFrame:
        """The campaign's leads, including those with an invalid phone."""
        return filter_assigned_leads(self.leads, self.campaign)

    @cached_property
    def rows(self) -> DataFrame:
        """The campaign's leads with a valid phone, before deduplication."""
        return filter_cohort_leads(self.leads, self.campaign)

    @cached_property
    def cohort(self) -> DataFrame:
        """One row per assigned phone."""
        return deduplicate_cohort(self.rows)

    @cached_property
    def calls(self) -> DataFrame:
        return filter_campaign_calls(
            self.tables.calls(self.campaign.period), self.campaign
        )

    @cached_property
    def best_calls(self) -> DataFrame:
        """The best call and attempt count per dialled phone, including phones outside the cohort."""
        return get_best_calls(self.calls)

    @cached_property
    def latest_calls(self) -> DataFrame:
        dialer_log_df = self.tables.dialer_log(self.campaign.period)
        return get_latest_calls(filter_campaign_dials(dialer_log_df, self.campaign))

    @cached_property
    def sales(self) -> DataFrame:
        """Every version of the orders dated in the month, from any channel."""
        return self.tables.sales(self.campaign.period)

    @cached_property
    def converted(self) -> DataFrame:
        """Contact phones that converted under the export's attribution rule."""
        return converted_contacts(self.leads, self.sales, self.campaign)

    @cached_property
    def outcomes(self) -> Outcomes:
        return Outcomes(self.tables.dispositions(), self.campaign)

    @cached_property
    def credited(self) -> DataFrame:
        """One row per assigned phone with its best call and attributed sale."""
        cohort_calls_df = with_best_call(self.cohort, self.best_calls)
        return attribute_sales(cohort_calls_df, self.rows, self.sales).drop(
            "first_sale_date", "by_phone"
        )

    @cached_property
    def facts(self) -> DataFrame:
        """One row per assigned phone with its best call, outcome and attributed sale."""
        return self.outcomes.describe(self.credited, "disposition").select(
            *FACT_COLUMNS
        )
