"""Monthly sales per plan, split by origin: inside or outside the assigned lead base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.operators.attribution import attribute_sales
from dialbook.operators.metrics import compute_base_coverage, build_origin_report
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source


def count_sold_leads_by_plan(
    attributed_leads: DataFrame, campaign: Campaign
) -> DataFrame:
    """Count sold leads per plan. Every lead is in the base, so all these sales are in-base."""
    sold_count = count("*")
    sold_by_plan = attributed_leads.filter("sold").groupBy("plan")
    return build_origin_report(
        sold_by_plan.agg(sold_count.alias("total_sales"), sold_count.alias("in_base")),
        campaign,
    )


def attributed_sales_by_plan(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count converted leads per plan, as shown on the dashboard.

    The out-of-base columns are 0 by construction; use :func:`sales_origin` for the actual split.
    """
    month = CampaignMonth(spark, source, campaign)
    report = count_sold_leads_by_plan(
        attribute_sales(month.cohort, month.rows, month.sales), campaign
    )
    return report.orderBy(desc("in_base"), "plan")


def sales_origin(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count the month's sale rows per plan, split by whether they match a lead's contact phone."""
    return _build_sales_origin(
        CampaignMonth(spark, source, campaign), "phone", "contact_phone"
    )


def sales_origin_by_national_id(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count the month's sale rows per plan, split by whether they match a lead's national ID."""
    return _build_sales_origin(
        CampaignMonth(spark, source, campaign), "national_id", "national_id"
    )


def _build_sales_origin(
    month: CampaignMonth, sale_key: str, lead_key: str
) -> DataFrame:
    coverage = compute_base_coverage(month.sales, month.leads, sale_key, lead_key)
    return build_origin_report(coverage, month.campaign).orderBy(
        desc("total_sales"), "plan"
    )
