"""Monthly campaign KPIs: contact funnel, sales per plan family and no-sale reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.columns import alias_columns
from dialbook.operators.attribution import attribute_sales
from dialbook.operators.calls import get_best_calls
from dialbook.operators.cohort import join_campaign_codes, deduplicate_cohort
from dialbook.operators.facts import with_best_call
from dialbook.operators.metrics import (
    funnel_aggregates,
    aggregate_metrics,
    unpivot_metrics,
    sales_aggregates,
)
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source


def campaign_kpis(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return all campaign metrics as ``(metric_id, metric, value)``; zeros if it has no leads."""
    facts = CampaignMonth(spark, source, campaign).facts
    return unpivot_metrics(aggregate_metrics(facts, campaign)).orderBy("metric_id")


def contact_funnel(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return one row counting delivered, worked, contacted and effectively contacted leads.

    Requires only the leads and calls tables.
    """
    month = CampaignMonth(spark, source, campaign)
    return with_best_call(month.cohort, month.best_calls).agg(
        *alias_columns(funnel_aggregates())
    )


def plan_mix(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return one row counting households and services sold per plan family.

    Requires only the leads and sales tables.
    """
    month = CampaignMonth(spark, source, campaign)
    return attribute_sales(month.cohort, month.rows, month.sales).agg(
        *alias_columns(sales_aggregates(campaign))
    )


def all_campaign_kpis(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the month's metrics for every campaign in ``campaign_codes``.

    ``campaign`` supplies the month and the rules. The campaigns are computed together but are
    independent: a call or a sale can count in several of them.
    """
    month = CampaignMonth(spark, source, campaign)
    codes = month.tables.campaign_codes()
    group_keys = ["lead_campaign"]

    lead_rows = join_campaign_codes(month.leads, codes, campaign)
    cohorts = deduplicate_cohort(lead_rows, [*group_keys, "call_campaign"])
    calls = month.tables.calls(campaign.period).withColumnRenamed(
        "campaign", "call_campaign"
    )
    best_calls = get_best_calls(calls, ["call_campaign"])
    leads_with_calls = with_best_call(cohorts, best_calls, ["call_campaign", "phone"])
    attributed_leads = attribute_sales(
        leads_with_calls, lead_rows, month.sales, group_keys
    )
    facts = month.outcomes.describe(attributed_leads, "disposition")

    wide_metrics = codes.select(*group_keys).join(
        aggregate_metrics(facts, campaign, group_keys), group_keys, "left"
    )
    return unpivot_metrics(wide_metrics, group_keys)
