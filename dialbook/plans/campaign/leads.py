"""Lead-level reports on assignments, call outcomes and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.text import normalize_text_column
from dialbook.operators.attribution import sales_per_lead
from dialbook.operators.calls import count_attempts_per_phone, filter_campaign_calls
from dialbook.operators.facts import build_worked_leads
from dialbook.operators.joins import lookup_join
from dialbook.operators.metrics import metric_ids
from dialbook.operators.outcomes import build_disposition_lookup, matches_reason_rule
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source


def cohort_phones(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the month's cohort: one row per valid assigned phone, with its national ID."""
    return CampaignMonth(spark, source, campaign).cohort


def cohort_attempts(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count dial attempts per phone, excluding calls to numbers outside the cohort."""
    month = CampaignMonth(spark, source, campaign)
    return count_attempts_per_phone(
        filter_campaign_calls(month.calls, campaign, month.cohort)
    )


def best_calls(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return each dialled phone's best-ranked call, as used in reports, and its attempt count."""
    return CampaignMonth(spark, source, campaign).best_calls


def latest_calls(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the month's latest raw dial attempt for each phone."""
    return CampaignMonth(spark, source, campaign).latest_calls


def credited_sales(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the leads the dashboard counts as sold, with their purchases and match type."""
    month = CampaignMonth(spark, source, campaign)
    return sales_per_lead(month.rows, month.sales)


def converted_phones(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the contact phones the scorecard and export count as sold, with their match type."""
    return CampaignMonth(spark, source, campaign).converted


def lead_facts(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the dashboard's fact table: each assigned phone's best call, outcome and sale."""
    return CampaignMonth(spark, source, campaign).facts


def worked_lead_rows(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return lead rows whose contact phone was dialled, with their best call and sale status."""
    month = CampaignMonth(spark, source, campaign)
    return build_worked_leads(
        month.rows, month.best_calls, month.converted, month.outcomes, campaign
    )


def lead_no_sale_reasons(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return every no-sale reason that matches each effectively contacted lead's disposition."""
    month = CampaignMonth(spark, source, campaign)
    metric_id_by_name = metric_ids(campaign)
    rule_matches = [
        struct(
            lit(metric_id_by_name[rule.name]).alias("metric_id"),
            lit(rule.name).alias("metric"),
            matches_reason_rule(col("folded"), rule).alias("met"),
        )
        for rule in campaign.reason_rules
    ]
    reasons = (
        build_disposition_lookup(month.tables.dispositions())
        .withColumn("folded", normalize_text_column("disposition"))
        .select("status", inline(array(*rule_matches)))
        .filter("met")
    )
    effective_contacts = month.best_calls.filter(col("effective") == 1).join(
        month.cohort, "phone", "semi"
    )
    return lookup_join(effective_contacts, reasons, "status", "inner").select(
        "phone", "metric_id", "metric"
    )


def long_effective_contacts(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the lead rows whose latest raw call of the month was a long effective contact.

    Only the latest call is checked, so a lead is excluded if a short call follows a long one.
    """
    month = CampaignMonth(spark, source, campaign)
    long_calls = month.latest_calls.filter(
        col("duration_sec") >= campaign.min_duration_sec
    )
    contacts = month.outcomes.describe(long_calls, "disposition", "is_effective")
    contacts = contacts.filter("is_effective").select(
        "phone", "status", "disposition", "duration_sec", "call_ts"
    )
    return lookup_join(
        month.rows.select("phone", "national_id"), contacts, "phone", "inner"
    )
