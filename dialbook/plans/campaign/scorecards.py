"""Scorecards of leads, dial attempts, contacts and sales per call outcome.

Duplicate lead rows count in the sums but not in ``leads``, so conversion can exceed 100%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.operators.joins import with_match_flag
from dialbook.operators.metrics import build_scorecard
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source


def build_campaign_scorecard(month: CampaignMonth) -> DataFrame:
    """Build the cohort's unsorted scorecard, keeping the nullable disposition in ``unlabelled``.

    Lead rows are pre-aggregated by contact phone, so all three joined tables have one row per
    phone and share the same partitioning.
    """
    lead_row_count = col("count")
    contacts = (
        month.rows.groupBy("contact_phone")
        .count()
        .join(
            month.best_calls.withColumnRenamed("phone", "contact_phone"),
            "contact_phone",
        )
        .join(month.converted, "contact_phone", "left")
        .select(
            "status",
            (lead_row_count * col("attempts")).alias("attempts"),
            (lead_row_count * col("contacted")).alias("contacts"),
            when(col("matched_by").isNotNull(), lead_row_count).alias("sales"),
        )
    )
    label = coalesce("disposition", lit(month.campaign.untyped_label))
    return build_scorecard(contacts, month.outcomes).withColumns(
        {"unlabelled": col("disposition"), "disposition": label}
    )


def disposition_scorecard(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the dashboard scorecard: the campaign's worked leads by best-call disposition."""
    report = build_campaign_scorecard(CampaignMonth(spark, source, campaign))
    return report.orderBy(desc("leads"), "unlabelled").drop("unlabelled")


def period_scorecard(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return a scorecard of all the month's leads, matching sales of any date on contact phone."""
    return _build_all_leads_scorecard(
        CampaignMonth(spark, source, campaign), "contact_phone", "phone"
    )


def period_scorecard_by_national_id(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return a scorecard of all the month's leads, matching sales of any date on national ID."""
    month = CampaignMonth(spark, source, campaign)
    return _build_all_leads_scorecard(month, "national_id", "national_id")


def _build_all_leads_scorecard(
    month: CampaignMonth, lead_key: str, sale_key: str
) -> DataFrame:
    """Build a scorecard of all the month's leads, matching sales on the given join keys.

    ``attempts`` counts lead rows, not calls, because each row joins only to its best call.
    """
    leads = month.leads.select("contact_phone", "national_id")
    contacts = (
        with_match_flag(leads, month.tables.sales(), {lead_key: sale_key}, "sold")
        .groupBy(col("contact_phone").alias("phone"))
        .agg(count("*").alias("attempts"), count_if("sold").alias("sales"))
        .join(month.best_calls.select("phone", "status", "contacted"), "phone")
        .withColumn("contacts", col("attempts") * col("contacted"))
    )
    return build_scorecard(contacts, month.outcomes).orderBy(
        desc("leads"), "disposition"
    )
