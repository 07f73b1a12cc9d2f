"""Select and deduplicate cohorts: the leads assigned to one campaign for one month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from dialbook.config import Campaign
from dialbook.functions.keys import valid_phone
from dialbook.operators.joins import lookup_join


def filter_assigned_leads(leads: DataFrame, campaign: Campaign) -> DataFrame:
    """Return all leads for the campaign and period, including those with an invalid phone."""
    return leads.filter(
        (col("period") == campaign.period) & (col("campaign") == campaign.lead_campaign)
    )


def filter_cohort_leads(leads: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the assigned leads that have a valid phone, keeping duplicates."""
    return filter_assigned_leads(leads, campaign).filter(valid_phone("phone", campaign))


def deduplicate_cohort(
    leads: DataFrame, by: Sequence[str] = (), attributes: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate leads to one row per phone, keeping the maximum national ID.

    Any ``attributes`` come from the phone's latest assignment, the row with the max ``lead_id``.
    """
    latest_attributes = [max_by(name, "lead_id").alias(name) for name in attributes]
    return leads.groupBy(*by, "phone").agg(
        F.max("national_id").alias("national_id"), *latest_attributes
    )


def join_campaign_codes(
    leads: DataFrame, codes: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return valid leads of all known campaigns, with ``lead_campaign`` and ``call_campaign``."""
    valid_leads = leads.filter(valid_phone("phone", campaign))
    valid_leads = valid_leads.withColumnRenamed("campaign", "lead_campaign")
    return lookup_join(
        valid_leads,
        codes.select("lead_campaign", "call_campaign"),
        "lead_campaign",
        "inner",
    )
