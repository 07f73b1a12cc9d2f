"""Recovery of leads and sales excluded from reports by a malformed or mistyped join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.keys import repaired_phone, is_valid_national_id, valid_phone
from dialbook.functions.numbers import false_if_null, zero_if_null
from dialbook.operators.attribution import find_unmatched_sales
from dialbook.operators.calls import count_attempts_per_phone
from dialbook.operators.joins import lookup_join
from dialbook.operators.typos import find_one_edit_pairs
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source
from dialbook.sources.workspace import stage


def rejected_phone_repair(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return leads rejected for an invalid phone, with a suggested number and its attempt count."""
    month = CampaignMonth(spark, source, campaign)
    repaired_primary = repaired_phone("phone", campaign)
    repaired_contact = repaired_phone("contact_phone", campaign)
    repaired_from = when(repaired_primary.isNotNull(), "phone").when(
        repaired_contact.isNotNull(), "contact_phone"
    )
    rejected_df = (
        month.assigned.filter(~false_if_null(valid_phone("phone", campaign)))
        .select(
            "lead_id",
            "phone",
            coalesce(repaired_primary, repaired_contact).alias("repaired_phone"),
            repaired_from.alias("repaired_from"),
        )
        .distinct()
    )
    cohort_phones_df = month.cohort.select(
        "phone", lit(True).alias("already_in_cohort")
    )
    phone_lookup_df = cohort_phones_df.join(
        count_attempts_per_phone(month.calls), "phone", "full"
    )
    return lookup_join(
        rejected_df, phone_lookup_df, {"repaired_phone": "phone"}
    ).withColumns(
        {
            "already_in_cohort": false_if_null("already_in_cohort"),
            "attempts": zero_if_null("attempts"),
        }
    )


def unmatched_sales_near_ids(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Fuzzy-match unmatched orders to every cohort phone whose national ID is one edit away."""
    month = CampaignMonth(spark, source, campaign)
    has_valid_id = is_valid_national_id("national_id", campaign)
    leads_df = month.cohort.filter(has_valid_id).withColumnRenamed(
        "national_id", "lead_national_id"
    )
    lead_ids_df = leads_df.select("lead_national_id").distinct()

    orders_df = find_unmatched_sales(month.sales.filter(has_valid_id), month.cohort)
    orders_df = stage(
        orders_df.selectExpr("sale_id", "national_id AS sale_national_id").distinct()
    )
    sale_ids_df = orders_df.select("sale_national_id").distinct()
    unmatched_ids_df = sale_ids_df.subtract(lead_ids_df)

    candidates_df = lookup_join(
        orders_df,
        find_one_edit_pairs(unmatched_ids_df, lead_ids_df),
        "sale_national_id",
        "inner",
    )
    assigned_df = month.rows.withColumnRenamed("national_id", "lead_national_id")
    return lookup_join(
        leads_df, candidates_df, "lead_national_id", "inner", like=assigned_df
    ).select("sale_id", "sale_national_id", "phone", "lead_national_id")
