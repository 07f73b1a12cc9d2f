"""Attribute sales to leads by phone, falling back to national ID when no lead has the phone.

The dashboard and the export differ in which lead phones they match against and in which of a
lead's numbers a sale is attributed to, so each has its own function. Both reduce sales to one row
per join key first, so a placeholder ID shared by many leads and sales cannot cause a join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, struct, when

from dialbook.config import Campaign
from dialbook.functions.dates import day_in_month
from dialbook.functions.products import SERVICES
from dialbook.operators.cohort import filter_cohort_leads, deduplicate_cohort
from dialbook.operators.joins import lookup_join, with_match_flag
from dialbook.operators.rows import filter_not_null, get_latest_per_key

PRODUCT_COLUMNS = ("plan", *SERVICES)


def current_orders(sales: DataFrame, *columns: str) -> DataFrame:
    """Return ``sale_id`` and the given columns of each order's most recently loaded version."""
    return get_latest_per_key(sales, ["sale_id"], "loaded_at", columns)


def find_unmatched_sales(
    sales: DataFrame, leads: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return the sales whose phone is null or has no match in ``leads``."""
    return lookup_join(
        sales, leads.select("phone").distinct(), "phone", "anti", like=like
    )


def attribution_aggregates(date_col: str = "sale_date") -> list[Column]:
    """Return aggregates for a lead's sales: each product column's max and the first sale date."""
    product_aggs = [F.max(name).alias(name) for name in PRODUCT_COLUMNS]
    return [*product_aggs, F.min(date_col).alias("first_sale_date")]


def attribute_sales(
    cohort: DataFrame, leads: DataFrame, sales: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add sales attribution columns to each cohort row, using the dashboard's rule.

    A sale is attributed to the matching cohort phone or, if there is none, to every cohort phone
    with its national ID. The new columns are ``sold``, ``by_phone``, ``first_sale_date`` and the
    product columns. If the ``by`` columns identify several cohorts, each is handled independently.

    ``leads`` must contain all the cohort's lead rows; ``cohort`` may be a subset of its phones.
    """
    fallback_sales = filter_not_null(sales, "national_id")
    if by:
        national_ids = leads.select(*by, "national_id").distinct()
        fallback_sales = lookup_join(
            fallback_sales, national_ids, "national_id", "inner"
        )
    lead_phones = leads.select(*by, "phone").distinct()
    fallback_sales = lookup_join(
        fallback_sales, lead_phones, lead_phones.columns, "anti", like=sales
    )

    attribution = struct(*attribution_aggregates())
    sales_by_phone = (
        filter_not_null(sales, "phone")
        .groupBy("phone")
        .agg(attribution.alias("_direct"))
    )
    sales_by_id = fallback_sales.groupBy(*by, "national_id").agg(
        attribution.alias("_indirect")
    )
    attributed = cohort.join(sales_by_phone, "phone", "left")
    attributed = lookup_join(attributed, sales_by_id, [*by, "national_id"], like=leads)

    direct = col("_direct")
    indirect = col("_indirect")
    return attributed.select(
        *cohort.columns,
        (direct.isNotNull() | indirect.isNotNull()).alias("sold"),
        *[
            greatest(direct[name], indirect[name]).alias(name)
            for name in PRODUCT_COLUMNS
        ],
        least(direct["first_sale_date"], indirect["first_sale_date"]).alias(
            "first_sale_date"
        ),
        direct.isNotNull().alias("by_phone"),
    )


def sales_per_lead(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per phone in a cohort's leads that :func:`attribute_sales` marks as sold."""
    attributed = attribute_sales(deduplicate_cohort(leads), leads, sales).filter("sold")
    return attributed.select("phone", *PRODUCT_COLUMNS, "first_sale_date", "by_phone")


def converted_contacts(
    leads: DataFrame, sales: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return the month's converted contact phones with ``matched_by``, using the export's rule.

    Unlike the dashboard, this checks every national ID that a phone was assigned under. A sale
    cannot match by ID if its phone matches any lead of the month, in any campaign.
    """
    period_sales = sales.filter(day_in_month("sale_date", campaign.period))
    cohort_leads = filter_cohort_leads(leads, campaign)
    # Detect hot phone keys on the unfiltered sales so that both rules share one sample.
    fallback_sales = find_unmatched_sales(
        period_sales, leads.filter(col("period") == campaign.period), like=sales
    )
    contacts = filter_not_null(cohort_leads, "contact_phone").select(
        "phone", "contact_phone", "national_id"
    )
    flagged = with_match_flag(
        contacts, period_sales, "phone", "by_phone", like=cohort_leads
    )
    flagged = with_match_flag(
        flagged, fallback_sales, "national_id", "by_id", like=cohort_leads
    )
    return (
        flagged.filter(col("by_phone") | col("by_id"))
        .groupBy("contact_phone")
        .agg(
            when(bool_or("by_phone"), "phone")
            .otherwise("national_id")
            .alias("matched_by")
        )
    )
