"""Order reports: product mix, lead attribution and last-touch call attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    to_date,
    unix_date,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import month_of
from dialbook.functions.numbers import is_set, zero_if_null
from dialbook.functions.products import SERVICES, plan_family
from dialbook.operators.attribution import current_orders
from dialbook.operators.calls import deduplicate_calls, latest_call_sort_key
from dialbook.operators.joins import lookup_join, with_match_flag
from dialbook.operators.rows import filter_not_null
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source, open_tables

# Bundle names, indexed by service count.
_BUNDLES = ("no_service", "single_play", "double_play", "triple_play")


def service_bundle_mix(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count orders per month and plan family, split into single, double and triple play bundles."""
    orders_df = current_orders(
        open_tables(spark, source).sales(), "sale_date", "plan", *SERVICES
    )
    service_count = sum(is_set(service).cast("int") for service in SERVICES)
    monthly_total = F.sum("order_count").over(Window.partitionBy("sale_month"))
    return (
        filter_not_null(orders_df, "sale_date")
        .withColumns(
            {"sale_month": month_of("sale_date"), "plan_family": plan_family(campaign)}
        )
        .groupBy("sale_month", "plan_family")
        .agg(
            count("*").alias("order_count"),
            *[
                count_if(service_count == size).alias(name)
                for size, name in enumerate(_BUNDLES)
            ],
            count_if(is_set("internet")).alias("households"),
            F.sum(service_count).alias("services"),
        )
        .withColumn("month_share", col("order_count") / monthly_total)
    )


def sale_attribution_trace(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the dashboard's match key and the number of credited leads for each sale version."""
    month = CampaignMonth(spark, source, campaign)
    versions_df = month.sales.select(
        "sale_id", "loaded_at", "phone", "national_id"
    ).distinct()
    customers_df = month.cohort.groupBy("national_id").agg(
        count("*").alias("lines"), F.min("phone").alias("first_line")
    )
    trace_df = with_match_flag(
        versions_df, month.rows, "phone", "listed", like=month.sales
    )
    trace_df = lookup_join(trace_df, customers_df, "national_id", like=month.sales)
    has_phone_match = col("listed")
    has_id_match = col("lines").isNotNull()
    return trace_df.select(
        "sale_id",
        "loaded_at",
        when(has_phone_match, "phone")
        .when(has_id_match, "national_id")
        .otherwise("none")
        .alias("matched_by"),
        when(has_phone_match, 1)
        .otherwise(zero_if_null("lines"))
        .alias("credited_phones"),
        when(has_phone_match, col("phone"))
        .otherwise(col("first_line"))
        .alias("first_phone"),
    )


def sale_last_effective_call(
    spark: SparkSession, source: Source, lookback_days: int = 30
) -> DataFrame:
    """Return each order's last effective call, days to sale and attempts in the lookback window.

    Calls and orders are reduced to one row per phone and day, then range-joined using bins the size
    of the lookback window. Each sale date is compared with only two bins, even for a hot phone key.
    """
    tables = open_tables(spark, source)
    orders_df = current_orders(tables.sales(), "phone", "sale_date")

    buyers_df = tables.sales().select("phone").distinct()
    calls_df = lookup_join(
        filter_not_null(tables.calls(), "call_ts"), buyers_df, "phone", "semi"
    )
    effective_sort_key = when(
        is_set("effective"), latest_call_sort_key("call_id", "call_ts", "campaign")
    )
    daily_calls_df = (
        deduplicate_calls(calls_df, "phone", "call_ts", "campaign", "effective")
        .groupBy("phone", to_date("call_ts").alias("call_day"))
        .agg(count("*").alias("attempts"), F.min(effective_sort_key).alias("touch"))
    )

    def get_date_bin(date_col: str) -> Column:
        return floor(unix_date(date_col) / (lookback_days + 1))

    date_bins = explode(array(get_date_bin("sale_date") - 1, get_date_bin("sale_date")))
    sale_days_df = (
        tables.sales()
        .select("phone", "sale_date")
        .distinct()
        .withColumn("block", date_bins)
    )
    call_stats_df = (
        sale_days_df.join(
            daily_calls_df.withColumn("block", get_date_bin("call_day")),
            ["phone", "block"],
        )
        .filter(datediff("sale_date", "call_day").between(0, lookback_days))
        .groupBy("phone", "sale_date")
        .agg(F.sum("attempts").alias("attempts"), F.min("touch").alias("touch"))
    )
    return lookup_join(
        orders_df, call_stats_df, ["phone", "sale_date"], like=tables.sales()
    ).select(
        "sale_id",
        zero_if_null("attempts").alias("attempts"),
        "touch.call_id",
        "touch.call_ts",
        "touch.campaign",
        datediff("sale_date", to_date("touch.call_ts")).alias("days_to_sale"),
    )
