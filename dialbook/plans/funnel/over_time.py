"""Cohort performance over time: month-to-date funnel, time to sale and lead recycling yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    greatest,
    lag,
    lit,
    posexplode,
    product,
    sort_array,
    to_date,
    try_divide,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import day_in_month, is_valid_period, month_of
from dialbook.functions.keys import valid_phone
from dialbook.functions.numbers import zero_if_null, sum_or_zero
from dialbook.operators.attribution import sales_per_lead
from dialbook.operators.calls import (
    CALL_FLAG_COLUMNS,
    get_best_calls,
    best_call_sort_key,
)
from dialbook.operators.rows import stack
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source, open_tables


def funnel_month_to_date(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the dashboard's funnel and sales as of the end of each day of the month.

    Sums daily per-phone deltas to avoid recomputing the month for every day. A delta can be
    negative when a better-ranked call has lower flag values.
    """
    month = CampaignMonth(spark, source, campaign)
    call_day = to_date("call_ts")
    calls = month.calls.filter(call_day <= campaign.last_day).withColumn(
        "report_day", greatest(call_day, lit(campaign.first_day))
    )

    # One row per phone and day, so window partition size is bounded by the days in the month.
    daily_best = get_best_calls(calls, ["report_day"]).join(
        month.cohort, "phone", "semi"
    )
    phone_window = Window.partitionBy("phone").orderBy("report_day")
    running_best = daily_best.withColumn(
        "best", F.min(best_call_sort_key(daily_best)).over(phone_window)
    )
    flag_by_metric = dict(
        zip(
            ("leads_managed", "leads_contacted", "effective_contacts"),
            CALL_FLAG_COLUMNS,
        )
    )
    deltas = running_best.withColumn("earlier", lag("best").over(phone_window)).select(
        "report_day",
        *[
            (
                zero_if_null(f"best.{flag}").cast("long")
                - zero_if_null(f"earlier.{flag}")
            ).alias(metric)
            for metric, flag in flag_by_metric.items()
        ],
    )
    sales = sales_per_lead(month.rows, month.sales).select(
        col("first_sale_date").alias("report_day"), lit(1).alias("sales")
    )
    calendar = _day_offsets(spark, campaign).select(
        date_add(lit(campaign.first_day), "day_offset").alias("report_day")
    )

    metrics = [*flag_by_metric, "sales"]
    cumulative_window = Window.orderBy("report_day")
    return (
        stack(calendar, deltas, sales)
        .groupBy("report_day")
        .agg(*[sum_or_zero(name).alias(name) for name in metrics])
        .select(
            "report_day",
            *[F.sum(name).over(cumulative_window).alias(name) for name in metrics],
        )
    )


def days_to_sale_survival(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the share of leads still unsold by days since assignment (a Kaplan-Meier curve).

    Unsold leads are right-censored at month end, so a lead assigned late in the month counts only
    for the days it was observed.
    """
    month = CampaignMonth(spark, source, campaign)
    start_dates = month.rows.groupBy("phone").agg(F.min("assigned_on").alias("start"))
    # The collected set is bounded by the number of days in the month.
    sale_days = month.sales.groupBy("phone").agg(
        collect_set("sale_date").alias("sale_days")
    )
    first_sale_date = array_min(F.filter("sale_days", lambda day: day >= col("start")))
    leads = (
        start_dates.filter(day_in_month("start", campaign.period))
        .join(sale_days, "phone", "left")
        .select(
            datediff(coalesce(first_sale_date, lit(campaign.last_day)), "start").alias(
                "day_offset"
            ),
            first_sale_date.isNotNull().alias("bought"),
        )
    )
    at_risk = F.sum("leaving").over(Window.orderBy(desc("day_offset")))
    daily_survival = 1 - zero_if_null(try_divide("sold", "at_risk"))
    return (
        stack(_day_offsets(spark, campaign), leads)
        .groupBy("day_offset")
        .agg(count("bought").alias("leaving"), count_if("bought").alias("sold"))
        .select("day_offset", at_risk.alias("at_risk"), "sold")
        .withColumn(
            "share_unsold", product(daily_survival).over(Window.orderBy("day_offset"))
        )
    )


def lead_recycling_yield(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count contacts and sales for every campaign month by how often a phone has been assigned."""
    tables = open_tables(spark, source)
    has_valid_period = is_valid_period("period")
    leads = tables.leads().filter(
        (col("campaign") == campaign.lead_campaign)
        & valid_phone("phone", campaign)
        & has_valid_period
    )
    contacts = tables.calls().filter(
        (col("campaign") == campaign.call_campaign)
        & (col("effective") == 1)
        & has_valid_period
    )
    sales = tables.sales().withColumn("period", month_of("sale_date"))

    def collect_periods_per_phone(df: DataFrame, output_col: str) -> DataFrame:
        """Collect each phone's sorted, distinct months; the array stays small at any row count."""
        return df.groupBy("phone").agg(
            sort_array(collect_set("period")).alias(output_col)
        )

    period = col("period")
    return (
        collect_periods_per_phone(leads, "assigned_in")
        .join(collect_periods_per_phone(contacts, "reached_in"), "phone", "left")
        .join(collect_periods_per_phone(sales, "sold_in"), "phone", "left")
        .select(
            "reached_in",
            "sold_in",
            posexplode("assigned_in").alias("earlier", "period"),
        )
        .groupBy(period, (col("earlier") + 1).alias("times_assigned"))
        .agg(
            count("*").alias("leads"),
            count_if(array_contains("reached_in", period)).alias("reached"),
            count_if(array_contains("sold_in", period)).alias("sold"),
            count_if(array_min("sold_in") < period).alias("bought_before"),
        )
    )


def _day_offsets(spark: SparkSession, campaign: Campaign) -> DataFrame:
    days = spark.range(campaign.last_day.day, numPartitions=1)
    return days.select(col("id").cast("int").alias("day_offset"))
