"""Estimates of incremental attributed sales from dialling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, sqrt, try_divide

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.numbers import false_if_null
from dialbook.operators.attribution import attribute_sales
from dialbook.operators.cohort import deduplicate_cohort
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source


def dialling_sales_uplift(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate the conversion rate uplift of dialled over undialled leads per segment.

    The dashboard attributes sales to both groups. Dialling is not randomised, so the estimate is
    observational. It is null for a segment where either group is empty.
    """
    month = CampaignMonth(spark, source, campaign)
    called_df = month.calls.select("phone").distinct().withColumn("called", lit(True))
    cohort_df = deduplicate_cohort(month.rows, attributes=["segment"]).join(
        called_df, "phone", "left"
    )
    group_filters = {
        "dialled": false_if_null("called"),
        "undialled": ~false_if_null("called"),
    }
    count_exprs = [
        count_if(condition).alias(column)
        for name, in_group in group_filters.items()
        for column, condition in (
            (name, in_group),
            (f"{name}_sales", in_group & col("sold")),
        )
    ]
    conversion_rates = {
        name: try_divide(f"{name}_sales", name) for name in group_filters
    }
    uplift = conversion_rates["dialled"] - conversion_rates["undialled"]
    variance = sum(
        try_divide(rate * (1 - rate), name) for name, rate in conversion_rates.items()
    )
    segments_df = (
        attribute_sales(cohort_df, month.rows, month.sales)
        .groupBy("segment")
        .agg(*count_exprs)
    )
    return segments_df.withColumns(
        {
            "uplift": uplift,
            "std_error": sqrt(variance),
            "extra_sales": uplift * col("dialled"),
        }
    )
