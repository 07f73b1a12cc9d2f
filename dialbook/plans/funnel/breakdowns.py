"""Breakdowns of the month's cohort by city, customer segment and disposition hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    row_number,
    sequence,
    size,
    split,
    transform,
    trim,
    upper,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.numbers import percent, sum_or_zero
from dialbook.operators.attribution import attribute_sales
from dialbook.operators.calls import CALL_FLAG_COLUMNS
from dialbook.operators.cohort import deduplicate_cohort
from dialbook.operators.facts import with_best_call
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source

_LEVEL_SEPARATOR = "-"


def funnel_by_city_and_segment(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the funnel and conversion per city and segment, with subtotals and a grand total."""
    month = CampaignMonth(spark, source, campaign)
    cohort = deduplicate_cohort(month.rows, attributes=["city", "segment"])
    city_segment_counts = (
        attribute_sales(
            with_best_call(cohort, month.best_calls), month.rows, month.sales
        )
        .groupBy("city", "segment")
        .agg(
            count("*").alias("leads"),
            *[sum_or_zero(flag).alias(flag) for flag in CALL_FLAG_COLUMNS],
            count_if("sold").alias("sales"),
        )
    )
    metrics = ("leads", *CALL_FLAG_COLUMNS, "sales")
    breakdown = get(lit(["city_segment", "city", "segment", "total"]), col("level"))
    return (
        city_segment_counts.cube("city", "segment")
        .agg(
            grouping_id().cast("int").alias("level"),
            *[F.sum(name).alias(name) for name in metrics],
        )
        .select(breakdown.alias("breakdown"), "city", "segment", *metrics)
        .withColumn("conversion_pct", percent(col("sales"), col("leads")))
    )


def disposition_path_rollup(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Roll up lead counts over the disposition hierarchy, with each node's share of its parent."""
    month = CampaignMonth(spark, source, campaign)
    status_counts = (
        month.best_calls.join(month.cohort, "phone", "semi").groupBy("status").count()
    )
    path_parts = split(upper("disposition"), _LEVEL_SEPARATOR)
    paths = (
        month.outcomes.describe(status_counts, "disposition")
        .withColumn(
            "levels", array_remove(transform(path_parts, lambda x: trim(x)), "")
        )
        .filter(size("levels") > 0)
    )

    def get_path_prefix(depth: Column) -> Column:
        return array_join(F.slice("levels", 1, depth), _LEVEL_SEPARATOR)

    # Depth 0 is a synthetic root that only serves as the parent of the top-level nodes.
    depth, lead_count = col("depth"), col("count")
    nodes = (
        paths.withColumn("depth", explode(sequence(lit(0), size("levels"))))
        .groupBy(
            get_path_prefix(depth).alias("node"),
            "depth",
            when(depth > 0, get_path_prefix(depth - 1)).alias("parent"),
        )
        .agg(
            F.sum(lead_count).alias("phones"),
            sum_or_zero(when(depth == size("levels"), lead_count)).alias("ending_here"),
        )
    )
    # Emit each node under its parent's key and its own, so a window can look up the parent's count.
    partition_key = explode(array_compact(array("parent", "node")))
    is_parent = col("family") == col("node")
    parent_phones = F.max(when(is_parent, col("phones"))).over(
        Window.partitionBy("family")
    )
    return (
        nodes.withColumn("family", partition_key)
        .withColumn("share_of_parent", col("phones") / parent_phones)
        .filter(~is_parent)
        .select("node", "depth", "phones", "ending_here", "share_of_parent")
    )


def top_refusals_by_city(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    top_n: int = 3,
) -> DataFrame:
    """Return the most common refusals in each city, to spot local price or coverage problems."""
    month = CampaignMonth(spark, source, campaign)
    effective_contacts = month.best_calls.filter(col("effective") == 1)
    status_counts = (
        deduplicate_cohort(month.rows, attributes=["city"])
        .join(effective_contacts, "phone")
        .groupBy("city", "status")
        .count()
    )
    # The window runs after aggregation, so each partition has at most one row per disposition.
    city_window = Window.partitionBy("city")
    return (
        month.outcomes.describe(status_counts, "disposition", "is_refusal")
        .filter("is_refusal")
        .groupBy("city", "disposition")
        .agg(F.sum("count").alias("phones"))
        .select(
            "city",
            row_number()
            .over(city_window.orderBy(desc("phones"), "disposition"))
            .alias("place"),
            "disposition",
            "phones",
            (col("phones") / F.sum("phones").over(city_window)).alias("share"),
        )
        .filter(col("place") <= top_n)
    )
