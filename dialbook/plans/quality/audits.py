"""Source table audits for validating a refresh."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.columns import column, alias_columns
from dialbook.functions.numbers import false_if_null, is_set, sum_or_zero
from dialbook.operators.checks import find_key_violations
from dialbook.operators.outcomes import Outcomes
from dialbook.operators.rows import filter_not_null, stack
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import REPORT_SOURCES, Source, open_tables

_COUNTS = ("row_count", "null_values", "distinct_values")
_TEXT_COUNTS = ("empty_values", "padded_values")


def key_violations(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find null and duplicate keys that the reports drop, merge or count more than once."""
    month = CampaignMonth(spark, source, campaign)
    return find_key_violations(
        {
            "lead_phone": (month.assigned, "phone"),
            "lead_contact_phone": (month.assigned, "contact_phone"),
            "sale_phone": (month.sales, "phone"),
            "tree_status": (month.tables.dispositions(), "status"),
            "call_id": (month.calls, "call_id"),
            # Redials are expected, so only a null phone is a violation.
            "dialled_phone": (month.calls.filter(col("phone").isNull()), "phone"),
        }
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, exact distinct, empty and padded counts and max byte length per column.

    Columns of the same type are unpivoted together, so each is scanned once without casting.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)
    metric_dfs = [
        _value_counts(df, names, dtype == "string")
        for dtype, names in columns_by_type.items()
    ]

    # Seed one row per column from the schema so that an empty table still has a profile.
    seed_df = df.sparkSession.range(1, numPartitions=1)
    seed_df = seed_df.select(explode(lit(df.columns)).alias("column_name"))
    zero_if_string = when(col("column_name").isin(columns_by_type["string"]), 0)
    seed_df = seed_df.withColumns(
        dict.fromkeys(_COUNTS, lit(0))
        | dict.fromkeys(_TEXT_COUNTS, zero_if_string)
        | {"bytes": lit(None).cast("long")}
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNTS + _TEXT_COUNTS]
    grouped_metrics = stack(seed_df, *metric_dfs).groupBy("column_name")
    return grouped_metrics.agg(*sum_exprs, F.max("bytes").alias("max_bytes"))


def _value_counts(df: DataFrame, column_names: list[str], is_string: bool) -> DataFrame:
    """Compute partial profile metrics for each column and distinct value.

    Grouping by value distributes the work across all tasks, even for a single column.
    """
    value, frequency = col("value"), col("count")
    partial_counts = [
        frequency,
        when(value.isNull(), frequency),
        value.isNotNull().cast("int"),
    ]
    metrics = dict(zip(_COUNTS, partial_counts))
    if is_string:
        is_padded = value.startswith(" ") | value.endswith(" ")
        metrics |= zip(
            _TEXT_COUNTS, [when(value == "", frequency), when(is_padded, frequency)]
        )
        metrics["bytes"] = octet_length(value)
    unpivoted_df = df.unpivot(
        [], [column(name) for name in column_names], "column_name", "value"
    )
    return (
        unpivoted_df.groupBy("column_name", value)
        .count()
        .select("column_name", *alias_columns(metrics))
    )


def source_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the five sources for null, distinct, empty and padded values."""
    tables = open_tables(spark, source)
    profile_dfs = [
        profile_columns(tables.read(name)).select(lit(name).alias("source"), "*")
        for name in REPORT_SOURCES
    ]
    return stack(*profile_dfs)


def disposition_tree_audit(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Resolve each status in the disposition tree to find conflicting, unused and missing mappings.

    ``flag_mismatches`` counts the calls whose ``effective`` flag contradicts the tree.
    """
    tables = open_tables(spark, source)
    tree_df = tables.dispositions()
    row_count = count("*")

    def has_multiple_values(name: str) -> Column:
        return F.min(name) != F.max(name)

    count_dfs = [
        tree_df.groupBy("status").agg(
            row_count.alias("tree_rows"),
            (
                has_multiple_values("disposition") | has_multiple_values("contact_type")
            ).alias("conflicting"),
        ),
        tables.calls()
        .groupBy("status")
        .agg(
            row_count.alias("call_rows"), count_if(is_set("effective")).alias("flagged")
        ),
        tables.dialer_log().groupBy("status").agg(row_count.alias("dialer_rows")),
    ]
    count_cols = ("tree_rows", "call_rows", "dialer_rows")
    statuses_df = (
        filter_not_null(stack(*count_dfs), "status")
        .groupBy("status")
        .agg(
            *[sum_or_zero(name).alias(name) for name in (*count_cols, "flagged")],
            false_if_null(bool_or("conflicting")).alias("conflicting"),
        )
    )
    flagged_count = col("flagged")
    mismatch_count = when(
        col("is_effective"), col("call_rows") - flagged_count
    ).otherwise(flagged_count)
    outcome_cols = ("disposition", "contact_type")
    return (
        Outcomes(tree_df, campaign)
        .describe(statuses_df, *outcome_cols, "is_effective")
        .select(
            "status",
            *outcome_cols,
            *count_cols,
            "conflicting",
            mismatch_count.alias("flag_mismatches"),
        )
    )
