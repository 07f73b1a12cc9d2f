"""Reconciliation reports for tables and business rules that are expected to agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    struct,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.numbers import false_if_null, is_set
from dialbook.operators.attribution import sales_per_lead
from dialbook.operators.calls import deduplicate_calls
from dialbook.operators.rows import stack
from dialbook.plans.month import CampaignMonth
from dialbook.sources.tables import Source, open_tables

_COMPARED_COLUMNS = ("phone", "status", "call_ts")


def calls_dialer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find attempts that are missing from either call table or differ between the two."""
    tables = open_tables(spark, source)
    classified = col("classified")
    logged = col("logged")
    in_calls = classified.isNotNull()
    in_log = logged.isNotNull()
    mismatched_cols = [
        when(~classified[name].eqNullSafe(logged[name]), name)
        for name in _COMPARED_COLUMNS
    ]
    unmatched_issues = array(
        when(in_log, "not_classified"), when(in_calls, "not_in_log")
    )
    is_matched = col("call_id").isNotNull() & in_calls & in_log
    issues = when(is_matched, array(*mismatched_cols)).otherwise(unmatched_issues)
    call_day = coalesce(logged["call_ts"], classified["call_ts"]).cast("date")
    return (
        _group_attempts_by_call(
            _find_unreconciled_attempts(tables.calls(), tables.dialer_log())
        )
        .select("call_id", explode(issues).alias("issue"), call_day.alias("call_day"))
        .filter(col("issue").isNotNull())
    )


def _find_unreconciled_attempts(
    calls_df: DataFrame, dialer_log_df: DataFrame
) -> DataFrame:
    """Return the distinct rows of unreconciled calls, with ``in_calls`` and ``in_log`` flags.

    The deduplication shuffle also merges rows present in both tables, so each matching pair yields
    a single row. That row is filtered out if it is the only one for its call ID.
    """

    def select_attempts(df: DataFrame, from_log: bool) -> DataFrame:
        return df.select("call_id", *_COMPARED_COLUMNS, lit(from_log).alias("from_log"))

    union_df = stack(
        select_attempts(calls_df, False), select_attempts(dialer_log_df, True)
    )
    from_log = col("from_log")
    # A string aggregate forces sort-based aggregation, which uses less memory here than hashing.
    in_log = F.max(when(from_log, "")).isNotNull()
    is_matched = col("call_id").isNotNull() & col("in_calls") & col("in_log")
    return (
        deduplicate_calls(union_df, *_COMPARED_COLUMNS, from_log)
        .groupBy("call_id", *_COMPARED_COLUMNS)
        .agg(bool_or(~from_log).alias("in_calls"), in_log.alias("in_log"))
        .withColumn("rows", count("*").over(Window.partitionBy("call_id")))
        .filter(~is_matched | (col("rows") > 1))
    )


def _group_attempts_by_call(attempts_df: DataFrame) -> DataFrame:
    """Pair each call's ``classified`` and ``logged`` rows, with null for a missing side.

    Grouping reuses the partitioning by call ID, whereas a self-join would read the input twice.
    Rows with a null ID cannot be matched to a call, so each forms its own group.
    """
    attempt_struct = struct(*_COMPARED_COLUMNS)
    return (
        attempts_df.groupBy(
            "call_id", when(col("call_id").isNull(), attempt_struct).alias("alone")
        )
        .agg(
            collect_list(when(col("in_calls"), attempt_struct)).alias("classified"),
            collect_list(when(col("in_log"), attempt_struct)).alias("logged"),
        )
        .withColumn("classified", explode_outer("classified"))
        .withColumn("logged", explode_outer("logged"))
    )


def attribution_rule_gaps(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find phones credited with a sale by either the dashboard or the export, but not both."""
    month = CampaignMonth(spark, source, campaign)
    on_dashboard = col("by_phone").isNotNull()
    in_export = col("matched_by").isNotNull()
    return (
        sales_per_lead(month.rows, month.sales)
        .join(
            month.converted.withColumnRenamed("contact_phone", "phone"), "phone", "full"
        )
        .filter(on_dashboard != in_export)
        .select(
            "phone",
            when(in_export, "export").otherwise("dashboard").alias("credited_by"),
        )
    )


def best_versus_latest_call(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count cohort phones by best classified status and latest raw status.

    These are the two definitions of "last call" used by the reports.
    """
    month = CampaignMonth(spark, source, campaign)
    phones_df, group_cols = month.cohort, []
    for name, calls_df in (("best", month.best_calls), ("latest", month.latest_calls)):
        phones_df = phones_df.join(
            calls_df.select("phone", struct("status").alias(name)), "phone", "left"
        )
        call = col(name)
        group_cols += [
            call.isNotNull().alias(f"has_{name}"),
            call["status"].alias(f"{name}_status"),
        ]
    return phones_df.groupBy(*group_cols).agg(count("*").alias("phones"))


def scorecard_dashboard_reconciliation(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find phones that explain the gap between scorecard leads and the dashboard's managed count.

    The dashboard counts assigned phones whose best call is managed; the scorecard counts contact
    phones with any call.
    """
    month = CampaignMonth(spark, source, campaign)
    phones_df = month.best_calls
    for role, phone_col in (("assigned", "phone"), ("contact", "contact_phone")):
        role_phones_df = month.rows.select(col(phone_col).alias("phone")).distinct()
        phones_df = phones_df.join(
            role_phones_df.withColumn(role, lit(True)), "phone", "left"
        )

    is_assigned = false_if_null("assigned")
    in_scorecard = false_if_null("contact")
    on_dashboard = is_assigned & is_set("managed")
    cause = (
        when(on_dashboard, "not_a_contact_phone")
        .when(is_assigned, "best_call_not_managed")
        .otherwise("not_an_assigned_phone")
    )
    return phones_df.filter(on_dashboard != in_scorecard).select(
        "phone",
        when(on_dashboard, "dashboard").otherwise("scorecard").alias("counted_by"),
        cause.alias("cause"),
    )
