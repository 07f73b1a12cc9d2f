"""Ingestion jobs that load valid rows into a table and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    nullif,
    size,
    split,
    trim,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.errors import DataValidationError
from dialbook.functions.columns import column
from dialbook.functions.dates import month_of
from dialbook.functions.keys import valid_phone
from dialbook.functions.numbers import false_if_null
from dialbook.functions.text import matches
from dialbook.operators.calls import CALL_FLAG_COLUMNS
from dialbook.operators.joins import with_match_flag
from dialbook.operators.rows import stack
from dialbook.sources.schemas import SCHEMAS
from dialbook.sources.stored import StoredTable
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import new_folder

# The fields of each line in a lead delivery file, in order.
DELIVERY_FIELDS = (
    "phone",
    "contact_phone",
    "national_id",
    "period",
    "campaign",
    "customer_name",
    "monthly_fee",
    "assigned_on",
)
_LINE_COLUMNS = ("line_id", "file_name", "line_no")


def parse_delivery(lines: DataFrame, campaign: Campaign) -> DataFrame:
    """Parse each non-header line into typed fields, or report its first ``reject_reason``.

    Fields are delimited by ``;`` without quoting. Values are trimmed and empty ones become null.
    """
    raw_fields = {
        name: nullif(trim(get("fields", index)), lit(""))
        for index, name in enumerate(DELIVERY_FIELDS)
    }
    fee = col("monthly_fee")
    assigned_on = col("assigned_on")
    is_valid_date = (
        matches(assigned_on, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
        & assigned_on.try_cast("date").isNotNull()
    )
    rules = {
        "field_count": size("fields") == len(DELIVERY_FIELDS),
        "phone": valid_phone("phone", campaign),
        "period": matches("period", "[0-9]{4}(0[1-9]|1[0-2])"),
        "campaign": col("campaign").isNotNull(),
        "monthly_fee": fee.isNull() | matches(fee, r"[0-9]{1,8}(\.[0-9]{1,2})?"),
        "assigned_on": assigned_on.isNull() | is_valid_date,
    }
    types = SCHEMAS["leads"].types
    is_valid = col("reject_reason").isNull()
    return (
        lines.filter(col("line_no") != 1)
        .withColumn("fields", split("raw_line", ";"))
        .withColumns(raw_fields)
        .withColumn("reject_reason", coalesce(*_failed_rule_names(rules)))
        .select(
            *_LINE_COLUMNS,
            "raw_line",
            "reject_reason",
            *[
                when(is_valid, col(name).try_cast(types[name])).alias(name)
                for name in raw_fields
            ],
        )
    )


def lead_delivery_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Load valid lines into a leads table partitioned by period, and quarantine invalid ones.

    Previously loaded lines are skipped. Returns the validation result of every stored line.
    """
    output = output or new_folder(spark, "delivery")
    parsed = parse_delivery(open_tables(spark, source).read("lead_files"), campaign)
    is_valid = col("reject_reason").isNull()
    leads_table = StoredTable(spark, f"{output}/delivered_leads", "period")
    quarantine_table = StoredTable(spark, f"{output}/rejected_lines")
    for table, df in (
        (leads_table, parsed.filter(is_valid).select(*_LINE_COLUMNS, *DELIVERY_FIELDS)),
        (
            quarantine_table,
            parsed.filter(~is_valid).select(
                *_LINE_COLUMNS, "raw_line", "reject_reason"
            ),
        ),
    ):
        table.append(
            df.join(table.read(), list(_LINE_COLUMNS), "anti") if table.exists else df
        )
    results = stack(leads_table.read(), quarantine_table.read())
    return results.select("line_id", "reject_reason", *DELIVERY_FIELDS)


def validate_calls(
    calls: DataFrame,
    dispositions: DataFrame,
    campaign_codes: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Add ``reasons``: each call's failed rules, comma-separated, or an empty string if valid."""
    calls = with_match_flag(calls, dispositions, "status", "_known_status")
    calls = with_match_flag(
        calls, campaign_codes, {"campaign": "call_campaign"}, "_known_campaign"
    )
    managed, contacted, effective = map(col, CALL_FLAG_COLUMNS)
    has_consistent_flags = (
        (managed <= 1) & (contacted <= managed) & effective.between(0, contacted)
    )
    rules = {
        "phone": valid_phone("phone", campaign),
        "status": col("_known_status"),
        "flags": has_consistent_flags,
        "priority": col("priority").isNotNull(),
        "call_ts": col("call_ts").isNotNull(),
        "period": col("period") == coalesce(month_of("call_ts"), "period"),
        "campaign": col("_known_campaign"),
    }
    validated = calls.withColumn("reasons", concat_ws(",", *_failed_rule_names(rules)))
    return validated.drop("_known_status", "_known_campaign")


def call_validation_quarantine(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Write the valid calls, and quarantine and return the invalid ones with all failed rules.

    Neither table is committed unless each call was written to exactly one of them.
    """
    output = output or new_folder(spark, "validation")
    tables = open_tables(spark, source)
    calls = tables.calls()
    validated = validate_calls(
        calls, tables.dispositions(), tables.campaign_codes(), campaign
    )
    clean_table = StoredTable(spark, f"{output}/clean_calls")
    quarantine_table = StoredTable(spark, f"{output}/quarantined_calls")
    is_valid = col("reasons") == ""
    clean_draft = clean_table.draft(
        validated.filter(is_valid).drop("reasons").distinct()
    )
    invalid_groups = validated.filter(~is_valid).groupBy(
        *map(column, validated.columns)
    )
    quarantine_draft = quarantine_table.draft(
        invalid_groups.agg(count("*").alias("copies"))
    )
    verify_one_row_per_call(calls, stack(clean_draft.rows, quarantine_draft.rows))
    clean_table.commit(clean_draft, replace=clean_table.parts)
    quarantine_table.commit(quarantine_draft, replace=quarantine_table.parts)
    return quarantine_table.read().select("call_id", "reasons", "copies")


def verify_one_row_per_call(calls: DataFrame, written: DataFrame) -> None:
    """Raise :class:`DataValidationError` unless ``written`` has one row per call and no extras."""
    combined = stack(
        calls.select("call_id", lit(False).alias("written")),
        written.select("call_id", lit(True).alias("written")),
    )
    is_reconciled = (count_if("written") == 1) & ~bool_and("written")
    mismatch_count = (
        combined.groupBy("call_id")
        .agg(is_reconciled.alias("right"))
        .filter(~col("right"))
        .count()
    )
    if mismatch_count:
        raise DataValidationError(
            f"{mismatch_count} calls were lost, doubled or made up while writing"
        )


def _failed_rule_names(rules: dict[str, Column]) -> list[Column]:
    """Return one column per rule, holding the rule's name if it fails and null if it passes."""
    return [when(~false_if_null(condition), name) for name, condition in rules.items()]
