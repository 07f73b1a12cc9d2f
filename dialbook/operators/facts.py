"""Lead-level fact tables that join each lead to its best call, outcome and sale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from dialbook.config import Campaign
from dialbook.functions.numbers import zero_if_null
from dialbook.operators.calls import CALL_FLAG_COLUMNS
from dialbook.operators.joins import lookup_join
from dialbook.operators.outcomes import Outcomes

# Yes/no values used in the export.
SOLD, NOT_SOLD = "SI", "NO"


def with_best_call(
    cohort: DataFrame, best_calls: DataFrame, on: Sequence[str] = ("phone",)
) -> DataFrame:
    """Add the status and flags of each cohort phone's best call; null if it was never dialled.

    Both sides are already one row per phone, so the join reuses their partitioning.
    """
    return cohort.join(
        best_calls.select(*on, "status", *CALL_FLAG_COLUMNS), list(on), "left"
    )


def build_worked_leads(
    leads: DataFrame,
    best_calls: DataFrame,
    conversions: DataFrame,
    outcomes: Outcomes,
    campaign: Campaign,
) -> DataFrame:
    """Return the leads whose contact phone was dialled, with status columns appended.

    The narrow per-phone tables are joined first, so the wide lead rows are shuffled only once.
    Lead columns whose names conflict with a status column are prefixed with ``lead_``.
    """
    dialled = best_calls.withColumnRenamed("phone", "contact_phone")
    dialled = outcomes.describe(
        dialled.join(conversions, "contact_phone", "left"), "disposition"
    )
    status = dialled.select(
        "contact_phone",
        coalesce("disposition", lit(campaign.untyped_label)).alias("disposition"),
        col("status").alias("best_status"),
        col("call_ts").alias("best_call_ts"),
        "attempts",
        zero_if_null("contacted").alias("contacted"),
        zero_if_null("effective").alias("effective"),
        when(col("matched_by").isNull(), NOT_SOLD)
        .otherwise(SOLD)
        .alias("sale_confirmed"),
    )
    reserved_names = {name.lower() for name in status.columns} - {"contact_phone"}
    return lookup_join(
        _rename_conflicting_columns(leads, reserved_names),
        status,
        "contact_phone",
        "inner",
    )


def _rename_conflicting_columns(
    leads: DataFrame, reserved_names: set[str]
) -> DataFrame:
    for name in leads.columns:
        if name.lower() in reserved_names:
            new_name = name
            while new_name.lower() in map(str.lower, leads.columns):
                new_name = f"lead_{new_name}"
            leads = leads.withColumnRenamed(name, new_name)
    return leads
