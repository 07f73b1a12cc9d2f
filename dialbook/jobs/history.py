"""Historical jobs: KPI backfills, best-call history and restatements for late-arriving data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct

from dialbook.config import DEFAULT_CAMPAIGN, Campaign, period_range, shift_period
from dialbook.functions.numbers import false_if_null
from dialbook.functions.products import service_units
from dialbook.operators.calls import best_call_sort_key
from dialbook.operators.rows import filter_not_null
from dialbook.operators.sequences import RunningAggregate, Sequences
from dialbook.plans.campaign.kpis import all_campaign_kpis
from dialbook.plans.campaign.leads import lead_facts
from dialbook.plans.month import CampaignMonth
from dialbook.sources.stored import StoredTable
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import new_folder, stage

log = logging.getLogger(__name__)

# A month closes at this time on the first day of the next month, after the nightly loads.
CLOSING_TIME = time(6)
_REPORTED_COLUMNS = ("status", "effective", "sold", "plan", "services")
_SIDES = ("old", "new")


def kpi_backfill_all_cohorts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    periods: Sequence[str] | None = None,
    recompute: bool = False,
) -> DataFrame:
    """Backfill every campaign's metrics and return them with their month-over-month change.

    ``periods`` defaults to the campaign's month and the three before it. Each period is committed
    separately, so a restart skips completed periods; ``recompute`` overwrites them instead.
    """
    periods = periods or period_range(
        shift_period(campaign.period, -3), campaign.period
    )
    tables = open_tables(spark, source)
    metrics_table = StoredTable(
        spark, f"{output or new_folder(spark, 'backfill')}/metrics", "period"
    )
    for period in periods:
        if period in metrics_table.parts and not recompute:
            log.info("period %s is already done", period)
            continue
        kpis = all_campaign_kpis(spark, tables, replace(campaign, period=period))
        metrics_table.replace(kpis.select(lit(period).alias("period"), "*"), [period])
    previous_value = lag("value").over(
        Window.partitionBy("lead_campaign", "metric").orderBy("period")
    )
    return metrics_table.read(periods).withColumn(
        "value_change", col("value") - previous_value
    )


def best_call_versions(calls: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each phone's best call, versioned by load time."""
    calls = filter_not_null(calls, "phone")
    best_call = F.min(best_call_sort_key(calls)).alias("call")
    best_per_load = stage(calls.groupBy("phone", "loaded_at").agg(best_call))
    loads = Sequences(best_per_load, ["phone"], ["loaded_at"])
    versions = stage(
        loads.before(best_per_load, standing=RunningAggregate.least("call"))
        .filter(~false_if_null(col("standing") <= col("call")))
        .select("phone", "loaded_at", "call.call_id", "call.status")
    )
    numbered = loads.before(versions, earlier=RunningAggregate.count())
    return loads.after(numbered, valid_to=RunningAggregate.least("loaded_at")).select(
        "phone",
        (col("earlier") + 1).cast("int").alias("version"),
        "call_id",
        "status",
        col("loaded_at").alias("valid_from"),
        "valid_to",
    )


def best_call_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Write and return the month's best-call history, for auditing any past day's report."""
    folder = output or new_folder(spark, "history")
    history_table = StoredTable(spark, f"{folder}/best_call_history/{campaign.period}")
    history_table.replace(
        best_call_versions(CampaignMonth(spark, source, campaign).calls)
    )
    return history_table.read()


def get_closed_facts_table(
    spark: SparkSession, output: str, period: str
) -> StoredTable:
    """Return the lead facts table of a closed month, including any restatements."""
    return StoredTable(spark, f"{output}/closed_months/{period}/lead_facts")


def close_month(
    spark: SparkSession, source: Source, output: str, campaign: Campaign
) -> None:
    """Write the month's lead facts as of its closing time, unless it is already closed."""
    facts_table = get_closed_facts_table(spark, output, campaign.period)
    if not facts_table.exists:
        closed_at = datetime.combine(
            campaign.last_day + timedelta(days=1), CLOSING_TIME
        )
        facts_table.replace(
            lead_facts(spark, open_tables(spark, source).as_of(closed_at), campaign)
        )


def restate_month(
    spark: SparkSession, source: Source, output: str, campaign: Campaign
) -> DataFrame:
    """Upsert the current lead facts into a closed month, and log and return the changed leads.

    The change log is partitioned by the facts version being restated and is committed first. If a
    run fails between the two commits, the retry therefore overwrites the same partition.
    """
    facts_table = get_closed_facts_table(spark, output, campaign.period)
    previous_facts = facts_table.read()
    old, new = col("old"), col("new")
    joined = _pack_as_struct(previous_facts, "old").join(
        _pack_as_struct(lead_facts(spark, source, campaign), "new"), "phone", "full"
    )
    merged = facts_table.draft(
        joined.select(coalesce(new, old).alias("lead")).select("lead.*")
    )

    change_log = StoredTable(
        spark, f"{output}/closed_months/{campaign.period}/changes", "restates"
    )
    partition = str(facts_table.version)
    change_log.replace(
        find_changed_leads(previous_facts, merged.rows).withColumn(
            "restates", lit(partition)
        ),
        [partition],
    )
    facts_table.commit(merged, replace=facts_table.parts)
    return change_log.read([partition]).drop("restates")


def find_changed_leads(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the leads whose reported columns changed, with their old and new values."""
    sides = [
        _pack_as_struct(
            facts.withColumn("services", service_units()).select(
                "phone", *_REPORTED_COLUMNS
            ),
            name,
        )
        for name, facts in zip(_SIDES, (old_facts, new_facts))
    ]
    value_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in _REPORTED_COLUMNS
        for side in _SIDES
    ]
    has_changed = ~col("old").eqNullSafe(col("new"))
    return (
        sides[0]
        .join(sides[1], "phone", "full")
        .filter(has_changed)
        .select("phone", *value_columns)
    )


def closed_month_restatement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Close the month if needed, restate it with late-arriving data and return changed leads."""
    output = output or new_folder(spark, "restatement")
    tables = open_tables(spark, source)
    close_month(spark, tables, output, campaign)
    return restate_month(spark, tables, output, campaign)


def _pack_as_struct(facts: DataFrame, name: str) -> DataFrame:
    return facts.select("phone", struct("*").alias(name))
