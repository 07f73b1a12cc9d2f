"""Publish the seven month-end reports together from one consistent snapshot of the sources."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from dialbook import plans
from dialbook.config import DEFAULT_CAMPAIGN, METRIC_LABELS, Campaign
from dialbook.errors import DataValidationError
from dialbook.functions.numbers import sum_or_zero
from dialbook.jobs.export import sort_for_export
from dialbook.operators.facts import SOLD
from dialbook.operators.metrics import metric_ids
from dialbook.operators.rows import stack
from dialbook.sources.releases import Publication
from dialbook.sources.spreadsheet import read_csv, write_csv
from dialbook.sources.tables import Source, Tables, open_tables
from dialbook.sources.workspace import new_folder, staged

COVER_SHEET = "cover_sheet"


def get_report_pack_publication(
    spark: SparkSession, output: str, period: str
) -> Publication:
    """Return a period's report pack publication. Each release has one CSV folder per report."""
    return Publication(spark, f"{output}/month_end/{period}")


def month_end_report_pack(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    labels: Mapping[str, str] = METRIC_LABELS,
) -> DataFrame:
    """Publish the month's reports as CSV with a cover sheet, and return that sheet.

    The sheet lists each metric by its label, falling back to its name, followed by each report's
    row count. The written reports are reconciled against one another; if they disagree or any step
    fails, the previous release stays current.
    """
    publication = get_report_pack_publication(
        spark, output or new_folder(spark, "month-end"), campaign.period
    )
    folder = publication.new_folder()
    written_reports = {}
    with ExitStack() as staging:
        inputs = _filter_report_inputs(open_tables(spark, source), campaign.period)
        staged_inputs = {
            name: staging.enter_context(staged(df)) for name, df in inputs.items()
        }
        for name, report in _build_reports(
            spark, Tables(spark, staged_inputs), campaign
        ).items():
            written_reports[name] = _write_and_read_back(report, f"{folder}/{name}")
    row_counts = _reconcile_reports(written_reports)
    sheet = _build_cover_sheet(
        written_reports["campaign_kpis"], row_counts, labels, len(metric_ids(campaign))
    )
    sheet = _write_and_read_back(sheet, f"{folder}/{COVER_SHEET}")
    publication.publish(folder, {"rows": row_counts})
    typed_sheet = sheet.select(
        col("line_no").cast("int"), "label", col("value").cast("long")
    )
    return typed_sheet.orderBy("line_no")


def _filter_report_inputs(tables: Tables, period: str) -> dict[str, DataFrame]:
    """Return the month's inputs, keeping all sales because one scorecard counts any sale date."""
    return {
        "leads": tables.leads(period),
        "calls": tables.calls(period),
        "dialer_log": tables.dialer_log(period).drop("comments"),
        "dispositions": tables.dispositions(),
        "raw_sales": tables.sales().drop("customer_name"),
    }


def _build_reports(
    spark: SparkSession, tables: Tables, campaign: Campaign
) -> dict[str, DataFrame]:
    plan_args = spark, tables, campaign
    return {
        "campaign_kpis": plans.campaign_kpis(*plan_args),
        "attributed_sales_by_plan": plans.attributed_sales_by_plan(*plan_args),
        "disposition_scorecard": plans.disposition_scorecard(*plan_args),
        "worked_lead_export": sort_for_export(plans.worked_lead_rows(*plan_args)),
        "long_effective_contacts": plans.long_effective_contacts(*plan_args),
        "sales_origin": plans.sales_origin(*plan_args),
        "period_scorecard": plans.period_scorecard(*plan_args),
    }


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.columns)


def _reconcile_reports(reports: Mapping[str, DataFrame]) -> dict[str, int]:
    """Check that sales totals match and return the row counts, scanning each report once."""
    sales_exprs = {
        "campaign_kpis": when(col("metric") == "sales", col("value")),
        "attributed_sales_by_plan": col("total_sales"),
        "disposition_scorecard": col("sales"),
        "worked_lead_export": col("sale_confirmed") == SOLD,
    }
    totals = [
        df.agg(
            lit(name).alias("report"),
            count("*").alias("rows"),
            sum_or_zero(sales_exprs.get(name, lit(0)).cast("long")).alias("sales"),
        )
        for name, df in reports.items()
    ]
    totals_by_report = {row.report: row for row in stack(*totals).collect()}
    kpis, by_plan, scorecard, export = (totals_by_report[name] for name in sales_exprs)
    for left, right in ((kpis, by_plan), (scorecard, export)):
        if left.sales != right.sales:
            raise DataValidationError(
                f"{left.report} has {left.sales} sales, {right.report} {right.sales}"
            )
    return {name: totals_by_report[name].rows for name in reports}


def _build_cover_sheet(
    metrics: DataFrame,
    row_counts: Mapping[str, int],
    labels: Mapping[str, str],
    metric_count: int,
) -> DataFrame:
    label = from_json(lit(json.dumps(dict(labels))), "map<string,string>")[
        col("metric")
    ]
    metric_lines = metrics.select(
        col("metric_id").cast("int").alias("line_no"),
        coalesce(label, "metric").alias("label"),
        col("value").cast("long"),
    )
    numbered_counts = enumerate(row_counts.items(), start=metric_count + 1)
    row_count_lines = array(
        *[struct(*map(lit, (line_no, *entry))) for line_no, entry in numbered_counts]
    )
    sheet = metric_lines.union(
        metrics.sparkSession.range(1).select(inline(row_count_lines))
    )
    return sheet.coalesce(1).sortWithinPartitions("line_no")
