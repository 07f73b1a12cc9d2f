"""CSV export of worked leads for spreadsheets, validated against control totals."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.errors import DataValidationError
from dialbook.functions.columns import alias_columns
from dialbook.functions.numbers import sum_or_zero
from dialbook.operators.facts import SOLD
from dialbook.plans.campaign.leads import worked_lead_rows
from dialbook.sources.releases import Publication, Release
from dialbook.sources.spreadsheet import read_csv, write_csv
from dialbook.sources.tables import Source
from dialbook.sources.workspace import new_folder, stage

log = logging.getLogger(__name__)


def get_export_publication(
    spark: SparkSession, output: str, period: str
) -> Publication:
    """Return the publication containing a period's export releases."""
    return Publication(spark, f"{output}/worked_leads/{period}")


def sort_for_export(df: DataFrame) -> DataFrame:
    """Sort worked leads by phone number."""
    # Break ties by partition ID so skewed keys (placeholder phones, duplicate leads) can span files.
    sort_cols = [name for name in ("phone", "lead_id") if name in df.columns]
    return (
        df.withColumn("_task", spark_partition_id())
        .sort(*sort_cols, "_task")
        .drop("_task")
    )


def publish_export(df: DataFrame, publication: Publication) -> Release:
    """Write worked leads as CSV sorted by phone, and publish the files if they pass validation.

    The release records the verified ``totals``. File name order matches the sort order.
    """
    observation = Observation()
    release_dir = publication.new_folder()
    # Observe after the sort, otherwise its sampling pass would inflate the totals.
    write_csv(
        sort_for_export(df).observe(observation, *alias_columns(_control_totals(df))),
        release_dir,
    )
    totals = verify_export(
        read_csv(df.sparkSession, release_dir, df.columns), observation.get
    )
    log.info(
        "exported %(exported_rows)d leads, %(confirmed_sales)d with a sale", totals
    )
    return publication.publish(release_dir, {"totals": totals})


def export_totals(df: DataFrame) -> DataFrame:
    """Aggregate exported records into a single row of control totals."""
    agg_exprs = list(_control_totals(df).items())
    if "lead_id" in df.columns:
        agg_exprs.insert(2, ("distinct_leads", count_distinct("lead_id")))
    return df.agg(*alias_columns(dict(agg_exprs)))


def verify_export(df: DataFrame, expected: dict[str, int]) -> dict[str, int]:
    """Recompute the export's control totals, raising :class:`DataValidationError` on a mismatch."""
    actual = export_totals(df).first().asDict()
    if any(actual[name] != value for name, value in expected.items()):
        raise DataValidationError(
            f"the export was written with {expected} but its files hold {actual}"
        )
    return actual


def export_worked_leads(
    spark: SparkSession, source: Source, output: str, campaign: Campaign
) -> Release:
    """Publish the month's worked leads. On failure, the previous export remains current."""
    leads_df = worked_lead_rows(spark, source, campaign)
    return publish_export(
        leads_df, get_export_publication(spark, output, campaign.period)
    )


def worked_lead_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Export and return every worked lead with its final call and sale status.

    Returns the staged rows because the CSV does not distinguish empty strings from nulls.
    """
    leads_df = stage(worked_lead_rows(spark, source, campaign))
    publish_export(
        leads_df,
        get_export_publication(
            spark, output or new_folder(spark, "export"), campaign.period
        ),
    )
    return leads_df


def export_control_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Export worked leads and return one row of control totals computed from the output files."""
    release = export_worked_leads(
        spark, source, output or new_folder(spark, "export"), campaign
    )
    totals = {
        name: lit(value).cast("long")
        for name, value in release.details["totals"].items()
    }
    return spark.range(1, numPartitions=1).select(*alias_columns(totals))


def _control_totals(df: DataFrame) -> dict[str, Column]:
    totals = {
        "exported_rows": count("*"),
        "confirmed_sales": count_if(col("sale_confirmed") == SOLD),
        "attempts": sum_or_zero(col("attempts").cast("long")),
    }
    if "notes" in df.columns:
        totals["rows_with_notes"] = count_if(col("notes") != "")
    return totals
