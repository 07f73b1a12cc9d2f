"""Jobs that refresh and publish the dashboard document."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.operators.checks import require_unique
from dialbook.plans.campaign.document import build_dashboard_entries
from dialbook.plans.month import CampaignMonth
from dialbook.sources.documents import (
    DOCUMENT_FILE,
    read_fields,
    read_leaves,
    write_document,
)
from dialbook.sources.files import Folder, FileSegment
from dialbook.sources.ledger import RUN_COLUMN
from dialbook.sources.releases import Publication, Release
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import new_folder

# Stable file name that web clients use to fetch the current document.
SERVED_FILE = "dashboard.json"
# Fixed fallback timestamp that keeps the default campaign's document reproducible.
DEFAULT_REFRESH_TIME = datetime(2026, 8, 21, 18, 30)

# Maps each headline metric to its field in the published document.
_HEADLINE_METRIC_KEYS = {
    "leads_delivered": "baseEntregada",
    "leads_managed": "baseGestionada",
    "leads_contacted": "baseContactada",
    "effective_contacts": "contactosEfectivos",
    "sales": "venta",
    "no_sale": "noVenta",
    "total_services": "totalServicios",
}


def get_dashboard_publication(
    spark: SparkSession, output: str, period: str
) -> Publication:
    """Return the publication containing a period's dashboard releases."""
    return Publication(spark, f"{output}/dashboard/{period}")


def refresh_dashboard(
    spark: SparkSession,
    source: Source,
    output: str,
    campaign: Campaign,
    refreshed_at: datetime,
) -> Release:
    """Build the month's dashboard document and publish it as the current release.

    On failure, the error propagates and the previous document remains current.
    """
    publication = get_dashboard_publication(spark, output, campaign.period)
    release_dir = publication.new_folder()
    details = _write_document(
        CampaignMonth(spark, source, campaign), refreshed_at, release_dir
    )
    release = publication.publish(release_dir, details)
    _update_served_file(spark, publication)
    return release


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    refreshed_at: datetime = DEFAULT_REFRESH_TIME,
) -> DataFrame:
    """Refresh the dashboard and return the published document as one row per leaf value."""
    output = output or new_folder(spark, "dashboard")
    release = refresh_dashboard(spark, source, output, campaign, refreshed_at)
    return read_leaves(spark, release.path, release.details["layout"])


def publish_daily_dashboard(
    spark: SparkSession,
    source: Source,
    publication: Publication,
    campaign: Campaign,
    as_of: datetime,
) -> Release:
    """Idempotently publish a daily dashboard from the data loaded by ``as_of``.

    An existing release for ``as_of`` is not recomputed. A release backfilled after a later one
    is added to the history without becoming current.
    """
    releases = {_as_of(release): release for release in _daily_releases(publication)}
    if as_of not in releases:
        month = CampaignMonth(spark, open_tables(spark, source).as_of(as_of), campaign)
        release_dir = publication.new_folder()
        details = _write_document(month, as_of, release_dir) | {
            "as_of": as_of.isoformat()
        }
        releases[as_of] = publication.publish(
            release_dir, details, all(ts < as_of for ts in releases)
        )
    publication.mark_current()
    _update_served_file(spark, publication)
    return releases[as_of]


def read_daily_metrics(spark: SparkSession, publication: Publication) -> DataFrame:
    """Read the headline metrics from each daily release's published document."""
    releases = _daily_releases(publication)
    if not releases:
        raise FileNotFoundError(f"no day has been published in {publication.path}")
    as_of_by_run = {release.run: release.details["as_of"] for release in releases}
    as_of = from_json(lit(json.dumps(as_of_by_run)), "map<string,timestamp_ntz>")[
        col(RUN_COLUMN)
    ]
    lines_df = spark.read.option("basePath", publication.path).text(
        [release.path for release in releases]
    )
    documents_df = read_fields(
        lines_df,
        ", ".join(f"{field} bigint" for field in _HEADLINE_METRIC_KEYS.values()),
    )
    return documents_df.select(
        as_of.alias("as_of"),
        (col(RUN_COLUMN) == publication.current().run).alias("is_current"),
        *[
            col("fields")[field].alias(name)
            for name, field in _HEADLINE_METRIC_KEYS.items()
        ],
    )


def _write_document(
    month: CampaignMonth, refreshed_at: datetime, release_dir: str
) -> dict:
    """Validate the staged tables and write the dashboard document."""
    with month.read_once() as month:
        # The fact table joins the cohort to its credited sales, so it exposes duplicates in either.
        require_unique(
            "phone", {"cohort and sales": month.facts, "best calls": month.best_calls}
        )
        layout = write_document(
            build_dashboard_entries(month, refreshed_at), release_dir
        )
    return {"refreshed_at": refreshed_at.isoformat(), "layout": layout}


def _update_served_file(spark: SparkSession, publication: Publication) -> None:
    document = FileSegment(Folder(spark, publication.current().path), DOCUMENT_FILE)
    Folder(spark, publication.path).update(SERVED_FILE, document)


def _daily_releases(publication: Publication) -> list[Release]:
    return [release for release in publication.releases() if "as_of" in release.details]


def _as_of(release: Release) -> datetime:
    return datetime.fromisoformat(release.details["as_of"])
