"""Build the dashboard document from the month's metrics, sales by plan and scorecard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from dialbook.config import OTHER_FAMILY, Campaign
from dialbook.functions.columns import alias_columns
from dialbook.operators.metrics import aggregate_metrics, metric_ids
from dialbook.operators.rows import stack
from dialbook.plans.campaign.origins import count_sold_leads_by_plan
from dialbook.plans.campaign.scorecards import build_campaign_scorecard
from dialbook.plans.month import CampaignMonth

# Field names expected by the dashboard page.
_FUNNEL_FIELDS = {
    "baseEntregada": "leads_delivered",
    "baseGestionada": "leads_managed",
    "baseContactada": "leads_contacted",
    "contactosEfectivos": "effective_contacts",
    "contactosNoEfectivos": "non_effective_contacts",
    "noContactos": "no_contacts",
}
_FAMILY_FIELDS = {"ventasHogares": "households", "ventasServicios": "services"}
_OTHER_FAMILY_SUFFIX = "OtrasPtar"


def build_dashboard_entries(month: CampaignMonth, refreshed_at: datetime) -> DataFrame:
    """Union the three reports. Each row holds the summary, a plan entry or a scorecard entry."""
    metrics = aggregate_metrics(month.facts, month.campaign).select(
        struct("*").alias("metrics")
    )
    timestamp_field = {"fechaActualizacion": lit(_format_timestamp(refreshed_at))}
    summary = struct(
        *alias_columns(
            timestamp_field | _summary_fields(col("metrics"), month.campaign)
        )
    )
    by_plan = count_sold_leads_by_plan(month.facts, month.campaign)
    scorecard = build_campaign_scorecard(month)
    plan_entry = _ranked_entry(by_plan.columns, -col("in_base"), "plan")
    scorecard_entry = _ranked_entry(
        scorecard.drop("unlabelled").columns, -col("leads"), "unlabelled"
    )
    return stack(
        metrics.select(summary.alias("figures")),
        by_plan.select(plan_entry.alias("origenVentas")),
        scorecard.select(scorecard_entry.alias("detalleTipificacion")),
    )


def _ranked_entry(columns: list[str], *order_cols: Column | str) -> Column:
    return struct(struct(*order_cols).alias("rank"), struct(*columns).alias("entry"))


def _summary_fields(metrics: Column, campaign: Campaign) -> dict[str, Column]:
    fields = {field: metrics[name] for field, name in _FUNNEL_FIELDS.items()}
    for family in campaign.family_names:
        suffix = _OTHER_FAMILY_SUFFIX if family == OTHER_FAMILY else family
        for field, measure in _FAMILY_FIELDS.items():
            fields[field + suffix] = metrics[f"{measure}_{family}"]

    def sum_across_families(measure: str) -> Column:
        return sum(metrics[f"{measure}_{family}"] for family in campaign.family_names)

    dashboard_rules = [rule for rule in campaign.reason_rules if rule.dashboard_label]
    return fields | {
        "totalHogares": metrics["sales"],
        "totalHogaresSoloArroba": sum_across_families("households"),
        "totalServicios": sum_across_families("services"),
        "venta": metrics["sales"],
        "noVenta": metrics["no_sale"] if "no_sale" in metric_ids(campaign) else lit(0),
        "noVentaDesglose": struct(
            *[metrics[r.name].alias(r.dashboard_label) for r in dashboard_rules]
        ),
    }


def _format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp day-first on a 12-hour clock, with a locale-independent AM/PM suffix."""
    return f"{timestamp:%d/%m/%Y %I:%M:%S} {'AM' if timestamp.hour < 12 else 'PM'}"
