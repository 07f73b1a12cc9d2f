"""Batch jobs that publish results and load or merge data into stored tables.

Each job commits in a single final step and is safe to rerun. Most accept an ``output`` directory,
which defaults to a new directory in the shared workspace.
"""

from dialbook.jobs.dashboard import dashboard_refresh
from dialbook.jobs.dialer import approx_suppression_screen, next_dial_list
from dialbook.jobs.export import export_control_totals, worked_lead_export
from dialbook.jobs.history import (
    best_call_history,
    closed_month_restatement,
    kpi_backfill_all_cohorts,
)
from dialbook.jobs.intake import call_validation_quarantine, lead_delivery_load
from dialbook.jobs.masters import lead_master_upsert, sales_corrections_merge
from dialbook.jobs.month_end import month_end_report_pack
from dialbook.jobs.reach import approx_phone_reach

__all__ = [
    "approx_phone_reach",
    "approx_suppression_screen",
    "best_call_history",
    "call_validation_quarantine",
    "closed_month_restatement",
    "dashboard_refresh",
    "export_control_totals",
    "kpi_backfill_all_cohorts",
    "lead_delivery_load",
    "lead_master_upsert",
    "month_end_report_pack",
    "next_dial_list",
    "sales_corrections_merge",
    "worked_lead_export",
]
