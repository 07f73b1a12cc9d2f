"""Report functions. Each takes a SparkSession and a source, and returns a DataFrame.

A source is a directory of Parquet tables, a loaded snapshot or a mapping of DataFrames. Reports on
a single campaign month take a :class:`~dialbook.config.Campaign` as their third argument.
"""

from dialbook.plans.agents.conduct import agent_anomaly_scores, call_audit_sample
from dialbook.plans.agents.performance import agent_scorecard, agent_work_sessions
from dialbook.plans.agents.roster import agent_roster_adherence
from dialbook.plans.campaign.kpis import (
    all_campaign_kpis,
    campaign_kpis,
    contact_funnel,
    plan_mix,
)
from dialbook.plans.campaign.leads import (
    best_calls,
    cohort_attempts,
    cohort_phones,
    converted_phones,
    credited_sales,
    latest_calls,
    lead_facts,
    lead_no_sale_reasons,
    long_effective_contacts,
    worked_lead_rows,
)
from dialbook.plans.campaign.origins import (
    attributed_sales_by_plan,
    sales_origin,
    sales_origin_by_national_id,
)
from dialbook.plans.campaign.scorecards import (
    disposition_scorecard,
    period_scorecard,
    period_scorecard_by_national_id,
)
from dialbook.plans.dialing.capacity import (
    contact_rate_by_hour,
    handle_time_by_disposition,
    peak_concurrent_calls,
)
from dialbook.plans.dialing.compliance import (
    callback_follow_up,
    do_not_call_breaches,
    overdialled_phones,
)
from dialbook.plans.dialing.journeys import (
    attempts_to_contact_curve,
    outcome_sale_probability,
    outcome_transitions,
    unreachable_phone_streaks,
)
from dialbook.plans.estimates.sketches import (
    approx_cohort_overlap,
    approx_handle_time_quantiles,
    approx_hot_keys,
)
from dialbook.plans.funnel.breakdowns import (
    disposition_path_rollup,
    funnel_by_city_and_segment,
    top_refusals_by_city,
)
from dialbook.plans.funnel.over_time import (
    days_to_sale_survival,
    funnel_month_to_date,
    lead_recycling_yield,
)
from dialbook.plans.identity.customers import (
    customer_identity_clusters,
    sale_link_distance,
)
from dialbook.plans.quality.arrivals import source_arrival_delay
from dialbook.plans.quality.audits import (
    disposition_tree_audit,
    key_violations,
    source_column_profile,
)
from dialbook.plans.quality.reconciliation import (
    attribution_rule_gaps,
    best_versus_latest_call,
    calls_dialer_reconciliation,
    scorecard_dashboard_reconciliation,
)
from dialbook.plans.quality.recovery import (
    rejected_phone_repair,
    unmatched_sales_near_ids,
)
from dialbook.plans.sales.orders import (
    sale_attribution_trace,
    sale_last_effective_call,
    service_bundle_mix,
)
from dialbook.plans.sales.uplift import dialling_sales_uplift

__all__ = [
    "agent_anomaly_scores",
    "agent_roster_adherence",
    "agent_scorecard",
    "agent_work_sessions",
    "all_campaign_kpis",
    "approx_cohort_overlap",
    "approx_handle_time_quantiles",
    "approx_hot_keys",
    "attempts_to_contact_curve",
    "attributed_sales_by_plan",
    "attribution_rule_gaps",
    "best_calls",
    "best_versus_latest_call",
    "call_audit_sample",
    "callback_follow_up",
    "calls_dialer_reconciliation",
    "campaign_kpis",
    "cohort_attempts",
    "cohort_phones",
    "contact_funnel",
    "contact_rate_by_hour",
    "converted_phones",
    "credited_sales",
    "customer_identity_clusters",
    "days_to_sale_survival",
    "dialling_sales_uplift",
    "disposition_path_rollup",
    "disposition_scorecard",
    "disposition_tree_audit",
    "do_not_call_breaches",
    "funnel_by_city_and_segment",
    "funnel_month_to_date",
    "handle_time_by_disposition",
    "key_violations",
    "latest_calls",
    "lead_facts",
    "lead_no_sale_reasons",
    "lead_recycling_yield",
    "long_effective_contacts",
    "outcome_sale_probability",
    "outcome_transitions",
    "overdialled_phones",
    "peak_concurrent_calls",
    "period_scorecard",
    "period_scorecard_by_national_id",
    "plan_mix",
    "rejected_phone_repair",
    "sale_attribution_trace",
    "sale_last_effective_call",
    "sale_link_distance",
    "sales_origin",
    "sales_origin_by_national_id",
    "scorecard_dashboard_reconciliation",
    "service_bundle_mix",
    "source_arrival_delay",
    "source_column_profile",
    "top_refusals_by_city",
    "unmatched_sales_near_ids",
    "unreachable_phone_streaks",
    "worked_lead_rows",
]
