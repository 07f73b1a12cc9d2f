"""Models trained on previous months to decide whom to call, when and with what offer."""

from dialbook.models.assignment import lead_agent_assignment
from dialbook.models.calls import comment_status_classifier, contact_probability_model
from dialbook.models.forecast import daily_sales_forecast
from dialbook.models.leads import (
    lead_conversion_scores,
    lead_segments,
    plan_family_recommendation,
)
from dialbook.models.linkage import sale_lead_record_linkage

__all__ = [
    "comment_status_classifier",
    "contact_probability_model",
    "daily_sales_forecast",
    "lead_agent_assignment",
    "lead_conversion_scores",
    "lead_segments",
    "plan_family_recommendation",
    "sale_lead_record_linkage",
]
