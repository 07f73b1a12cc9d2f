"""PySpark reporting and analytics for outbound telephone sales campaigns."""

from dialbook.config import DEFAULT_CAMPAIGN, Campaign, PlanFamily, ReasonRule

__all__ = ["DEFAULT_CAMPAIGN", "Campaign", "PlanFamily", "ReasonRule"]
