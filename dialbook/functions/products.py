"""Product expressions for sales: plan families and service units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from dialbook.config import OTHER_FAMILY, Campaign
from dialbook.functions.numbers import zero_if_null

SERVICES = ("internet", "voice", "tv")


def plan_family(campaign: Campaign) -> Column:
    """Map ``plan`` to its family. Unlisted and null plans default to ``OTHER_FAMILY``."""
    family_cases = [
        when(col("plan").isin(*family.plans), family.name)
        for family in campaign.plan_families
    ]
    return coalesce(*family_cases, lit(OTHER_FAMILY))


def service_units() -> Column:
    """Sum the service flags in each row, treating null as 0."""
    return sum(zero_if_null(service).cast("long") for service in SERVICES)
