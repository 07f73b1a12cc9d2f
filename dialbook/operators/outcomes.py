"""Map status codes to dispositions and outcome flags using the disposition tree."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from dialbook.config import Campaign, ReasonRule
from dialbook.functions.numbers import false_if_null
from dialbook.functions.text import normalize_text_column, normalize_string
from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import filter_not_null


def build_disposition_lookup(tree: DataFrame) -> DataFrame:
    """Deduplicate by status, taking the maximum disposition and the maximum contact type."""
    return (
        filter_not_null(tree, "status")
        .groupBy("status")
        .agg(
            F.max("disposition").alias("disposition"),
            F.max("contact_type").alias("contact_type"),
        )
    )


def matches_reason_rule(normalized_disposition: Column, rule: ReasonRule) -> Column:
    """Return whether an already normalized disposition matches a reason rule."""
    any_of = [
        normalized_disposition.contains(normalize_string(text)) for text in rule.any_of
    ]
    all_of = [
        normalized_disposition.contains(normalize_string(text)) for text in rule.all_of
    ]
    return reduce(operator.and_, all_of, reduce(operator.or_, any_of))


class Outcomes:
    """A status lookup that evaluates the campaign's text rules once per status, not per call.

    Each status has ``disposition``, ``contact_type`` and the boolean flags below. ``is_sale`` and
    ``is_callback`` are case-insensitive prefix matches on the disposition path; the other flags
    also ignore accents.
    """

    def __init__(self, tree: DataFrame, campaign: Campaign) -> None:
        upper_path = upper("disposition")
        normalized_path = normalize_text_column("disposition")
        self._traits = {
            "is_effective": normalize_text_column("contact_type")
            == normalize_string(campaign.effective_type),
            "is_sale": upper_path.startswith(campaign.sale_prefix.upper()),
            "is_callback": upper_path.startswith(campaign.callback_prefix.upper()),
            "reads_as_sale": normalized_path.startswith(
                normalize_string(campaign.sale_prefix)
            ),
            "is_refusal": normalized_path.contains(
                normalize_string(campaign.refusal_text)
            ),
            "is_opt_out": normalized_path.contains(
                normalize_string(campaign.opt_out_text)
            ),
        }
        self._statuses = build_disposition_lookup(tree).withColumns(self._traits)

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join the given lookup columns on ``status``. Flags are false for unknown statuses."""
        enriched = lookup_join(df, self._statuses.select("status", *columns), "status")
        flags = {name: false_if_null(name) for name in columns if name in self._traits}
        return enriched.withColumns(flags) if flags else enriched

    def only(self, df: DataFrame, flag: str) -> DataFrame:
        """Filter to the rows whose status has the given flag set."""
        return lookup_join(
            df, self._statuses.filter(flag).select("status"), "status", "semi"
        )
