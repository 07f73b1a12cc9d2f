"""Campaign metrics and the aggregations shared by several reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from dialbook.config import Campaign
from dialbook.functions.columns import column, alias_columns
from dialbook.functions.numbers import is_set, zero_if_null, percent, ratio, sum_or_zero
from dialbook.functions.products import plan_family, service_units
from dialbook.functions.text import normalize_text_column
from dialbook.operators.joins import with_match_flag
from dialbook.operators.outcomes import Outcomes, matches_reason_rule


def funnel_aggregates() -> dict[str, Column]:
    """Return the funnel aggregates, which expect one row per lead with its best call's flags."""
    return {
        "leads_delivered": count("*"),
        "leads_managed": sum_or_zero("managed"),
        "leads_contacted": sum_or_zero("contacted"),
        "effective_contacts": sum_or_zero("effective"),
        "non_effective_contacts": count_if(
            is_set("contacted") & (zero_if_null("effective") == 0)
        ),
        "no_contacts": count_if(is_set("managed") & (zero_if_null("contacted") == 0)),
    }


def sales_aggregates(campaign: Campaign) -> dict[str, Column]:
    """Count households (sales with internet) and service units per plan family, then all sales."""
    family = plan_family(campaign)
    units = service_units()
    aggregates = {}
    for name in campaign.family_names:
        sold_in_family = col("sold") & (family == name)
        aggregates[f"households_{name}"] = count_if(sold_in_family & is_set("internet"))
        aggregates[f"services_{name}"] = sum_or_zero(when(sold_in_family, units))
    return aggregates | {"sales": count_if("sold")}


def metric_ids(campaign: Campaign) -> dict[str, int]:
    """Map metric names to sequential IDs: funnel metrics, then sales, then no-sale reasons."""
    reasons = [rule.name for rule in campaign.reason_rules]
    names = [*funnel_aggregates(), *sales_aggregates(campaign), *reasons]
    return {name: metric_id for metric_id, name in enumerate(names, start=1)}


def aggregate_metrics(
    facts: DataFrame, campaign: Campaign, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate lead facts into one column per metric in a single pass.

    Leads are pre-aggregated by disposition, so the reason rules are evaluated once per disposition
    rather than per lead. Rules are counted independently: one lead can match several.
    """
    aggregates = funnel_aggregates() | sales_aggregates(campaign)
    per_disposition = (
        facts.groupBy(*group_cols, "disposition")
        .agg(
            *alias_columns(aggregates), count_if(is_set("effective")).alias("spoken_to")
        )
        .withColumn("folded", normalize_text_column("disposition"))
    )
    totals = {name: sum_or_zero(column(name)) for name in aggregates}
    for rule in campaign.reason_rules:
        matches_rule = matches_reason_rule(col("folded"), rule)
        totals[rule.name] = sum_or_zero(when(matches_rule, col("spoken_to")))
    return per_disposition.groupBy(*group_cols).agg(*alias_columns(totals))


def unpivot_metrics(wide_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot :func:`aggregate_metrics` to ``(metric_id, metric, value)`` rows, with null as 0."""
    names = [name for name in wide_df.columns if name not in group_cols]
    return wide_df.select(*group_cols, posexplode(array(*map(column, names)))).select(
        *group_cols,
        (col("pos") + 1).alias("metric_id"),
        get(lit(names), "pos").alias("metric"),
        zero_if_null("col").alias("value"),
    )


def build_origin_report(per_plan: DataFrame, campaign: Campaign) -> DataFrame:
    """Add out-of-base sales and in/out-of-base percentages to ``(plan, total_sales, in_base)``."""
    total = col("total_sales")
    in_base = col("in_base")
    return per_plan.select(
        lit(campaign.label).alias("campaign"),
        "plan",
        total,
        in_base,
        percent(in_base, total).alias("in_base_pct"),
        (total - in_base).alias("out_of_base"),
        percent(total - in_base, total).alias("out_of_base_pct"),
    )


def compute_base_coverage(
    sales: DataFrame, base: DataFrame, sale_key: str, base_key: str
) -> DataFrame:
    """Per plan, count sales with a non-null join key (``total_sales``) and matches ``in_base``."""
    flagged = with_match_flag(
        sales.select("plan", sale_key), base, {sale_key: base_key}, "found"
    )
    return flagged.groupBy("plan").agg(
        count(sale_key).alias("total_sales"), count_if("found").alias("in_base")
    )


def build_scorecard(contacts: DataFrame, outcomes: Outcomes) -> DataFrame:
    """Aggregate attempts and results by disposition, grouping unknown outcomes under null.

    ``contacts`` has one row per dialled phone: its best ``status`` and its ``attempts``,
    ``contacts`` and ``sales``.
    """
    leads = count("*")
    attempts = F.sum("attempts")
    sales = sum_or_zero("sales")
    return (
        outcomes.describe(contacts, "disposition")
        .groupBy("disposition")
        .agg(
            leads.alias("leads"),
            attempts.alias("attempts"),
            ratio(attempts, leads).alias("attempts_per_lead"),
            sum_or_zero("contacts").alias("contacts"),
            sales.alias("sales"),
            percent(sales, leads).alias("conversion_pct"),
        )
    )
