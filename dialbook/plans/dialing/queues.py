"""Selection of open leads and their assignment to dialler queues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from dialbook.functions.numbers import is_set, zero_if_null
from dialbook.operators.attribution import attribute_sales
from dialbook.operators.facts import with_best_call
from dialbook.plans.month import CampaignMonth

# Dialler queues, highest priority first.
CALLBACK, NEW, RETRY = QUEUES = ("callback", "new", "retry")


def get_open_leads(month: CampaignMonth) -> DataFrame:
    """Return unsold cohort phones with no effective contact that never opted out in any campaign.

    Each row has its ``queue``, its number of distinct ``attempts`` this month and ``last_call_ts``.
    """
    opted_out = (
        month.outcomes.only(month.tables.calls(), "is_opt_out")
        .select("phone")
        .distinct()
    )
    call_stats = month.calls.groupBy("phone").agg(
        count_distinct("call_id").alias("attempts"),
        F.max("call_ts").alias("last_call_ts"),
    )
    candidate_leads = (
        with_best_call(month.cohort, month.best_calls)
        .filter(~is_set("effective") & (col("phone") != month.campaign.filler_phone))
        .join(opted_out, "phone", "anti")
        .join(call_stats, "phone", "left")
    )
    unsold_leads = attribute_sales(candidate_leads, month.rows, month.sales).filter(
        ~col("sold")
    )
    queue = when(col("is_callback"), CALLBACK).when(col("attempts").isNull(), NEW)
    return month.outcomes.describe(unsold_leads, "is_callback").select(
        "phone",
        queue.otherwise(RETRY).alias("queue"),
        zero_if_null("attempts").alias("attempts"),
        "last_call_ts",
    )
