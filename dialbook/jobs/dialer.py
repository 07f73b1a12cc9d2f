"""Jobs that build the dialer's inputs: the prioritized dial list and the suppression filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import timestamp_ntz_literal
from dialbook.functions.keys import valid_phone
from dialbook.operators.bloom import build_bloom_filter, probe_bloom_filter
from dialbook.operators.rows import filter_not_null, stack
from dialbook.operators.sequences import with_row_number
from dialbook.plans.dialing.queues import QUEUES, get_open_leads
from dialbook.plans.month import CampaignMonth
from dialbook.sources.stored import StoredTable
from dialbook.sources.tables import Source
from dialbook.sources.workspace import cached, new_folder, stage


def next_dial_list(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Save and return the open leads, ranked in dial order.

    Callbacks come first, then new leads, then retries. Each queue is sorted by fewest attempts,
    then least recent call. The sort order is preserved across output files.
    """
    leads_df = stage(get_open_leads(CampaignMonth(spark, source, campaign)))
    prioritized_df = leads_df.withColumn(
        "urgency", array_position(lit(list(QUEUES)), col("queue"))
    )
    ranked_df = with_row_number(
        prioritized_df, ["urgency", "attempts", "last_call_ts", "phone"], "dial_order"
    )
    output_dir = output or new_folder(spark, "dialer")
    table = StoredTable(spark, f"{output_dir}/dial_list/{campaign.period}")
    table.replace(ranked_df.drop("urgency").orderBy("dial_order"))
    return table.read().orderBy("dial_order")


def get_suppressed_phones(month: CampaignMonth) -> DataFrame:
    """Return distinct phone numbers with a sale or opt-out before the start of the month."""
    month_start = month.campaign.first_day
    prior_sales_df = month.tables.sales().filter(col("sale_date") < month_start)
    prior_calls_df = month.tables.calls().filter(
        col("call_ts") < timestamp_ntz_literal(month_start)
    )
    opt_outs_df = month.outcomes.only(prior_calls_df, "is_opt_out")
    return filter_not_null(
        stack(prior_sales_df.select("phone"), opt_outs_df.select("phone")), "phone"
    ).distinct()


def approx_suppression_screen(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Save a Bloom filter of past buyers and opt-outs, and screen the month's leads against it.

    The filter stores no raw phone numbers. It has no false negatives and a false positive rate
    of about 0.2%.
    """
    month = CampaignMonth(spark, source, campaign)
    output_dir = output or new_folder(spark, "dialer")
    filter_table = StoredTable(
        spark, f"{output_dir}/suppression_filter/{campaign.period}"
    )
    suppressed_df = get_suppressed_phones(month)
    with cached(suppressed_df):
        filter_table.replace(build_bloom_filter(suppressed_df, "phone"))
    phones_df = (
        month.leads.filter(valid_phone("phone", campaign)).select("phone").distinct()
    )
    return probe_bloom_filter(phones_df, "phone", filter_table.read(), "suppressed")
