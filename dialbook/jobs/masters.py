"""Master tables that hold the current state of each phone, order and best call.

Each stored row is a partial aggregate that can be merged with another for the same key. A merge
therefore needs only the new batch and the stored table, and batch order does not matter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count_distinct,
    flatten,
    lit,
    max_by,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import (
    is_valid_period,
    timestamp_ntz_literal,
    month_of,
    month_or_unknown,
)
from dialbook.functions.keys import valid_phone
from dialbook.operators.attribution import PRODUCT_COLUMNS
from dialbook.operators.calls import get_best_calls
from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import stack
from dialbook.sources.stored import Batch, StoredTable
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import new_folder

_ORDER_COLUMNS = ("phone", "national_id", "sale_date", *PRODUCT_COLUMNS, "loaded_at")
_CARRY_FORWARD_COLUMNS = ("contact_phone", "national_id")
_CALL_LIST_KEYS = ("period", "campaign")
_LOAD_BATCH_PREFIX = "loaded "


def lead_master_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the merge-on-read lead master, which combines appended summaries per phone."""
    return StoredTable(
        spark, f"{output}/lead_master", resolve=_merge_summaries_by_phone
    )


def merge_assignments(
    table: StoredTable, leads: DataFrame, campaign: Campaign, batch: Batch | None = None
) -> None:
    """Upsert ``leads`` into the lead master, keyed by phone.

    Each contact phone and national ID is stored with its source row's sort key, so it is not
    overwritten by a null in a newer row or by an older row that arrives late.
    """

    def with_sort_key(name: str) -> Column:
        return struct("period", "lead_id", col(name).alias("value"))

    updates = leads.filter(
        valid_phone("phone", campaign) & is_valid_period("period")
    ).select(
        "phone",
        array("period").alias("periods"),
        with_sort_key("campaign").alias("campaign"),
        *[
            when(col(name).isNotNull(), with_sort_key(name)).alias(name)
            for name in _CARRY_FORWARD_COLUMNS
        ],
    )
    table.append(_merge_summaries_by_phone(updates), batch)


def _merge_summaries_by_phone(summaries: DataFrame) -> DataFrame:
    latest_values = [
        F.max(name).alias(name) for name in ("campaign", *_CARRY_FORWARD_COLUMNS)
    ]
    # The set of distinct months stays small regardless of how many rows the phone has.
    periods = array_distinct(flatten(collect_set("periods"))).alias("periods")
    return summaries.groupBy("phone").agg(periods, *latest_values)


def _delivery_checksum(*columns: str) -> Column:
    """Return an order-independent checksum aggregate that identifies a delivery by its rows."""
    return F.sum(xxhash64(to_json(struct(*columns))).cast("decimal(38,0)"))


def read_lead_master(table: StoredTable) -> DataFrame:
    """Read the lead master as one row per phone, without its merge metadata."""
    return table.read().select(
        "phone",
        array_min("periods").alias("first_period"),
        array_max("periods").alias("last_period"),
        size("periods").cast("long").alias("periods"),
        "campaign.lead_id",
        *[
            col(f"{name}.value").alias(name)
            for name in ("campaign", *_CARRY_FORWARD_COLUMNS)
        ],
    )


def lead_master_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Upsert each month's assignments, across all campaigns, into one master record per phone.

    A month whose rows have already been merged is skipped.
    """
    tables = open_tables(spark, source)
    master_table = lead_master_table(spark, output or new_folder(spark, "master"))
    leads_by_period = tables.leads().filter(is_valid_period("period")).groupBy("period")
    deliveries = leads_by_period.agg(
        _delivery_checksum("lead_id", "phone", "campaign", *_CARRY_FORWARD_COLUMNS)
    ).collect()
    for period, checksum in sorted(deliveries) or [(campaign.period, 0)]:
        merge_assignments(
            master_table, tables.leads(period), campaign, Batch(f"{period}/{checksum}")
        )
    return read_lead_master(master_table)


def order_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of current order versions, partitioned by each version's load month."""
    return StoredTable(spark, f"{output}/orders", "load_month")


def merge_orders(
    table: StoredTable, sales: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert new and corrected orders; an older version never overwrites a newer one.

    Only partitions containing a corrected order are rewritten. Versions are counted from a narrow
    log of every version seen, so replayed rows are not double-counted.
    """
    if table.has_applied(batch):
        return
    sale_ids = sales.select("sale_id").distinct()
    version_log = StoredTable(sales.sparkSession, f"{table.path}/versions_seen")
    version_log.append(sales.select("sale_id", "loaded_at").distinct(), batch)
    version_stats = (
        lookup_join(version_log.read(), sale_ids, "sale_id", "semi")
        .groupBy("sale_id")
        .agg(F.min("loaded_at"), count_distinct("loaded_at"))
        .toDF("sale_id", "first_loaded_at", "versions")
    )
    combined = stack(sales.select("sale_id", *_ORDER_COLUMNS), version_stats)
    affected_partitions = set()
    if table.exists:
        affected_partitions = table.parts_of(
            table.read().join(sale_ids, "sale_id", "semi")
        )
        combined = stack(combined, table.read(affected_partitions))
    merged = combined.groupBy("sale_id").agg(
        max_by(struct(*_ORDER_COLUMNS), "loaded_at").alias("current"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("versions").alias("versions"),
    )
    merged = merged.select("sale_id", "current.*", "first_loaded_at", "versions")
    table.replace(
        merged.withColumn(table.split_by, month_of("loaded_at")),
        affected_partitions,
        batch,
    )


def read_order_master(table: StoredTable) -> DataFrame:
    """Read each order's current version, first load time and version count."""
    return table.read().drop(table.split_by)


def sales_corrections_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge sales into the table of current orders, one load month at a time.

    Each batch is identified by a checksum of its order versions, so a restart skips only deliveries
    already applied. Any other delivery for the same month is merged, whether larger or smaller.
    """
    sales = open_tables(spark, source).sales()
    table = order_table(spark, output or new_folder(spark, "orders"))
    loaded_at = col("loaded_at")
    deliveries = (
        sales.withColumn("version", loaded_at.cast("string"))
        .groupBy(month_of(loaded_at))
        .agg(
            _delivery_checksum("sale_id", "version"),
            *(agg_fn(loaded_at).cast("string") for agg_fn in (F.min, F.max)),
        )
    )
    for month, checksum, *bounds in sorted(deliveries.collect()):
        in_month = loaded_at.between(
            *(lit(bound).cast("timestamp_ntz") for bound in bounds)
        )
        merge_orders(table, sales.filter(in_month), Batch(f"{month}/{checksum}"))
    if not table.exists:
        merge_orders(table, sales)
    return read_order_master(table)


def best_call_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the month-partitioned best calls and attempt counts per period, campaign and phone."""
    return StoredTable(spark, f"{output}/best_calls", "data_month")


def merge_best_calls(table: StoredTable, calls: DataFrame, batch: Batch) -> None:
    """Merge newly loaded calls into the table, rewriting only the affected month partitions.

    Attempt counts are additive, so the batch name is recorded and a resubmitted batch is ignored.
    """

    def with_partition_column(df: DataFrame) -> DataFrame:
        return df.withColumn(table.split_by, month_or_unknown(col("period")))

    table.merge(
        with_partition_column(get_best_calls(calls, _CALL_LIST_KEYS)),
        lambda *dfs: with_partition_column(
            get_best_calls(stack(*dfs), _CALL_LIST_KEYS, F.sum("attempts"))
        ),
        batch,
    )


def merge_loaded_calls(
    table: StoredTable, calls: DataFrame, since: datetime, until: datetime
) -> None:
    """Merge the calls loaded in the half-open range ``[since, until)`` as one batch.

    Repeating a range is a no-op. A range that partly overlaps an earlier one is rejected,
    because the calls in both would be double-counted.
    """
    batch = Batch(f"{_LOAD_BATCH_PREFIX}{since.isoformat()}/{until.isoformat()}")
    for name in set(table.batches) - {batch.name}:
        if name.startswith(_LOAD_BATCH_PREFIX):
            start, end = map(
                datetime.fromisoformat, name.removeprefix(_LOAD_BATCH_PREFIX).split("/")
            )
            if since < end and start < until:
                raise ValueError(
                    f"the calls {name} are already merged and overlap this range"
                )
    loaded_at = col("loaded_at")
    in_range = (loaded_at >= timestamp_ntz_literal(since)) & (
        loaded_at < timestamp_ntz_literal(until)
    )
    merge_best_calls(table, calls.filter(in_range), batch)
