"""Purge the personal data (PII) of long-inactive customers from a snapshot."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    to_date,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign, month_bounds
from dialbook.functions.dates import UNKNOWN_MONTH, is_valid_period
from dialbook.functions.numbers import false_if_null, sum_or_zero
from dialbook.jobs.snapshot import DATA_MONTH, stored_source
from dialbook.operators.joins import with_match_flag
from dialbook.operators.outcomes import Outcomes
from dialbook.operators.rows import stack
from dialbook.sources.files import Folder
from dialbook.sources.ledger import is_run_folder
from dialbook.sources.stored import Batch, StoredTable
from dialbook.sources.tables import MONTH_COLUMNS, Tables, resolve_snapshot_folder
from dialbook.sources.workspace import staged

PERSONAL_COLUMNS = (
    "phone",
    "contact_phone",
    "national_id",
    "customer_name",
    "notes",
    "comments",
)


def purge_snapshot(
    spark: SparkSession,
    snapshot: str,
    cutoff: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Null the PII columns of rows before the ``cutoff`` month, unless their phone is retained.

    A phone is retained if it appears in any more recent or undated row, or if it ever opted out,
    since erasing it would allow it to be called again. No rows are deleted. Each source is
    committed separately, rewriting only affected partitions, so the purge is resumable and
    idempotent.

    Returns per-source counts of what all purges with this cutoff have erased and what remains.
    Files of earlier versions are not removed: delete :func:`superseded_folders` to finish purging.
    """
    purge_log = StoredTable(
        spark, f"{resolve_snapshot_folder(spark, snapshot)}/purges/{cutoff}"
    )
    tables = {name: stored_source(spark, snapshot, name) for name in MONTH_COLUMNS}
    dispositions = Tables(spark, snapshot).dispositions()
    opt_outs = Outcomes(dispositions, campaign).only(dispositions, "is_opt_out")
    with staged(_build_purge_plan(tables, cutoff, opt_outs)) as purge_plan:
        retained_phones = purge_plan.filter("retained")
        # One row per source and month, collected once and reused by the small queries that follow.
        monthly_counts = spark.createDataFrame(
            purge_plan.filter("NOT retained").toArrow()
        )
        for name, table in tables.items():
            _purge_table(
                name,
                table,
                _is_expired(name, cutoff),
                retained_phones,
                monthly_counts,
                purge_log,
            )

    erased_counts = (
        purge_log.read()
        .groupBy("source")
        .agg(
            F.max("purged_rows").alias("purged_rows"),
            F.sum("erased_values").alias("erased_values"),
        )
    )
    count_exprs = count("*").alias("row_count"), count_distinct("phone").alias(
        "phones_left"
    )
    remaining_counts = [
        table.read().agg(lit(name).alias("source"), *count_exprs)
        for name, table in tables.items()
    ]
    report = stack(*remaining_counts).join(erased_counts, "source")
    return report.select(
        "source", "row_count", "purged_rows", "erased_values", "phones_left"
    )


def superseded_folders(spark: SparkSession, snapshot: str) -> list[str]:
    """List the folders that reports no longer read and that may still contain purged values."""
    current = resolve_snapshot_folder(spark, snapshot)
    root = Folder(spark, snapshot)
    old_releases = {
        f"{root.path}/{name}" for name in root.names() if is_run_folder(name)
    } - {current}
    tables = [stored_source(spark, snapshot, name) for name in MONTH_COLUMNS]
    return [
        *sorted(old_releases),
        *(folder for table in tables for folder in table.unused_folders()),
    ]


def _is_expired(name: str, cutoff: str) -> Column:
    return _in_expired_partition(name, cutoff) & _dated_before(name, cutoff)


def _in_expired_partition(name: str, cutoff: str) -> Column:
    """Match partitions that may hold expired rows, in a form that allows partition pruning."""
    month = col(DATA_MONTH)
    if MONTH_COLUMNS[name] == "period":
        return false_if_null(is_valid_period(month) & (month < cutoff))
    return false_if_null((month < cutoff) | (month == UNKNOWN_MONTH))


def _dated_before(name: str, cutoff: str) -> Column:
    """Check whether a row in an expired partition is dated before the cutoff.

    Dates outside years 0 to 9999 have no month partition of their own, so the date is checked too.
    """
    date_column = MONTH_COLUMNS[name]
    cutoff_date = month_bounds(cutoff)[0]
    return (
        lit(True)
        if date_column == "period"
        else false_if_null(to_date(date_column) < cutoff_date)
    )


def _get_personal_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column in PERSONAL_COLUMNS]


def _retained_phones(tables: Mapping[str, StoredTable], cutoff: str) -> DataFrame:
    """Return the distinct phones in partitions that cannot contain expired rows."""

    def read_recent_phones(name: str) -> DataFrame:
        phone = (
            explode(array("phone", "contact_phone"))
            if name == "leads"
            else col("phone")
        )
        return (
            tables[name]
            .read()
            .filter(~_in_expired_partition(name, cutoff))
            .select(phone)
            .toDF("phone")
        )

    return stack(*map(read_recent_phones, tables)).distinct()


def _summarize_expired_phones(
    tables: Mapping[str, StoredTable], cutoff: str, opt_outs: DataFrame
) -> DataFrame:
    """Count each phone's expired ``rows`` and non-null PII ``values`` per expired partition.

    ``retains`` is true if the partition has an opt-out or an unexpired row for the phone.
    """

    def read_expired_partitions(name: str) -> DataFrame:
        df = tables[name].read().filter(_in_expired_partition(name, cutoff))
        is_expired = _dated_before(name, cutoff)
        pii_count = sum(
            col(column).isNotNull().cast("int") for column in _get_personal_columns(df)
        )
        should_retain = ~is_expired
        if name == "calls":
            df = with_match_flag(df, opt_outs, "status", "_opted_out")
            should_retain |= col("_opted_out")
        return df.select(
            lit(name).alias("source"),
            DATA_MONTH,
            "phone",
            when(is_expired, pii_count).alias("values"),
            should_retain.alias("retains"),
        )

    return (
        stack(*map(read_expired_partitions, tables))
        .groupBy("source", DATA_MONTH, "phone")
        .agg(
            count("values").alias("rows"),
            F.sum("values").alias("values"),
            bool_or("retains").alias("retains"),
        )
    )


def _build_purge_plan(
    tables: Mapping[str, StoredTable], cutoff: str, opt_outs: DataFrame
) -> DataFrame:
    """Find the phones to retain and count the data to purge, scanning each partition once.

    A ``retained`` row identifies a ``phone`` exempt from the purge. Every other row has a null
    phone and counts the ``rows`` to purge and ``values`` to erase for one source and month.
    """
    recent_phones = _retained_phones(tables, cutoff).withColumn("retains", lit(True))
    # Both inputs are pre-aggregated by phone so that a placeholder number cannot skew the window.
    phones = stack(_summarize_expired_phones(tables, cutoff, opt_outs), recent_phones)
    phone = col("phone")
    is_retained = col("retained")
    any_retains = bool_or("retains").over(Window.partitionBy(phone))
    partition_keys = [
        when(~is_retained, col(key)).alias(key) for key in ("source", DATA_MONTH)
    ]
    return (
        phones.withColumn("retained", phone.isNotNull() & any_retains)
        .filter(col("rows") > 0)
        .groupBy(is_retained, when(is_retained, phone).alias("phone"), *partition_keys)
        .agg(F.sum("rows").alias("rows"), F.sum("values").alias("values"))
    )


def _purge_table(
    name: str,
    table: StoredTable,
    is_expired: Column,
    retained_phones: DataFrame,
    monthly_counts: DataFrame,
    purge_log: StoredTable,
) -> None:
    # There is only one row per month, so coalesce to aggregate without a shuffle.
    source_counts = monthly_counts.filter(col("source") == name).coalesce(1)
    affected_partitions = table.parts_of(source_counts.filter(col("values") > 0))
    totals = source_counts.agg(
        lit(name).alias("source"),
        sum_or_zero("rows").alias("purged_rows"),
        sum_or_zero("values").alias("erased_values"),
    )
    # Log first, keyed by table version, so that a restart neither loses nor duplicates the entry.
    purge_log.append(totals, Batch(name, table.version))
    if affected_partitions:
        flagged = with_match_flag(
            table.read(affected_partitions), retained_phones, "phone", "_retained"
        )
        should_purge = is_expired & ~col("_retained")
        redacted_columns = {
            column: when(~should_purge, col(column))
            for column in _get_personal_columns(flagged)
        }
        table.replace(
            flagged.withColumns(redacted_columns).drop("_retained"), affected_partitions
        )
