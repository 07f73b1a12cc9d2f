"""Read source tables from Parquet files, snapshots or DataFrames."""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from dialbook.functions.dates import day_in_month, timestamp_ntz_literal, time_in_month
from dialbook.sources.files import Folder
from dialbook.sources.ledger import LEDGER_FOLDER
from dialbook.sources.releases import Publication
from dialbook.sources.schemas import conform_to_schema
from dialbook.sources.stored import StoredTable

REPORT_SOURCES = ("leads", "calls", "dialer_log", "dispositions", "raw_sales")

# The column that determines a row's month, for each table that grows over time.
MONTH_COLUMNS = {
    "leads": "period",
    "calls": "period",
    "dialer_log": "call_ts",
    "raw_sales": "sale_date",
}
_INCREMENTAL_SOURCES = ("calls", "dialer_log", "raw_sales")


def in_period(name: str, period: str) -> Column:
    """Build a predicate that filters the named table to the given period."""
    match MONTH_COLUMNS[name]:
        case "call_ts":
            return time_in_month("call_ts", period)
        case "sale_date":
            return day_in_month("sale_date", period)
        case period_column:
            return col(period_column) == period


def resolve_snapshot_folder(spark: SparkSession, location: str | os.PathLike) -> str:
    """Return the path of the snapshot's current release, or ``location`` if it has none."""
    release = Publication(spark, location).current()
    return release.path if release else str(location).rstrip("/")


class Tables:
    """Reader for the source tables, validated against their standard schemas.

    ``location`` is a folder containing ``<name>.parquet`` for each table, a folder written by the
    snapshot load, or a mapping from table names to DataFrames (catalog tables, JDBC reads, ...).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | os.PathLike | Mapping[str, DataFrame],
        load_cutoff: datetime | None = None,
    ) -> None:
        self._spark = spark
        self._location = location
        self._loaded_by = load_cutoff
        self._opened: dict[str, DataFrame | StoredTable] = {}

    def as_of(self, cutoff: datetime) -> Tables:
        """Return a point-in-time view that excludes calls and sales loaded after ``cutoff``."""
        view = Tables(
            self._spark, self._location, min(cutoff, self._loaded_by or cutoff)
        )
        view._opened = self._opened
        return view

    def read(self, name: str, period: str | None = None) -> DataFrame:
        """Read a table, optionally for one month. Snapshot reads prune the other partitions."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        table = self._opened[name]
        if isinstance(table, StoredTable):
            table = table.read([period] if period else None).drop(table.split_by)
        if period:
            table = table.filter(in_period(name, period))
        if self._loaded_by and name in _INCREMENTAL_SOURCES:
            table = table.filter(
                col("loaded_at") <= timestamp_ntz_literal(self._loaded_by)
            )
        return table

    def leads(self, period: str | None = None) -> DataFrame:
        return self.read("leads", period)

    def calls(self, period: str | None = None) -> DataFrame:
        return self.read("calls", period)

    def dialer_log(self, period: str | None = None) -> DataFrame:
        return self.read("dialer_log", period)

    def sales(self, period: str | None = None) -> DataFrame:
        return self.read("raw_sales", period)

    def dispositions(self) -> DataFrame:
        return self.read("dispositions")

    def campaign_codes(self) -> DataFrame:
        return self.read("campaign_codes")

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self._spark, resolve_snapshot_folder(self._spark, self._location))

    def _open(self, name: str) -> DataFrame | StoredTable:
        if isinstance(self._location, Mapping):
            return conform_to_schema(self._location[name], name)
        folder = self._folder
        if folder.has(f"{name}/{LEDGER_FOLDER}"):
            return StoredTable(self._spark, f"{folder.path}/{name}")
        return conform_to_schema(
            self._spark.read.parquet(f"{folder.path}/{name}.parquet"), name
        )


Source = str | os.PathLike | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Wrap a report's source in :class:`Tables`, unless it already is one."""
    return source if isinstance(source, Tables) else Tables(spark, source)
