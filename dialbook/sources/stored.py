"""Parquet tables with atomic commits and idempotent batch writes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from dialbook.functions.columns import column
from dialbook.sources.files import Folder
from dialbook.sources.ledger import Ledger, is_run_folder, generate_run_name
from dialbook.sources.workspace import cached

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDERS_PER_PART = 100


class Batch(NamedTuple):
    """A batch identifier. Streaming batches are numbered; a one-off load only needs a name."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written but not yet committed."""

    rows: DataFrame
    folders: dict[str, str]


class StoredTable:
    """A Parquet table, optionally partitioned by a low-cardinality column (month, day, bucket).

    Each commit lists the folders that make up the table and the batches applied so far. An update
    writes only the affected partitions and reuses the existing folders for the rest.

    For merge-on-read tables, ``resolve`` reduces the appended changes to the current rows, keeping
    the same columns. It is applied on read, so compaction persists the resolved rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: str | None = None,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.path = str(path).rstrip("/")
        self._spark, self._resolve = spark, resolve
        self._ledger = Ledger(spark, self.path)
        self._state = {
            "split_by": split_by,
            "folders": {},
            "last_batch": [],
            "applied": {},
        }
        if self.exists:
            self._state = self._ledger.entry(self.version)
        self.split_by = self._state["split_by"]
        if split_by not in (None, self.split_by):
            raise ValueError(
                f"{self.path} is split by {self.split_by}, not by {split_by}"
            )

    @property
    def version(self) -> int:
        return self._ledger.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def parts(self) -> set[str]:
        """The partition values present in the table."""
        return set(self._state["folders"].values())

    @property
    def batches(self) -> list[str]:
        """The names of the batches applied so far."""
        return list(self._state["applied"])

    def has_applied(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self._state["applied"].get(batch.name, -1) >= batch.number
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        partition = coalesce(col(self.split_by).cast("string"), lit(NULL_PARTITION))
        return {row[0] for row in df.select(partition).distinct().collect()}

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        folders = self._state["folders"].items()
        df = self._scan(
            [name for name, partition in folders if parts is None or partition in parts]
        )
        return self._resolve(df) if self._resolve else df

    def last_batch(self) -> DataFrame:
        """Return the rows written by the latest batch."""
        return self._scan(self._state["last_batch"])

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage rows in a new folder, where they can be validated before :meth:`commit`."""
        run = generate_run_name()
        target = f"{self.path}/{run}"
        if self.split_by is None:
            df.write.parquet(target)
            folders = {run: ""}
        else:
            # Rebalance to avoid small files and split large partitions across multiple files.
            df.hint("rebalance", self.split_by).write.partitionBy(
                self.split_by
            ).parquet(target)
            folders = self._part_folders(run)
        return StagedWrite(self._scan(list(folders), df.schema), folders)

    def commit(
        self, staged: StagedWrite, replace: Collection[str], batch: Batch | None = None
    ) -> None:
        """Commit a staged write, overwriting the partitions in ``replace``."""
        retained = {
            name: partition
            for name, partition in self._state["folders"].items()
            if partition not in replace
        }
        fields = {field.name: field for field in (self._schema() if retained else ())}
        for field in staged.rows.schema:
            if (
                fields.setdefault(field.name, field).simpleString()
                != field.simpleString()
            ):
                raise ValueError(
                    f"{self.path} already holds {field.name} under another type"
                )
        state = {
            "split_by": self.split_by,
            "schema": StructType(list(fields.values())).jsonValue(),
            "folders": retained | staged.folders,
            "last_batch": list(staged.folders) if batch else self._state["last_batch"],
            "applied": self._state["applied"]
            | ({batch.name: batch.number} if batch else {}),
        }
        self._ledger.append(state)
        self._state = state

    def replace(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the given partitions or, by default, the whole table."""
        if not self.has_applied(batch):
            self.commit(self.draft(df), self.parts if parts is None else parts, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, then compact any partition that exceeds the folder limit."""
        self.replace(df, parts=(), batch=batch)
        self.compact(MAX_FOLDERS_PER_PART)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``combine(existing, changes)``."""
        if self.has_applied(batch):
            return
        if not self.exists:
            self.replace(combine(changes.limit(0), changes), batch=batch)
        elif self.split_by is None:
            self.replace(combine(self.read(), changes), batch=batch)
        else:
            with cached(changes):
                partitions = self.parts_of(changes)
                self.replace(combine(self.read(partitions), changes), partitions, batch)

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite partitions that are fragmented across more than ``max_folders`` folders."""
        folder_counts = Counter(self._state["folders"].values())
        if fragmented := [
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        ]:
            self.replace(self.read(fragmented), fragmented)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and failed runs, for retention cleanup.

        Uncommitted folders are also listed, so call this only when no write is in progress.
        """
        folders = [
            name
            for name in Folder(self._spark, self.path).names()
            if is_run_folder(name)
        ]
        if self.split_by:
            folders = [
                folder for run in folders for folder in self._part_folders(run) or [run]
            ]
        referenced = {*self._state["folders"], *self._state["last_batch"]}
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in referenced
        ]

    def _part_folders(self, run: str) -> dict[str, str]:
        prefix = f"{self.split_by}="
        return {
            f"{run}/{name}": unquote(name.removeprefix(prefix))
            for name in Folder(self._spark, f"{self.path}/{run}").names()
            if name.startswith(prefix)
        }

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return StructType.fromJson(self._state["schema"])

    def _scan(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or self._schema()
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(0).select(*null_columns).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        return df.select(*[column(name) for name in schema.names])
