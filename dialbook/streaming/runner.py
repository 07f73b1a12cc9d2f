"""Shared streaming infrastructure: file source, checkpointing and exactly-once batch writes."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.plans.month import CampaignMonth
from dialbook.sources.files import Folder
from dialbook.sources.schemas import SCHEMAS
from dialbook.sources.stored import Batch, StoredTable
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import stage


def arriving_files(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the named source's schema."""
    reader = spark.readStream.schema(SCHEMAS[name].ddl).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to stored tables under ``output``.

    On restart, Spark replays the unfinished batch with the same batch ID. Each table records the
    last ID it committed, so a replay updates only the tables that have not yet applied it.
    """

    # Names of the streaming sources that :meth:`start` expects, in argument order.
    streams: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        static_source: Source | None = None,
        campaign: Campaign = DEFAULT_CAMPAIGN,
    ) -> None:
        """``static_source`` provides the non-streaming tables, such as leads."""
        self.spark = spark
        self.output = str(output)
        self.tables = open_tables(spark, static_source or {})
        self.campaign = campaign

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Trigger at interval ``every`` (e.g. ``"1 minute"``), or process the backlog and stop."""
        checkpoint = Folder(self.spark, f"{self.output}/_checkpoint")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs reset with a new checkpoint, so qualify them with the query ID.
            query_id = json.loads(checkpoint.read_text("metadata"))["id"]
            self.apply(batch_df, Batch(query_id, batch_id))

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """The campaign's phones, materialized once per job run and reused across batches."""
        return stage(CampaignMonth(self.spark, self.tables, self.campaign).cohort)

    def table(
        self,
        name: str,
        split_by: str | None = None,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/{name}", split_by, resolve)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Define the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch of prepared rows to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""
