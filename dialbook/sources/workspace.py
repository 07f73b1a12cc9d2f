"""Shared scratch storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dialbook.sources.files import ScratchFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dialbook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared scratch storage."""
    return f"{get_checkpoint_root(spark)}/dialbook/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and truncate its lineage.

    Unlike a checkpoint, Parquet gives downstream steps column pruning and accurate size
    statistics. The files are removed when the application exits.
    """
    folder = _create_scratch_folder(rows.sparkSession)
    staged_df = _materialize_to_parquet(rows, folder.path)
    folder.remove_at_exit()
    return staged_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame like :func:`stage`, but remove the files when the context exits."""
    with scratch_folder(rows.sparkSession) as folder:
        yield _materialize_to_parquet(rows, folder.path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a new folder in shared scratch storage and remove it when the context exits."""
    folder = _create_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames until the context exits. Lost cache blocks are recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


def _create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(spark, f"{get_checkpoint_root(spark)}/dialbook")


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
