"""Append-only commit log used by every job that writes data.

A run writes its data to a new folder, then commits a small versioned entry that points to it.
Readers follow the latest entry, so a run that fails before committing is invisible to them, and
nothing needs to be deleted or overwritten.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from dialbook.errors import ConcurrentWriteError
from dialbook.sources.files import Folder

LEDGER_FOLDER = "_ledger"
RUN_COLUMN = "dialbook_run"


def generate_run_name() -> str:
    """Generate a unique name for a run's data folder."""
    return f"{RUN_COLUMN}=r{uuid.uuid4().hex}"


def is_run_folder(name: str) -> bool:
    return name.startswith(f"{RUN_COLUMN}=")


class Ledger:
    """The versioned JSON commit log of a table or publication. Version 0 means no commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, f"{path}/{LEDGER_FOLDER}")
        self.version = self._newest_version()

    def entry(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_file_name(version)))

    def append(self, entry: dict[str, Any]) -> None:
        """Commit the next version. Fails if another run committed since this ledger was opened."""
        try:
            self._folder.create_text(_file_name(self.version + 1), json.dumps(entry))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another run has committed to {self._folder.path}"
            ) from error
        self.version += 1

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so a few existence checks avoid listing the many entries that a
        streaming job produces.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
