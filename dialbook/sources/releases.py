"""Versioned releases of published files, such as dashboards and exports."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from dialbook.sources.files import Folder
from dialbook.sources.ledger import Ledger, generate_run_name

# Marker file that gives scripts and users the name of the current release's folder.
CURRENT_FILE = "CURRENT"


@dataclass(frozen=True)
class Release:
    """A published version, with its folder path and job metadata."""

    version: int
    path: str
    details: dict[str, Any]

    @property
    def run(self) -> str:
        """The run ID in the folder name, which Spark reads as a partition value."""
        return self.path.rpartition("=")[2]


class Publication:
    """A series of releases, one of which is current.

    A job writes to :meth:`new_folder` and calls :meth:`publish` after the write succeeds. Until
    then, the previous release remains current and unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._folder = Folder(spark, self.path)
        self._ledger = Ledger(spark, self.path)

    def new_folder(self) -> str:
        return f"{self.path}/{generate_run_name()}"

    def publish(
        self, folder: str, details: dict[str, Any], make_current: bool = True
    ) -> Release:
        """Commit a written folder as the next release. The first release always becomes current."""
        version = self._ledger.version + 1
        current_version = (
            version if make_current or version == 1 else self.current().version
        )
        folder_name = folder.removeprefix(f"{self.path}/")
        self._ledger.append(
            {"folder": folder_name, "details": details, "current": current_version}
        )
        self.mark_current()
        return Release(version, folder, details)

    def mark_current(self) -> None:
        """Sync the marker file with the ledger, repairing it if a job failed after committing."""
        folder_name = self.current().path.removeprefix(f"{self.path}/")
        self._folder.update(CURRENT_FILE, f"{folder_name}\n")

    def current(self) -> Release | None:
        if not self._ledger.version:
            return None
        return self._release(self._ledger.entry(self._ledger.version)["current"])

    def releases(self) -> list[Release]:
        """Return all releases, oldest first."""
        return [
            self._release(version) for version in range(1, self._ledger.version + 1)
        ]

    def _release(self, version: int) -> Release:
        entry = self._ledger.entry(version)
        return Release(version, f"{self.path}/{entry['folder']}", entry["details"])
