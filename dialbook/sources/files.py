"""Folder listings and small text file I/O on any Hadoop-compatible file system.

Files are written atomically by writing a hidden temporary file and renaming it. The rename also
rejects concurrent writers on HDFS and on stores with atomic renames, such as ABFS. Local disks and
S3 only get an existence check before the rename, so tables there must not have concurrent writers.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileSegment(NamedTuple):
    """A reference to a file's contents, starting at byte offset ``skip``."""

    folder: Folder
    name: str
    skip: int = 0


class Folder:
    """A folder addressed by a Hadoop path, such as ``/data``, ``hdfs://...`` or ``s3a://...``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(self.path)
        self._fs = self._root.getFileSystem(self._conf)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        return self._fs.getFileStatus(self._child(name)).getLen()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        self.rename(self._write_hidden(text), name)

    def update(self, name: str, *content: str | FileSegment) -> None:
        """Atomically create or overwrite a file with the concatenated strings and file segments."""
        hadoop = self._jvm.org.apache.hadoop.fs
        rename_options = self._jvm.java.lang.reflect.Array.newInstance(
            hadoop.Options.Rename.OVERWRITE.getDeclaringClass(), 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(
            self._child(self._write_hidden(*content)), self._child(name), rename_options
        )

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        if self.has(new_name) or not self._fs.rename(
            self._child(old_name), self._child(new_name)
        ):
            raise FileExistsError(
                f"cannot rename {old_name} to {new_name} in {self.path}"
            )

    def _write_hidden(self, *content: str | FileSegment) -> str:
        temp_name = f".{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            for chunk in content:
                if isinstance(chunk, str):
                    stream.write(chunk.encode("utf-8"))
                else:
                    chunk.folder._copy(chunk.name, chunk.skip, stream)
        finally:
            stream.close()
        return temp_name

    def _copy(self, name: str, offset: int, output_stream) -> None:
        stream = self._fs.open(self._child(name))
        try:
            stream.seek(offset)
            stream.transferTo(output_stream)
        finally:
            stream.close()

    def _child(self, name: str):
        return self._path_class(self._root, name)


class ScratchFolder(Folder):
    """A uniquely named temporary folder under ``parent``. This library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._root)
