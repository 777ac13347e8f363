"""Utilities to list, move and inspect files on any Hadoop-compatible file system.

This module handles only metadata and the first lines of files; Spark reads and writes the data itself.
It never deletes or overwrites a file.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    is_folder: bool


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._status(path).isDirectory()

    def size(self, path: str) -> int:
        return self._status(path).getLen()

    def modified_at(self, path: str) -> int:
        return self._status(path).getModificationTime()

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's direct children, sorted by name. Returns an empty list if the folder doesn't exist."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        return sorted(
            FileEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )

    def data_files(self, folder: str) -> list[str]:
        """List the file paths in a folder, excluding the marker and checksum files that Spark also ignores."""
        names = [entry.name for entry in self.entries(folder) if not entry.is_folder]
        return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    @contextmanager
    def lines(self, path: str) -> Iterator[Iterator[str]]:
        """Open a UTF-8 file and yield a lazy iterator over its lines."""
        decoder = getattr(self._jvm, "java.io.InputStreamReader")(
            self._system.open(self._path(path)), "UTF-8"
        )
        with closing(getattr(self._jvm, "java.io.BufferedReader")(decoder)) as reader:
            yield iter(reader.readLine, None)

    def _status(self, path: str):
        return self._system.getFileStatus(self._path(path))
