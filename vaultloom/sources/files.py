"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete it recursively on exit."""
        folder = f"{parent}/temporary-{uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [statuses[i].getPath().getName() for i in range(len(statuses))]

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, path: str, target: str) -> bool:
        """Rename ``path`` to ``target``. Return False if the target already exists."""
        return not self.exists(target) and self._system.rename(
            self._path(path), self._path(target)
        )

    def publish_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if ``path`` already exists."""
        temp_path = f"{path.rpartition('/')[0]}/draft-{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.move(temp_path, path):
            return True
        self._system.delete(self._path(temp_path), False)
        if not self.exists(path):
            raise OSError(f"Could not create {path}.")
        return False
