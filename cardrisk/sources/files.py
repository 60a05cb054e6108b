"""Folder listings and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around Spark's Hadoop client for the file system that contains ``location``."""

    def __init__(self, spark: SparkSession | SparkContext, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def resolve(self, folder: str, name: str = ".") -> str:
        """Return the qualified path of ``name``, relative to ``folder`` unless it is absolute."""
        return (
            self._system.makeQualified(self._path(folder, name)).toString().rstrip("/")
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def entries(self, folder: str) -> list[str]:
        """List the paths in a folder, sorted by name. Hidden entries are skipped, as in Spark."""
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return [f"{folder}/{name}" for name in sorted(names) if name[0] not in "._"]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> None:
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, content: str) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if not self._system.exists(target) and self._system.rename(temp_path, target):
            return True
        self._system.delete(temp_path, False)
        return False


class TempFolder(HadoopFileSystem):
    """A uniquely named temporary folder, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession | SparkContext, parent: str):
        super().__init__(spark, parent)
        self.path = self.resolve(parent, f"cardrisk-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path(self.path))
        self._system.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path(self.path))
        self._system.delete(self._path(self.path), True)
