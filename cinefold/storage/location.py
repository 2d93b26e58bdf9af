"""Basic file operations on any Hadoop-compatible file system configured for Spark."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def fresh(self, prefix: str) -> Location:
        """Return a child location with a unique name."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def qualified(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*", last: int | None = None) -> list[str]:
        """List child names matching a glob in ascending order, optionally only the `last` N."""
        statuses = self._file_system.globStatus((self / pattern)._path) or []
        indices = range(len(statuses))
        return [
            statuses[i].getPath().getName()
            for i in (indices[-last:] if last else indices)
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file. Fails if the file exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. Fails if the target exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class TemporaryFolder(Location):
    """A folder with a name generated by this process, and therefore the only kind it deletes."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, parent.fresh("step").uri)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
