"""Lightweight metadata operations on any file system Spark can access, via the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def last(self, pattern: str) -> Location | None:
        """Return the last match in sort order, without fetching the other names from the JVM."""
        statuses = self._system.globStatus((self / pattern)._path)
        return (
            self / statuses[len(statuses) - 1].getPath().getName() if statuses else None
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a file in this directory. The file must not already exist."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._system.rename(temp_file._path, target._path):
            raise FileExistsError(f"{target.path} was written by another job")


class TemporaryFolder:
    """A new, uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location, prefix: str):
        self._made = parent / f"{prefix}-{uuid.uuid4().hex}"
        self._made._system.mkdirs(self._made._path)
        self._made._system.deleteOnExit(self._made._path)
        self.path = self._made.path

    def remove(self) -> None:
        self._made._system.delete(self._made._path, True)
        self._made._system.cancelDeleteOnExit(self._made._path)
