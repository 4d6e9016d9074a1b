"""Folder operations on any file system that Spark supports, using the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, for use outside Spark."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._as_path(self._path, pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def contains(self, relative_path: str) -> bool:
        return self._files.exists(self._as_path(self._path, relative_path))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def touch(self, relative_path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._as_path(self._path, relative_path), False).close()

    def create_temporary(self) -> None:
        """Create the folder and register it for deletion on application exit. It must not already exist."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders that the caller created."""
        self._files.delete(self._path, True)
