"""Hadoop file system operations that PySpark does not expose."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrap the Hadoop file system for ``path``, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._glob_filter = hadoop.GlobFilter
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path(path)).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, using the default scheme if ``path`` has none."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return entry names matching a glob pattern, or an empty list for a missing directory."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(
            self._path(directory), self._glob_filter(pattern)
        )
        return [entry.getPath().getName() for entry in entries]

    def size(self, directory: str) -> int:
        """Return the total size of a directory in bytes."""
        return self._files.getContentSummary(self._path(directory)).getLength()

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._path(path))

    def delete(self, path: str) -> None:
        """Recursively delete a scratch directory created by this run, if it exists."""
        self._files.delete(self._path(path), True)

    def delete_on_exit(self, path: str) -> None:
        """Mark a scratch directory created by this run for deletion on application exit."""
        self._files.deleteOnExit(self._path(path))
