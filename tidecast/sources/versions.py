"""Append-only versioned directories in which nothing is ever overwritten or deleted."""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tidecast.sources.file_system import FileSystem

_VERSION_PATTERN = re.compile(r"v(\d+)(?:-(.+))?")


@dataclass(frozen=True, order=True)
class Version:
    """A version subdirectory written by a single Spark job."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A single-writer directory of versions ``v000001``, ``v000002``, and so on.

    A version is committed once Spark writes its ``_SUCCESS`` marker. Partial writes are
    therefore never read and do not affect readers of the previous version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        # A stream creates thousands of versions, so cache known ones to avoid repeated lookups.
        self._started = self._matching("v*")
        self._finished: set[Version] = set()

    def started(self) -> list[Version]:
        """List all versions, including uncommitted ones, newest first."""
        while new_versions := self._matching(f"v{self._highest_number() + 1:06d}*"):
            self._started += new_versions
        return self._started[::-1]

    def is_finished(self, version: Version) -> bool:
        """Return whether the version has been committed."""
        if version not in self._finished and self._files.exists(
            f"{version.path}/_SUCCESS"
        ):
            self._finished.add(version)
        return version in self._finished

    def exists(self) -> bool:
        """Return whether any committed version exists."""
        return any(map(self.is_finished, self.started()))

    def mark_finished(self, path: str) -> None:
        """Commit a version whose writer does not create its own ``_SUCCESS`` marker."""
        self._files.touch(f"{path}/_SUCCESS")

    def size(self, version: Version) -> int:
        """Return the size of a version in bytes."""
        return self._files.size(version.path)

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        current = next(filter(self.is_finished, self.started()), None)
        if current is None:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        return current.path

    def next_version(self, label: str) -> Version:
        """Return the next version to write, skipping numbers used by uncommitted versions."""
        self.started()
        number = self._highest_number() + 1
        return Version(
            number, label, f"{self.path}/v{number:06d}-{quote(label, safe='')}"
        )

    def _highest_number(self) -> int:
        return self._started[-1].number if self._started else 0

    def _matching(self, pattern: str) -> list[Version]:
        matches = filter(
            None, map(_VERSION_PATTERN.fullmatch, self._files.names(self.path, pattern))
        )
        return sorted(
            Version(int(match[1]), unquote(match[2] or ""), f"{self.path}/{match[0]}")
            for match in matches
        )
