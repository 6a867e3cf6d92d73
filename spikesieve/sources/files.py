"""Path utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# Matches the names of the data files and partition folders that Spark writes.
_JOB_OUTPUT_PATTERN = re.compile(r"part-|\w+=")


class MissingSourceError(FileNotFoundError):
    """A job's input does not exist or holds no data."""


class Location:
    """A file or folder accessed via the Hadoop FileSystem API to support HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._make_path(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._system.makeQualified(self._root).toString()

    def _at(self, name: str):
        return self._make_path(self._root, name) if name else self._root

    def exists(self, name: str = "") -> bool:
        """Return whether this location, or the entry ``name`` under it, exists."""
        return self._system.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether this location exists and is a file."""
        return self.exists() and self._system.getFileStatus(self._root).isFile()

    def matching(self, pattern: str) -> list[str]:
        """List the entries that match a glob pattern, as sorted paths relative to this folder."""
        statuses = self._system.globStatus(self._at(pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def size(self) -> int:
        """Return the total size of this folder's contents in bytes."""
        return self._system.getContentSummary(self._root).getLength()

    def modified(self, name: str) -> float:
        """Return an entry's modification time in epoch seconds, or 0 if it does not exist."""
        statuses = self._system.globStatus(self._at(name)) or []
        return statuses[0].getModificationTime() / 1000 if statuses else 0.0

    def holds(self, other: Location) -> bool:
        """Return whether ``other`` is this location or is nested under it."""
        return f"{other.path}/".startswith(f"{self.path.rstrip('/')}/")

    def make(self, name: str = "") -> None:
        """Create this folder, or its subfolder ``name``."""
        self._system.mkdirs(self._at(name))

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small marker or config file."""
        stream = self._system.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a file written by ``write_text``."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this folder. The destination must not already exist."""
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")


class WorkFolder(Location):
    """A new, uniquely named folder. This is the only location type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make()

    def remove(self, name: str = "") -> None:
        """Recursively delete this folder, or the entry ``name`` under it."""
        self._system.delete(self._at(name), True)

    def remove_on_exit(self) -> None:
        """Delete this folder when the Spark application exits."""
        self._system.deleteOnExit(self._root)


def require_source(spark: SparkSession, path: str) -> None:
    """Raise ``MissingSourceError`` if the path or glob pattern matches nothing."""
    if not Location(spark, path).matching(""):
        raise MissingSourceError(f"{path} does not exist")


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything other than a previous job's full or partial output."""
    location = Location(spark, path)
    if location.exists("_SUCCESS"):
        return
    unexpected_entries = [
        name
        for name in location.matching("[^_.]*")
        if not _JOB_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_entries or location.is_file():
        raise ValueError(
            f"{location.path} is not the output of a job and will not be replaced"
        )


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any paths are equal or nested, since overwriting one would destroy the other."""
    locations = sorted(
        (Location(spark, path) for path in paths), key=lambda loc: f"{loc.path}/"
    )
    for outer, inner in zip(locations, locations[1:]):
        if outer.holds(inner):
            raise ValueError(f"{inner.path} must not lie within {outer.path}")
