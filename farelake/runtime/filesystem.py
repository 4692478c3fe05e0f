"""Path operations on any file system accessible to the Spark session. This module does not process rows."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

_CHECKSUM_FILE_SYSTEM = "org.apache.hadoop.fs.ChecksumFileSystem"


class Location:
    """A file or folder, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        unqualified_path = self._hadoop_path(path)
        self._fs = unqualified_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self.uri.rpartition("/")[0] + "/")

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, so Spark readers do not treat them as wildcards."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    def exists(self) -> bool:
        """Return True if the path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return True if the path is a folder."""
        return self._fs.isDirectory(self._path)

    def contains(self, other: Location) -> bool:
        """Return True if ``other`` is this path or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def size_bytes(self) -> int:
        """Return the recursive logical size, excluding replication, or 0 if the path does not exist."""
        if not self.exists():
            return 0
        # Hadoop's local file system hides checksum files, so use the raw file system to include them.
        hides_checksums = is_instance_of(
            self.spark.sparkContext._gateway, self._fs, _CHECKSUM_FILE_SYSTEM
        )
        return (
            (self._fs.getRawFileSystem() if hides_checksums else self._fs)
            .getContentSummary(self._path)
            .getLength()
        )

    def modified_at(self) -> datetime:
        """Return the last modification time as a naive UTC datetime."""
        millis = self._fs.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC).replace(tzinfo=None)

    def has(self, pattern: str) -> bool:
        """Return True if any entry in this folder matches the glob pattern."""
        return self.count(pattern) > 0

    def count(self, pattern: str) -> int:
        """Count the files and folders in this folder that match the glob pattern."""
        return len(self._matches(pattern))

    def glob(self, pattern: str) -> Iterator[Location]:
        """Iterate over the entries in this folder that match the glob pattern, sorted by name."""
        return (
            Location(self.spark, status.getPath().toString())
            for status in self._matches(pattern)
        )

    def make_folder(self) -> None:
        """Create the folder and any missing parents."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self.uri}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this path to ``target``, merging into existing folders and never overwriting files.

        This makes it safe to retry an interrupted move, for example on an object store.
        """
        if target.exists():
            for child in self.glob("*"):
                child.move_to(target / child.name)
            return
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _hadoop_path(self, path: str) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus(self._hadoop_path(f"{self.pattern}/{pattern}")) or []


class ManagedFolder(Location):
    """A folder created by this process. It is the only kind of path the library can delete."""

    def __init__(self, parent: Location, name: str) -> None:
        super().__init__(parent.spark, f"{parent.uri.rstrip('/')}/{name}")
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()

    def remove(self) -> None:
        """Remove the folder and its contents."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the Spark application's JVM exits."""
        self._fs.deleteOnExit(self._path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ValueError if the source and target are the same path or one contains the other."""
    source_location = Location(spark, source)
    target_location = Location(spark, target)
    if source_location.contains(target_location) or target_location.contains(
        source_location
    ):
        raise ValueError(
            f"the target {target} must be separate from the source {source}"
        )
