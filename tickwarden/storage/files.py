"""A thin wrapper around the Hadoop FileSystem API. The file system is resolved from the path."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def is_local(self) -> bool:
        """Return whether this path is on the local file system, including mounted disks."""
        return self._files.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern, sorted by path."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename this directory, failing if the target already exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"cannot rename {self.path} to {target.path}; is a second writer running?"
            )

    def stamp_in_order(self, pattern: str) -> None:
        """Give matching files increasing modification times in path order, since file streams read in mtime order."""
        mtime_ms = 0
        for index, status in enumerate(self._matches(pattern)):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            self._files.setTimes(status.getPath(), mtime_ms, -1)
            # Checking two consecutive files shows whether the file system has millisecond precision.
            if (
                index < 2
                and self._files.getFileStatus(status.getPath()).getModificationTime()
                != mtime_ms
            ):
                raise OSError(
                    f"the file system of {self.path} does not keep the times that order a stream's files"
                )

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on application exit."""
        self._create_new()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def created_for_now(self) -> Iterator["Location"]:
        """Create this directory, which must not exist, and delete it when the context exits."""
        self._create_new()
        try:
            yield self
        finally:
            self._files.delete(self._path, True)

    def _create_new(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []
