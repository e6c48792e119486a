"""Small metadata files, accessed through the Hadoop file systems configured for Spark."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same journal entry."""


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's immediate children."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in this folder as a file or subfolder."""
        return self._system.exists(self._new_path(self._path, name))

    def holds_file(self, name: str) -> bool:
        """Return whether ``name`` is a regular file in this folder."""
        return self._system.isFile(self._new_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_path = self._new_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise ConcurrentWriteError(
                f"{self._path.toString()}/{name} was written by someone else"
            )


class TemporaryFolder(Folder):
    """A uniquely named folder, created under ``parent`` and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


class Journal:
    """A log of JSON entries numbered consecutively from 1. The latest is the current state."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty."""
        # Use binary search, since a stream adds an entry per batch and listing them gets slow.
        low, high = 0, 1
        while self._folder.holds(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.holds(self._name(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, number: int) -> dict[str, Any]:
        """Read the entry with the given number."""
        return json.loads(self._folder.read_text(self._name(number)))

    def write(self, number: int, entry: dict[str, Any]) -> None:
        """Write an entry, raising :class:`ConcurrentWriteError` if its number already exists."""
        self._folder.publish_text(self._name(number), json.dumps(entry, indent=1))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
