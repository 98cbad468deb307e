"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __contains__(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._child(name))

    def absolute_location(self) -> str:
        """Return the fully qualified URI, which resolves identically in any session."""
        return self._files.makeQualified(self._path).toString()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob, or None if none match."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_pending-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(
                f"{self.location}/{name} was created by another writer"
            )

    def make_temporary_folder(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = self._make_unique_folder()
        self._files.deleteOnExit(self._child(name))
        return f"{self.location}/{name}"

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = self._make_unique_folder()
        try:
            yield f"{self.location}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def _make_unique_folder(self) -> str:
        name = f"studyloom-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        return name

    def _child(self, name: str):
        return self._make_path(self._path, name)
