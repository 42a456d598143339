"""Metadata file I/O and folder listings on any file system that Spark is configured for."""

import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileStats(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to it. No method deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def _at(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._at(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob, without fetching the others from the JVM."""
        entries = self._files.globStatus(self._at(pattern))
        return entries[-1].getPath().getName() if entries else None

    def footprint(self, name: str = "") -> FileStats:
        summary = self._files.getContentSummary(self._at(name))
        return FileStats(summary.getFileCount(), summary.getLength())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists or the rename fails."""
        target = self._at(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._at(old_name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")
