"""Basic file operations for any file system that Spark supports.

PySpark has no file API of its own, so this module wraps the Hadoop FileSystem API.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Never overwrites or deletes pre-existing entries."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._at("").getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._at(name))

    def names(self) -> Iterator[str]:
        """Yield the names of non-hidden entries, or nothing if the directory does not exist."""
        if self.exists():
            entry_names = (
                status.getPath().getName()
                for status in self._files.listStatus(self._at(""))
            )
            yield from (name for name in entry_names if not name.startswith((".", "_")))

    def is_empty(self) -> bool:
        """Return whether the directory is missing or has no visible entries."""
        return next(self.names(), None) is None

    def bytes_under(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes, or 0 if it is missing."""
        return (
            self._files.getContentSummary(self._at(name)).getLength()
            if self.has(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f".{name}-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._at(name), True)
