"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._entry(f".pending-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def create_child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._create_child(prefix)
        self._system.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        child = self._create_child(prefix)
        try:
            yield child.toString()
        finally:
            self._system.delete(child, True)

    def bytes_in(self, name: str) -> int:
        return self._system.getContentSummary(self._entry(name)).getLength()

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries they have just created."""
        self._system.delete(self._entry(name), True)

    def move(self, name: str, destination: Folder) -> None:
        """Atomically move an entry to another folder on the same file system."""
        self._system.mkdirs(destination._path)
        if not self._system.rename(self._entry(name), destination._entry(name)):
            raise OSError(f"Could not move {self._entry(name).toString()}.")

    def _create_child(self, prefix: str):
        child = self._entry(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(child)
        return child

    def _entry(self, name: str):
        return self._new_path(self._path, name)
