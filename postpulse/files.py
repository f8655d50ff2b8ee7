"""Helpers for small files and directories on any Hadoop file system (HDFS, object store, local)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A Hadoop file system path. Use `path / "name"` for a child and `str()` for the path string."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._path).getLength()

    def data_file_sizes(self) -> Iterator[int]:
        """Lazily yield the size in bytes of each data file at or below this path."""
        entries = self._system.listFiles(self._path, True)
        while entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")):
                yield entry.getLen()

    def move_to(self, target: HadoopPath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist.

        Concurrent write conflicts are detected only if rename fails on an existing destination,
        as it does on HDFS. On an object store, use a single writer process per table.
        """
        temp_path = HadoopPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path._path, self._path):
            raise FileExistsError(self._text)


class ManagedDirectory(HadoopPath):
    """A directory with a generated unique name, making it the only kind of path safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._path, True)


class CommitLog:
    """A log of small JSON files versioned sequentially from 1. The latest holds the current state."""

    def __init__(self, log_dir: HadoopPath):
        self._folder = log_dir
        self._known = 0

    def newest(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Versions are contiguous, so an exponential search avoids listing the directory.
        """
        version, step = self._known, 1
        while step:
            if self._entry(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = version
        return version

    def read(self, version: int) -> Any:
        return json.loads(self._entry(version).read_text())

    def write(self, version: int, content: Any) -> None:
        """Commit `version`, which must be the next one. Fail if another writer has committed it."""
        self._entry(version).publish_text(json.dumps(content))

    def _entry(self, version: int) -> HadoopPath:
        return self._folder / f"{version}.json"
