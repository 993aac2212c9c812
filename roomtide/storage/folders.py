"""Hadoop file system helpers and a file-backed store for small metadata records."""

import json
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use on any executor."""
        fs, path = hadoop_path(self.spark, self.path)
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = hadoop_path(self.spark, self.path)
        return fs.exists(path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = hadoop_path(self.spark, self.path)
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path does not exist."""
        fs, path = hadoop_path(self.spark, self.path)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def data_names(self) -> list[str]:
        """Return the entry names, excluding the marker and checksum files that readers ignore."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        fs, path = hadoop_path(self.spark, self.path)
        return fs.getContentSummary(path).getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename this directory or file to ``target``, which must not exist."""
        fs, path = hadoop_path(self.spark, self.path)
        _, target_path = hadoop_path(self.spark, target.path)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")


@dataclass(frozen=True)
class Ledger:
    """A key-value store of small JSON records that track job progress.

    Records are immutable and written atomically, so a job interrupted at any point can
    determine which steps it completed.
    """

    folder: Folder

    def keys(self) -> list[str]:
        """Return all record keys in sorted order."""
        files = [name for name in self.folder.names() if name.endswith(".json")]
        return [unquote(name.removesuffix(".json")) for name in files]

    def _entry(self, key: str) -> Folder:
        return self.folder / f"{quote(key, safe='')}.json"

    def _file(self, key: str) -> tuple[JavaObject, JavaObject]:
        return hadoop_path(self.folder.spark, self._entry(key).path)

    def get(self, key: str) -> dict[str, Any] | None:
        """Return the record for ``key``, or None if it does not exist."""
        fs, path = self._file(key)
        if not fs.exists(path):
            return None
        try:
            stream = fs.open(path)
        except Py4JJavaError:
            # Another table's writer may have moved the record since the existence check.
            if fs.exists(path):
                raise
            return None
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def put(self, key: str, record: dict[str, Any]) -> None:
        """Atomically write a record under ``key``, which must not already exist."""
        fs, path = self._file(key)
        if fs.exists(path):
            raise FileExistsError(f"{self.folder.path} already has a record {key}")
        _, temp_path = hadoop_path(
            self.folder.spark, (self.folder / f"{uuid4().hex}.draft").path
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not store the record {key} in {self.folder.path}")

    def hand_over(self, key: str, target: "Ledger") -> None:
        """Move a record to another ledger."""
        self._entry(key).move_to(target._entry(key))

    def append(self, record: dict[str, Any]) -> None:
        """Write a record under the next sequential key."""
        self.put(f"{len(self.keys()) + 1:010d}", record)

    def records(self) -> list[dict[str, Any]]:
        """Return all records in key order."""
        return [self.get(key) for key in self.keys()]

    def last(self) -> dict[str, Any] | None:
        """Return the last appended record, or None if the ledger is empty."""
        keys = self.keys()
        return self.get(keys[-1]) if keys else None
