"""Paths on any file system that Spark can access: local, HDFS or an object store."""

from __future__ import annotations

import json
import os
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path)
        self._handles: tuple[Any, Any] | None = None

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self) -> tuple[Any, Any]:
        """Return the underlying Hadoop ``FileSystem`` and ``Path`` objects."""
        if self._handles is None:
            path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
            self._handles = (
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
                path,
            )
        return self._handles

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.hadoop()
        return fs.isFile(path)

    def size(self) -> int:
        fs, path = self.hadoop()
        return fs.getFileStatus(path).getLen()

    def first_file(self) -> Location | None:
        """Return this file, or any data file under this directory, without a full listing."""
        if self.is_file():
            return self
        fs, path = self.hadoop()
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            is_ignored = name.startswith(("_", ".")) or (
                entry.isFile() and entry.getLen() == 0
            )
            if not is_ignored and (data_file := (self / name).first_file()):
                return data_file
        return None

    def children(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def move_to(self, destination: Location) -> None:
        fs, path = self.hadoop()
        _, new_path = destination.hadoop()
        fs.mkdirs(new_path.getParent())
        if fs.exists(new_path) or not fs.rename(path, new_path):
            raise OSError(f"could not move {self.path} to {destination.path}")

    def delete(self) -> None:
        """Recursively delete a working directory. Only use on one the caller created in this run."""
        fs, path = self.hadoop()
        fs.delete(path, True)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def create_text(self, content: str) -> None:
        """Create a small file."""
        fs, path = self.hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a small JSON file via a temporary file, so readers never see a partial write."""
        temp_path = Location(self.spark, f"{self.path}.pending")
        temp_path.create_text(json.dumps(content))
        temp_path.move_to(self)
