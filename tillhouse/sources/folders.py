"""Read and write small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, using Spark's paths and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, as used in `_metadata.file_path`."""
        return self._system.makeQualified(self._path).toUri().toString()

    def names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def sizes(self) -> dict[str, int]:
        """Return a mapping of file name to size in bytes."""
        statuses = self._system.listStatus(self._path)
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def read(self, name: str) -> Any:
        stream = self._system.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, name: str, document: Any) -> None:
        self.add_file(name, json.dumps(document).encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Write a new file atomically, without overwriting an existing one."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"another writer has already stored {self.uri()}/{name}"
            )

    def rename(self, name: str, new_name: str) -> None:
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.uri()}")

    def _child(self, name: str) -> Any:
        return self._hadoop.Path(self._path, name)
