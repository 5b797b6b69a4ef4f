"""File utilities for the Hadoop-compatible file system configured on the Spark session."""

from __future__ import annotations

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def contains(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._hadoop_path(self.path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        folder = self._hadoop_path(self.path)
        if not self._files.exists(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(folder)
        )

    def size(self) -> int:
        """Return the size in bytes of all files under the folder, or 0 if it does not exist."""
        folder = self._hadoop_path(self.path)
        if not self._files.exists(folder):
            return 0
        return self._files.getContentSummary(folder).getLength()

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a new UTF-8 file."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a new file by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(self.path, f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(
            temp_path, self._hadoop_path(self.path, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


class TemporaryFolder(Folder):
    """A new, uniquely named folder, and therefore the only folder type that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")

    def dispose(self) -> None:
        """Recursively delete the folder."""
        self._files.delete(self._hadoop_path(self.path), True)


def write_new(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new folder.

    No ``_SUCCESS`` marker is needed, because readers only learn the path after the write completes.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
