"""Lightweight file operations using the Hadoop FileSystem API (local, HDFS, object store)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _locate(self, *parts: str):
        return self._hadoop_path("/".join([self.path, *parts]))

    def qualified(self) -> str:
        """Return the fully qualified URI, so the catalog and readers resolve the same location."""
        return self._files.makeQualified(self._locate()).toString()

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._locate())
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._locate()):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Atomically create a small file. Raises FileExistsError if it already exists."""
        temp_path = self._locate(f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class OwnedFolder(Folder):
    """A folder that the current run created and is therefore allowed to delete."""

    def remove(self) -> None:
        self._files.delete(self._locate(), True)
        self._files.cancelDeleteOnExit(self._locate())


class TemporaryFolder(OwnedFolder):
    """A new, empty folder under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/stage-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._locate())
