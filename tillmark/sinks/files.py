"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder that stores small JSON metadata records alongside Spark output. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the folder's entry names in sorted order, excluding hidden entries."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._file_system.getContentSummary(self._entry(name)).getLength()

    def read_record(self, name: str) -> dict:
        stream = self._file_system.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_record(self, name: str, record: dict) -> None:
        """Write a JSON record atomically. The target must not already exist."""
        target_path = self._entry(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._file_system.create(temp_path)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another job has already written {self.path}/{name}")
