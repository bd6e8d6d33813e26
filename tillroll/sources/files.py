"""File system operations missing from the DataFrame API, for any storage the Spark session can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Its methods never delete or overwrite data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._as_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._entry("")).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def is_folder(self) -> bool:
        return self.has("") and self._fs.getFileStatus(self._entry("")).isDirectory()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(subfolder))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename a completed file or directory to ``name``, so that readers never see partial output."""
        target_path = self._entry(name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._entry(temp_name), target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def publish_text(self, name: str, text: str) -> None:
        temp_name = generate_temp_name()
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_name, name)


def generate_temp_name() -> str:
    """Return a unique temporary name that Spark's file sources ignore."""
    return f"_draft-{uuid.uuid4().hex}"
