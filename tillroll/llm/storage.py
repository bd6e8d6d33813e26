"""Materialise intermediate results to the session's shared storage, so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.workspace import shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows may be megabytes wide, so the writer must check its buffer size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}

_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_original_cleanup_settings: dict[SparkSession, str] = {}


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete a query's shuffle files as soon as it finishes. This never affects results.

    The setting is session-wide, so it is reference-counted: the first concurrent job enables it and the last restores it.
    """
    with _lock:
        if not _active_writers[spark]:
            _original_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_CONF, _original_cleanup_settings.pop(spark)
                )


def _materialize(df: DataFrame, base_dir: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{base_dir}/table-{uuid.uuid4().hex}"
    with freeing_shuffles(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table and let Spark clean up the upstream shuffle files.

    The returned DataFrame reads from that table, so the library cannot know when it is safe to delete. The owner of the
    checkpoint directory must remove its ``table-*`` directories after the application ends, for example with a storage
    lifecycle rule.
    """
    return _materialize(df, shared_folder(df.sparkSession))


class ScratchDirectory:
    """Temporary directory for one operator's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._folder = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *error) -> None:
        path = self._context._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._context._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` like `store`, except that the result is only readable until the ``with`` block exits."""
        return _materialize(df, self._folder)
