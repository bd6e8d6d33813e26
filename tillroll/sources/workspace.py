"""Storage locations for job outputs: tables, models, exports and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.keyed_files import NO_LOOKUP_KEYS, LookupKeys
from tillroll.sources.mart import table_path
from tillroll.sources.schemas import TableSchema
from tillroll.sources.table import Table


def shared_folder(spark: SparkSession) -> str:
    """This session's folder on the shared storage named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder; on a cluster it would be lost with its host.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so that it is not recomputed and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """A directory of job outputs. ``path`` defaults to a new directory on the session's shared storage.

    Rerunning a job on the same workspace safely resumes or repeats it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = (
            str(path).rstrip("/")
            if path
            else f"{shared_folder(spark)}/workspace-{uuid.uuid4().hex}"
        )

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        keyed: LookupKeys = NO_LOOKUP_KEYS,
    ) -> Table:
        return Table(self.spark, self.path(name), partition_by, keyed)

    def table_for(self, layout: TableSchema) -> Table:
        return self.table(
            layout.name, layout.partition_by, LookupKeys(layout.lookup_keys)
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return its stored rows."""
        return self.table(name).replace(df).read()

    def working_copy(
        self, data_dir: str, layout: TableSchema, missing_ok: bool = False
    ) -> Table:
        """Get or create this workspace's copy of an input table. With ``missing_ok``, a missing input starts empty.

        Plain Parquet is shallow-cloned: files are shared until their rows change, so no data is copied up front.
        """
        table = self.table_for(layout)
        if table.exists():
            return table
        if source_path := table_path(self.spark, data_dir, layout):
            return table.start_from(source_path, layout.schema)
        source_table = Table(self.spark, f"{data_dir}/{layout.name}")
        if missing_ok and not source_table.exists():
            return table.start_from(None, layout.schema)
        return table.replace(source_table.read())
