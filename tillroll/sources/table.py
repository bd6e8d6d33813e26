"""Parquet tables with atomic commits that stay consistent when a job is interrupted or retried.

Spark's built-in overwrite deletes the old files before the new ones exist, and its append duplicates rows on a retry.
Here, every change is a plain Parquet write to a new directory. A small JSON commit file, published last, lists the
table's directories and the runs that produced them. Files are never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from tillroll.sources.files import Folder
from tillroll.sources.keyed_files import NO_LOOKUP_KEYS, LookupKeys
from tillroll.sources.watchers import notify_watchers

_COMMITS_DIR = "_commits"


@dataclass(frozen=True)
class _Commit:
    revision: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    runs: Sequence[str] = ()
    source: str | None = None  # external Parquet data that the table was cloned from
    superseded: Sequence[str] = ()  # partitions that are no longer read from the source
    partition_by: str | None = None


class Table:
    """A versioned table. ``partition_by`` is a column name or SQL expression that is never null, fixed at creation.

    A write can record ``run_ids`` as idempotency keys, so that a job can detect a retry. For run IDs of the form
    ``series/step``, such as the micro-batches of a stream, only the latest in each series is retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        keyed: LookupKeys = NO_LOOKUP_KEYS,
    ):
        self.spark = spark
        self.keyed = keyed
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._last_seen = len(self._folder.names(_COMMITS_DIR))
        commit = self._commit()
        self.partition_by = commit.partition_by if commit.revision else partition_by

    def revision(self) -> int:
        """Return the current revision, which is the number of commits so far."""
        while self._folder.has(_commit_file(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def exists(self) -> bool:
        return self.revision() > 0

    def runs(self) -> set[str]:
        return set(self._commit().runs)

    def contents(self) -> tuple[Sequence[str], str | None, Sequence[str]]:
        """Return the table's data directories, its external source path and the superseded source partitions."""
        commit = self._commit()
        return commit.folders, commit.source, commit.superseded

    def partition(self) -> Column:
        """Return the partition value as a string column."""
        if self.partition_by is None:
            raise ValueError(f"{self.path} is not partitioned")
        return expr(self.partition_by).cast("string")

    def partitions_of(self, rows: DataFrame) -> set[str]:
        return {row[0] for row in rows.select(self.partition()).distinct().collect()}

    def read(
        self, partitions: Collection[str] | None = None, since: int = 0
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions`` or to data written after revision ``since``."""
        commit = self._commit()
        base_commit = self._commit(since)
        if not commit.revision:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(commit.schema)
        folders = set(commit.folders) - set(base_commit.folders)
        if partitions is not None:
            folders = {
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            }
        rows = self._scan(schema, sorted(folders))
        if commit.source is None or commit.source == base_commit.source:
            return rows
        source_df = self.spark.read.schema(schema).parquet(commit.source)
        if commit.superseded:
            source_df = source_df.filter(
                ~self.partition().isin(list(commit.superseded))
            )
        if partitions is not None:
            source_df = source_df.filter(self.partition().isin(list(partitions)))
        return rows.unionByName(source_df)

    def start_from(self, source: str | None, schema: StructType) -> Table:
        """Initialize the table as empty or as a shallow clone of existing Parquet data. The source is never modified."""
        source = source and Folder(self.spark, source).absolute()
        return self._publish(
            _Commit(self.revision(), schema.jsonValue(), source=source)
        )

    def replace(
        self, rows: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> Table:
        """Create or replace the whole table. ``verify`` receives the written rows and may raise to abort the commit."""
        commit = _Commit(self.revision(), rows.schema.jsonValue(), self._write(rows))
        if verify is not None:
            verify(self._scan(rows.schema, commit.folders))
        return self._publish(commit)

    def append(self, rows: DataFrame, run_ids: Iterable[str] = ()) -> Table:
        return self.replace_partitions(rows, (), run_ids)

    def append_once(self, rows: DataFrame, run_id: str) -> Table:
        """Append ``rows`` unless ``run_id`` has already been committed."""
        return self if run_id in self.runs() else self.append(rows, [run_id])

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], run_ids: Iterable[str] = ()
    ) -> Table:
        """Drop ``partitions`` and append ``rows`` in a single commit."""
        commit = self._commit()
        schema = StructType.fromJson(commit.schema) if commit.revision else rows.schema
        retained_folders = [
            folder
            for folder in commit.folders
            if _parse_partition_value(folder) not in partitions
        ]
        new_folders = self._write(rows.select(schema.names).to(schema.toNullable()))
        superseded = sorted({*commit.superseded, *partitions}) if commit.source else ()
        run_ids = list(
            {
                run_id.partition("/")[0]: run_id for run_id in (*commit.runs, *run_ids)
            }.values()
        )
        return self._publish(
            replace(
                commit,
                schema=schema.jsonValue(),
                folders=retained_folders + new_folders,
                runs=run_ids,
                superseded=superseded,
            )
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], changed: DataFrame | None = None
    ) -> Table:
        """Upsert ``rows`` by ``keys``, rewriting only the affected partitions.

        If some keys were deleted, pass all keys to replace as ``changed``. It is evaluated more than once.
        """
        if not self.exists():
            return self.replace(rows)
        changed = rows if changed is None else changed
        affected_partitions = self.partitions_of(changed)
        changed_keys = changed.select(struct(*keys).alias("replaced_key"))
        unchanged_df = self.read(affected_partitions).join(
            changed_keys, struct(*keys) == col("replaced_key"), "left_anti"
        )
        return self.replace_partitions(
            unchanged_df.unionByName(rows), affected_partitions
        )

    def compact(self) -> Table:
        """Compact many small appends by rewriting the table as one directory per partition."""
        commit = self._commit()
        return self._publish(
            _Commit(
                commit.revision, commit.schema, self._write(self.read()), commit.runs
            )
        )

    def unused_folders(self) -> list[str]:
        """List directories that the current commit does not reference. They can be deleted while no job is running."""
        write_dirs = [
            name for name in self._folder.names() if name.startswith("write=")
        ]
        all_folders = {
            folder
            for write_dir in write_dirs
            for folder in self._partition_folders(write_dir) or [write_dir]
        }
        return sorted(
            f"{self.path}/{folder}"
            for folder in all_folders - set(self._commit().folders)
        )

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(write_dir)
            if "=" in name
        ]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        if self.partition_by is None:
            self.keyed.writer(rows).parquet(f"{self.path}/{write_dir}")
            return [write_dir]
        partition_column = self.partition_by
        if partition_column not in rows.columns:
            partition_column = "part"
            rows = rows.withColumn("part", self.partition())
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        self.keyed.writer(
            rows.hint("rebalance", partition_column), partition_column
        ).parquet(f"{self.path}/{write_dir}")
        return self._partition_folders(write_dir)

    def _commit(self, revision: int | None = None) -> _Commit:
        revision = self.revision() if revision is None else revision
        return (
            _Commit(**json.loads(self._folder.read_text(_commit_file(revision))))
            if revision
            else _Commit()
        )

    def _publish(self, changed: _Commit) -> Table:
        """Commit ``changed`` as the revision after its base revision. Fails if the new revision already exists."""
        commit = replace(
            changed, revision=changed.revision + 1, partition_by=self.partition_by
        )
        self._folder.publish_text(
            _commit_file(commit.revision), json.dumps(asdict(commit))
        )
        notify_watchers(self._folder)
        return self


def _commit_file(revision: int) -> str:
    return f"{_COMMITS_DIR}/{revision:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
