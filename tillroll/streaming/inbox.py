"""Streaming input from a directory that receives Parquet files for a single table."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.changes import Source
from tillroll.sources.files import Folder, generate_temp_name
from tillroll.sources.schemas import TableSchema
from tillroll.sources.workspace import Workspace

BACKFILL_BATCHES = 3
POLL_SECONDS = 60

_COPY_PREFIX = "_copy-"
_PARTS_FILE = "_parts.json"
_MIN_FILES_PER_STEP = (
    4  # Keeps batches evenly sized and lets multiple tasks read each one
)


class SourceChangedError(RuntimeError):
    """Raised when an append-only stream's source has updated or deleted rows, or is not the original source."""

    def __init__(self, reason: str):
        super().__init__(
            f"{reason}; use a new work_dir, or a job that follows such changes, like follow_sales_table"
        )


class Inbox:
    def __init__(self, spark: SparkSession, path: str, layout: TableSchema):
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, path)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the inbox as a stream with the declared schema. Each file is processed once, regardless of age."""
        reader = self.spark.readStream.schema(self.layout.schema).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.folder.path)

    def copy_new(self, source: Source, num_batches: int) -> Iterator[int]:
        """Copy new rows from ``source`` to the inbox in ``num_batches`` batches, yielding each batch's file count.

        Rows are staged once, with a manifest of their source parts. A restart publishes the remaining staged files.
        """
        staging_dirs = [
            name for name in self.folder.names() if name.startswith(_COPY_PREFIX)
        ]
        copied_parts = (
            json.loads(self.folder.read_text(f"{staging_dirs[-1]}/{_PARTS_FILE}"))
            if staging_dirs
            else None
        )
        if copied_parts is None or source.parts != set(copied_parts):
            new_df = (
                source.rows
                if copied_parts is None
                else self._news(source, staging_dirs[-1], copied_parts)
            )
            temp_dir = generate_temp_name()
            rows_per_file = math.ceil(
                new_df.count() / num_batches / _MIN_FILES_PER_STEP
            )
            new_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{self.folder.path}/{temp_dir}"
            )
            self.folder.publish_text(
                f"{temp_dir}/{_PARTS_FILE}", json.dumps(sorted(source.parts))
            )
            staging_dirs.append(f"{_COPY_PREFIX}{len(staging_dirs) + 1:09d}")
            self.folder.publish(temp_dir, staging_dirs[-1])
        yield from self._deliver(staging_dirs[-1], num_batches)

    def _deliver(self, staging_dir: str, num_batches: int) -> Iterator[int]:
        pending = [
            name for name in self.folder.names(staging_dir) if name.endswith(".parquet")
        ]
        for i in range(num_batches):
            batch_files = pending[
                i * len(pending) // num_batches : (i + 1) * len(pending) // num_batches
            ]
            for name in batch_files:
                self.folder.publish(f"{staging_dir}/{name}", name)
            yield len(batch_files)

    def _news(
        self, source: Source, last_staging_dir: str, copied_parts: list[str]
    ) -> DataFrame:
        """Return new rows: the added parts if the source was only appended to, otherwise a row-level diff."""
        sum(self._deliver(last_staging_dir, 1))
        if source.only_adds_to(copied_parts):
            return source.read(source.parts - set(copied_parts)).drop("part")
        inbox_df = self.spark.read.schema(self.layout.schema).parquet(self.folder.path)
        source_df = source.rows.select(self.layout.columns)
        if not inbox_df.exceptAll(source_df).isEmpty():
            raise SourceChangedError(
                f"rows of {self.layout.name} that were already streamed have changed or gone"
            )
        return source_df.exceptAll(inbox_df)


class StreamInput:
    """Input for the workspace stream ``name``, fixed for the lifetime of its checkpoint.

    Reads ``inbox_dir`` if given, otherwise the table in ``data_dir``. A Parquet directory is streamed in place,
    regardless of file count. A single file or a stored table is copied to an inbox, first in full, then incrementally.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        data_dir: str,
        layout: TableSchema,
        inbox_dir: str | None = None,
    ):
        spark = workspace.spark
        self.checkpoint_dir = workspace.path("checkpoints", name)
        self._source = lambda: Source(spark, data_dir, layout)
        self._notes = Folder(spark, workspace.path("inputs", name))
        self._is_given = inbox_dir is not None
        copy_path = Folder(spark, workspace.path("inbox", layout.name)).absolute()
        previous_path = self._last_note().get("path")
        table_folder = Folder(spark, f"{data_dir}/{layout.name}.parquet")
        if inbox_dir is not None:
            path = Folder(spark, inbox_dir).absolute()
        else:
            path = (
                table_folder.absolute()
                if previous_path != copy_path and table_folder.is_folder()
                else copy_path
            )
        if previous_path not in (None, path):
            raise SourceChangedError(
                f"the stream {name} has so far read {previous_path}, not {path}"
            )
        self._inbox = Inbox(spark, path, layout)
        self._is_copy = path == copy_path
        if previous_path is None:
            self._note([])

    def _last_note(self) -> dict:
        manifest_files = [
            name for name in self._notes.names() if name.endswith(".json")
        ]
        return (
            json.loads(self._notes.read_text(manifest_files[-1]))
            if manifest_files
            else {}
        )

    def _note(self, parts: list[str]) -> None:
        manifest = {"path": self._inbox.folder.path, "parts": parts}
        self._notes.publish_text(
            f"{len(self._notes.names()) + 1:09d}.json", json.dumps(manifest)
        )

    def deliveries(self) -> Iterator[int]:
        """Make new data available to the stream, yielding a suggested file limit per batch (0 means no limit)."""
        if self._is_given:
            yield 0
        elif self._is_copy:
            yield from self._inbox.copy_new(self._source(), BACKFILL_BATCHES)
        else:
            source = self._source()
            previous_parts = self._last_note()["parts"]
            if not source.only_adds_to(previous_parts):
                raise SourceChangedError(
                    f"files of {source.layout.name} that were already streamed have changed or gone"
                )
            if num_new_parts := len(source.parts) - len(previous_parts):
                self._note(sorted(source.parts))
            yield num_new_parts // BACKFILL_BATCHES

    def stream(self, files_per_batch: int = 0) -> DataFrame:
        return self._inbox.stream(files_per_batch)

    def run(self, start: Callable[[DataFrame, str], StreamingQuery]) -> None:
        """Call ``start(stream, checkpoint_dir)`` and poll the source for new data until the query terminates."""
        query = start(self.stream(max(self.deliveries())), self.checkpoint_dir)
        try:
            while not query.awaitTermination(POLL_SECONDS):
                max(self.deliveries())
        finally:
            query.stop()
