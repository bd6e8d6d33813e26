"""Incremental ingestion: append each landed file to its table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.loading import (
    loaded_file_records,
    loaded_files,
    quarantine_table,
)
from tillroll.sources.landing import Landing, extract_records, with_file_name
from tillroll.sources.records import (
    parse_valid_records,
    get_rejected_records,
    validated,
)
from tillroll.sources.schemas import TableSchema
from tillroll.sources.workspace import Workspace
from tillroll.streaming import runner
from tillroll.streaming.appends import append_with_compaction


def ingest_files(
    landing: Landing,
    workspace: Workspace,
    table_schema: TableSchema,
    before_append: runner.BatchWriter | None = None,
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid records from newly landed files to the workspace table and quarantine invalid ones.

    The checkpoint records which files belong to each batch, so an interrupted batch is replayed exactly. Files
    already loaded by another run, such as a full load, are skipped. ``before_append`` is called with each batch of
    valid records before the append, so it can update derived tables.
    """
    target = workspace.table_for(table_schema)
    quarantine = quarantine_table(workspace)
    load_log = loaded_files(workspace)

    def load_batch(lines_df: DataFrame, run_id: str) -> None:
        files_df = with_file_name(lines_df.select("path").distinct())
        if load_log.exists():
            loaded_df = load_log.read({table_schema.name}).filter(col("run") != run_id)
            loaded_paths = [
                row.path
                for row in files_df.join(loaded_df, "path", "left_semi").collect()
            ]  # This batch only
            lines_df, files_df = (
                df.filter(~col("path").isin(loaded_paths))
                for df in (lines_df, files_df)
            )
        with validated(
            extract_records(lines_df).drop("file_name"), table_schema
        ) as validated_df:
            valid_df = parse_valid_records(validated_df, table_schema)
            if before_append is not None:
                before_append(valid_df, run_id)
            target.append_once(valid_df, run_id)
            quarantine.append_once(
                get_rejected_records(with_file_name(validated_df), table_schema), run_id
            )
        append_with_compaction(
            load_log,
            loaded_file_records(files_df, table_schema, run_id),
            {table_schema.name},
            run_id,
        )

    checkpoint_dir = workspace.path("checkpoints", f"ingest_{table_schema.name}")
    return runner.start(
        landing.line_stream(table_schema, files_per_batch),
        load_batch,
        checkpoint_dir,
        trigger_interval,
    )
