"""Upsert incoming batches into stored tables by primary key, so redelivered records do not create duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    concat_ws,
    explode,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from tillroll.functions import measures as M
from tillroll.operators.loading import replace_quarantined_records
from tillroll.session import run_in_parallel, create_small_df
from tillroll.sources.keyed_files import build_key_pushdown_filter
from tillroll.sources.landing import Landing, feeds
from tillroll.sources.records import (
    parse_valid_records,
    get_rejected_records,
    validated,
)
from tillroll.sources.schemas import BASE_TABLES, TableSchema
from tillroll.sources.table import Table
from tillroll.sources.workspace import Workspace, checkpoint

_SOURCE_POSITION_COLUMNS = ["file_name", "line_number"]


def delivery_id(staged_lines: DataFrame) -> str:
    """Compute a content-based batch ID, used to detect repeated merges."""
    line_count, digest = staged_lines.agg(
        M.rows(), F.hex(bit_xor(xxhash64(*_SOURCE_POSITION_COLUMNS, "line_text")))
    ).first()
    return f"{line_count}-{digest or 0}"


class MergeBatch:
    """An incoming batch for one table: its ``rejects`` and the last valid record per key, by file name and line."""

    def __init__(self, staged_lines: DataFrame, schema: TableSchema, table: Table):
        self.layout = schema
        self.table = table
        self._key = list(schema.primary_key)
        is_record = (
            feeds(schema) & (col("line_number") != 1) & (trim("line_text") != "")
        )
        with validated(staged_lines.filter(is_record), schema) as validated_records:
            self.rejects = checkpoint(get_rejected_records(validated_records, schema))
            latest_record = F.max(
                struct(*_SOURCE_POSITION_COLUMNS, *schema.columns)
            ).alias("last")
            latest_per_key = (
                parse_valid_records(validated_records, schema, _SOURCE_POSITION_COLUMNS)
                .groupBy(self._key)
                .agg(latest_record, M.rows().alias("record_count"))
            )
            self._winners = checkpoint(latest_per_key.select("last.*", "record_count"))
        self._replaced = checkpoint(self.stored_with_its_keys())

    def stored_with_its_keys(self) -> DataFrame:
        """Return the existing rows that match the batch's keys, skipping row groups that cannot contain a match."""
        existing_rows = self.table.read().select(self.layout.columns)
        if self._key[0] in self.layout.lookup_keys:
            existing_rows = existing_rows.filter(
                build_key_pushdown_filter(self._winners, self._key[0])
            )
        return existing_rows.join(self._winners, self._key, "left_semi").select(
            self.layout.columns
        )

    def report(self) -> DataFrame:
        """Return one row per key with its merge ``action``: ``inserted``, ``unchanged`` or ``updated``."""
        row_struct = struct(*self.layout.columns)
        existing_rows = self._replaced.groupBy(self._key).agg(
            F.max(row_struct).alias("stored")
        )
        action = when(col("stored").isNull(), "inserted").when(
            col("stored") == row_struct, "unchanged"
        )
        return self._winners.join(existing_rows, self._key, "left").select(
            lit(self.layout.name).alias("table_name"),
            *_SOURCE_POSITION_COLUMNS,
            concat_ws(",", *(col(name).cast("string") for name in self._key)).alias(
                "record_key"
            ),
            "record_count",
            action.otherwise("updated").alias("action"),
        )

    def apply(self) -> None:
        """Upsert the deduplicated records, replacing all rows with matching keys, even in other date partitions."""
        updates = self._winners.select(self.layout.columns)
        if updates.isEmpty():
            return
        if self.table.partition_by:
            self.table.upsert(updates, self._key, changed=updates.union(self._replaced))
        else:
            unmatched_rows = self.table.read().join(updates, self._key, "left_anti")
            self.table.replace(
                unmatched_rows.unionByName(updates, allowMissingColumns=True)
            )


def merge_lines(
    staged_lines: DataFrame,
    workspace: Workspace,
    data_dir: str,
    schemas: Sequence[TableSchema] = BASE_TABLES,
) -> DataFrame:
    """Merge a batch into the working tables in ``schemas`` order, quarantine its rejects, and return a merge report.

    The report is persisted before any table changes, so rerunning the same batch returns the same report.
    """

    def prepare_batch(schema: TableSchema) -> MergeBatch:
        return MergeBatch(
            staged_lines, schema, workspace.working_copy(data_dir, schema)
        )

    report_table = workspace.table(f"merge_reports/{delivery_id(staged_lines)}")
    batches = run_in_parallel(workspace.spark, prepare_batch, schemas)
    if not report_table.exists():
        report_table.replace(
            reduce(DataFrame.union, (batch.report() for batch in batches))
        )
    rejects = reduce(DataFrame.union, (batch.rejects for batch in batches))
    replace_quarantined_records(
        workspace, rejects, staged_lines.select("file_name").distinct()
    )
    for batch in batches:
        batch.apply()
    return report_table.read()


def merge_landed(
    landing: Landing,
    workspace: Workspace,
    data_dir: str,
    schemas: Sequence[TableSchema] = BASE_TABLES,
) -> int:
    """Run `merge_lines` on files that have landed since the last call, and return the cumulative merged file count.

    When a file arrives out of order, files for the same table whose names sort later are reprocessed with it. The last
    record by file name therefore takes precedence regardless of arrival order, and in-order files are read only once.
    """
    merged_files = workspace.table("merged_files")
    if not merged_files.exists():
        merged_files.replace(
            create_small_df(workspace.spark, [], "table_name string, path string")
        )
    target_tables = array_compact(
        array(*(when(feeds(schema), schema.name) for schema in schemas))
    )
    landed_files = checkpoint(
        landing.files().withColumn("table_name", explode(target_tables))
    )
    new_files = checkpoint(
        landed_files.join(merged_files.read(), ["table_name", "path"], "left_anti")
    )
    first_new_files = new_files.groupBy("table_name").agg(
        F.min("file_name").alias("first_new")
    )
    files_to_merge = (
        landed_files.join(first_new_files, "table_name")
        .filter(col("file_name") >= col("first_new"))
        .collect()
    )
    if files_to_merge:
        affected_schemas = [
            schema
            for schema in schemas
            if schema.name in {row.table_name for row in files_to_merge}
        ]
        merge_lines(
            landing.numbered_lines(sorted({row.path for row in files_to_merge})),
            workspace,
            data_dir,
            affected_schemas,
        )
        merged_files.append(new_files)
    return (
        merged_files.read()
        .filter(col("table_name").isin([schema.name for schema in schemas]))
        .count()
    )
