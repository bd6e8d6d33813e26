"""Full loads: create or replace typed tables from all files in the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit

from tillroll.functions import measures as M
from tillroll.operators.quality import row_counts
from tillroll.session import run_in_parallel
from tillroll.sources.landing import (
    Landing,
    delivered_file_key,
    feeds,
    extract_records,
    with_file_name,
)
from tillroll.sources.records import (
    parse_valid_records,
    get_rejected_records,
    validated,
)
from tillroll.sources.schemas import BASE_TABLES, TableSchema
from tillroll.sources.table import Table
from tillroll.sources.workspace import Workspace


def quarantine_table(workspace: Workspace) -> Table:
    """Return the quarantine table, which holds the rejected records for all tables."""
    return workspace.table("load_rejects", partition_by="table_name")


def loaded_files(workspace: Workspace) -> Table:
    """Return the table that tracks the files loaded into each table: ``(table_name, file_name, path, run)``."""
    return workspace.table("loaded_files", partition_by="table_name")


def loaded_file_records(
    files: DataFrame, schema: TableSchema, run_id: str
) -> DataFrame:
    """Build the `loaded_files` rows for the given files."""
    return files.select(
        lit(schema.name).alias("table_name"),
        "file_name",
        "path",
        lit(run_id).alias("run"),
    )


def find_rejects(
    landing: Landing, schemas: Sequence[TableSchema] = BASE_TABLES
) -> DataFrame:
    """Return every landed record that a load would reject, with its table, file and rejection reason."""
    return reduce(
        DataFrame.union,
        (
            get_rejected_records(extract_records(landing.lines(schema)), schema)
            for schema in schemas
        ),
    )


def replace_quarantined_records(
    workspace: Workspace, rejects: DataFrame, processed_files: DataFrame
) -> DataFrame:
    """Replace the quarantined records for ``processed_files`` with ``rejects``, and return all quarantined records."""
    table = quarantine_table(workspace)
    if not table.exists():
        return table.replace(rejects).read()
    retained_rejects = table.read().join(
        processed_files.select("file_name"), "file_name", "left_anti"
    )
    return table.replace_partitions(
        retained_rejects.unionByName(rejects), {schema.name for schema in BASE_TABLES}
    ).read()


def load_tables(
    landing: Landing, workspace: Workspace, schemas: Sequence[TableSchema] = BASE_TABLES
) -> None:
    """Create or replace the tables from their landed files, quarantining invalid records instead of failing.

    No files may land while this runs; use the incremental load for continuously arriving files.
    """

    def load_table(schema: TableSchema) -> DataFrame:
        validated_records = cache_stack.enter_context(
            validated(extract_records(landing.lines(schema)).drop("file_name"), schema)
        )
        workspace.table_for(schema).replace(
            parse_valid_records(validated_records, schema)
        )
        return get_rejected_records(with_file_name(validated_records), schema)

    landed_files = landing.files()
    table_names = {schema.name for schema in schemas}
    file_records = reduce(
        DataFrame.union,
        (
            loaded_file_records(landed_files.filter(feeds(schema)), schema, "full load")
            for schema in schemas
        ),
    )
    with ExitStack() as cache_stack:
        rejects = reduce(
            DataFrame.union, run_in_parallel(landing.spark, load_table, schemas)
        )
        quarantine_table(workspace).replace_partitions(rejects, table_names)
    loaded_files(workspace).replace_partitions(file_records, table_names)


def load_report(
    landing: Landing, workspace: Workspace, schemas: Sequence[TableSchema] = BASE_TABLES
) -> DataFrame:
    """Report the file, stored row and quarantined record counts per table after `load_tables` has run."""
    table_names = [schema.name for schema in schemas]
    landed_files = landing.files().select("file_name", delivered_file_key()).distinct()
    file_counts = landed_files.agg(
        *(count_if(feeds(schema)).alias(schema.name) for schema in schemas)
    )
    reject_counts = (
        quarantine_table(workspace)
        .read()
        .groupBy("table_name")
        .agg(M.rows().alias("rejected_count"))
    )
    return (
        file_counts.unpivot([], table_names, "table_name", "file_count")
        .join(
            row_counts({name: workspace.table(name).read() for name in table_names}),
            "table_name",
        )
        .join(reject_counts, "table_name", "left")
        .fillna(0)
    )
