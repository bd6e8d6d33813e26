"""Micro-batch appends with automatic compaction to limit the number of directories per partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame

from tillroll.sources.table import Table

MAX_FOLDERS = 8  # per partition


def append_with_compaction(
    table: Table, rows: DataFrame, partitions: Collection[str], run_id: str
) -> None:
    """Append ``rows``, which belong to ``partitions``, unless ``run_id`` has already been committed.

    Any of these partitions that has reached `MAX_FOLDERS` is compacted into one directory in the same commit.
    """
    if run_id in table.runs():
        return
    partitions_to_compact = set()
    if table.revision() >= MAX_FOLDERS:
        folders = {
            path.rpartition("/")[0] for path in table.read(partitions).inputFiles()
        }
        folder_counts = Counter(folder.rpartition("=")[2] for folder in folders)
        partitions_to_compact = {
            partition
            for partition in partitions
            if folder_counts[partition] >= MAX_FOLDERS
        }
    if partitions_to_compact:
        existing_df = table.read(partitions_to_compact)
        rows = existing_df.union(rows.select(existing_df.columns))
    table.replace_partitions(rows, partitions_to_compact, [run_id])
