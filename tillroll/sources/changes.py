"""Detect changes to an input table, from any writer, by diffing its file and directory listings."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    unix_micros,
    when,
)

from tillroll.session import create_small_df
from tillroll.sources.mart import table_path
from tillroll.sources.schemas import TableSchema
from tillroll.sources.table import Table

_EXCLUSION_PREFIX = "without "
_PENDING = "pending"  # Sentinel that never matches a source part, so its dates always count as changed


def _file_part_name() -> Column:
    modified_at = unix_micros("_metadata.file_modification_time")
    return concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_at)


def _resolve_part_names(df: DataFrame) -> DataFrame:
    """Replace the file path in ``part`` with the part name for rows read from a stored table's directories."""
    folder = regexp_extract("part", r"/(write=w\w+(/[^/]+)?)/[^/]+$", 1)
    return df.withColumn(
        "part", when(col("in_folder"), folder).otherwise(col("part"))
    ).drop("in_folder")


class Source:
    """A snapshot of an input table: its ``rows`` and the names of its immutable ``parts``.

    A part is a plain Parquet file (identified by path, size and modification time), a stored table directory, or a
    tombstone excluding a partition of a stored table's base files. Discovering parts lists files without reading them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table_schema: TableSchema):
        self.spark, self.layout = spark, table_schema
        self.plain_path = table_path(spark, data_dir, table_schema)
        self._table = Table(spark, f"{data_dir}/{table_schema.name}")
        self.parts = None
        # Retry until the listing is stable, so that rows and parts stay consistent under concurrent writes.
        while (listed_parts := self._listed()) != self.parts:
            self.parts = listed_parts
            self.rows = (
                self._scan(self.plain_path).select(table_schema.columns)
                if self.plain_path
                else self._table.read()
            )

    def _listed(self) -> set[str]:
        contents = (
            ((), self.plain_path, ()) if self.plain_path else self._table.contents()
        )
        self._folders, self._outside, superseded = contents
        parts = {
            *self._folders,
            *(_EXCLUSION_PREFIX + partition for partition in superseded),
        }
        if self._outside:
            files = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(self._outside)
            )
            parts.update(files.select(_file_part_name()).toArrow()[0].to_pylist())
        return parts

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        return (
            self.spark.read.schema(self.layout.schema)
            .options(**options)
            .parquet(*paths)
        )

    def only_adds_to(self, old_parts: Collection[str]) -> bool:
        """Return whether all changes since ``old_parts`` are append-only."""
        return self.parts.issuperset(old_parts) and not any(
            p.startswith(_EXCLUSION_PREFIX) for p in self.parts - set(old_parts)
        )

    def read(self, parts: Collection[str]) -> DataFrame:
        """Return the rows added or removed by ``parts``, with the part name in a ``part`` column."""
        return _resolve_part_names(self._located(parts))

    def days(self, parts: Collection[str], day: Column) -> DataFrame:
        """Return the distinct ``days`` in each ``part``. Part names are resolved per file and day, not per row."""
        file_days_df = (
            self._located(parts)
            .select("part", "in_folder", day.alias("day"))
            .distinct()
        )
        return (
            _resolve_part_names(file_days_df)
            .groupBy("part")
            .agg(collect_set("day").alias("days"))
        )

    def _located(self, parts: Collection[str]) -> DataFrame:
        folders = [
            f"{self._table.path}/{folder}"
            for folder in self._folders
            if folder in parts
        ]
        excluded = [
            part.removeprefix(_EXCLUSION_PREFIX)
            for part in parts
            if part.startswith(_EXCLUSION_PREFIX)
        ]
        files = [
            part for part in parts if not part.startswith((_EXCLUSION_PREFIX, "write="))
        ]

        def tag_part(df: DataFrame, part: Column, in_folder: bool = False) -> DataFrame:
            return df.select(
                *self.layout.columns,
                part.alias("part"),
                lit(in_folder).alias("in_folder"),
            )

        dfs = [tag_part(self.rows.limit(0), lit(""))]
        if folders:
            dfs.append(
                tag_part(
                    self._scan(*folders, basePath=self._table.path),
                    col("_metadata.file_path"),
                    True,
                )
            )
        if excluded:
            excluded_df = self._scan(self._outside).filter(
                self._table.partition().isin(excluded)
            )
            dfs.append(
                tag_part(
                    excluded_df, concat(lit(_EXCLUSION_PREFIX), self._table.partition())
                )
            )
        if files:
            dfs.append(
                tag_part(
                    self._scan(self._outside).filter(_file_part_name().isin(files)),
                    _file_part_name(),
                )
            )
        return reduce(DataFrame.union, dfs)


@contextmanager
def changed_days(
    seen: Table, source: Source, day: Column, also: Collection[date] = ()
) -> Iterator[set[date]]:
    """Yield the dates of rows added or removed since the ``with`` block last succeeded, plus the dates in ``also``.

    ``seen`` is a state table of each part's dates, one row per file or directory. Changed dates are saved as pending
    before the block runs, so they are retried after a failure even if the source has since been reverted.
    """
    old_state = (
        {row.part: row.days for row in seen.read().collect()} if seen.exists() else {}
    )
    added = source.parts - old_state.keys()
    removed = old_state.keys() - source.parts
    new_state = {part: old_state.get(part, []) for part in source.parts}
    if added:
        new_state.update(map(tuple, source.days(added, day).collect()))
    days = {
        *also,
        *(d for part in added for d in new_state[part]),
        *(d for part in removed for d in old_state[part]),
    }

    def save_state(state: dict[str, list[date]]) -> None:
        records = [
            {"part": part, "days": part_days} for part, part_days in state.items()
        ]
        seen.replace(
            create_small_df(source.spark, records, "part string, days array<date>")
        )

    if days:
        save_state({**old_state, _PENDING: sorted(days)})
    yield days
    if days or added or removed:
        save_state(new_state)
