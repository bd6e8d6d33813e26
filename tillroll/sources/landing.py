"""The landing directory, which holds incoming CSV files for ingestion.

A source file is either a plain file at any depth, or a ``name=<file name>`` directory of part files that each start
with a header line. `stage` writes the second form, so that large files are written in parallel. A name that is too
long for one directory continues in the subdirectories ``more1=-<rest>``, ``more2=-<rest>`` and so on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    expr,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    substring_index,
    translate,
    trim,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillroll.sources.files import Folder, generate_temp_name
from tillroll.sources.mart import read_table
from tillroll.sources.schemas import BASE_TABLES, STAGED_LINES, TableSchema
from tillroll.sources.workspace import Workspace, checkpoint

LINES_PER_PART = 250_000

_PART_PATTERN = "/part=[^/]+/[^/]+"
_MAX_NAME_BYTES = 200  # per directory name; file systems allow 255


def _file_name_pattern(layout: TableSchema) -> str:
    return rf"{re.escape(layout.name)}[^/]*\.csv"


def feeds(layout: TableSchema) -> Column:
    """Return a predicate that is true if ``file_name`` contains the table name and, anywhere after it, ``.csv``."""
    return col("file_name").rlike(_file_name_pattern(layout))


def _escape_file_name(file_name: str) -> Column:
    """Encode the name so it is safe in file systems, globs and URIs, using ``~`` as the escape character."""
    return replace(translate(url_encode(file_name), "%", "~"), lit("*"), lit("~2A"))


def _name_partition_columns(max_length: int) -> dict[str, Column]:
    """Build partition columns for escaped names of up to ``max_length`` characters. The dash prevents empty values."""
    chunks = [
        _escape_file_name("file_name").substr(start + 1, _MAX_NAME_BYTES)
        for start in range(0, max_length, _MAX_NAME_BYTES)
    ]
    return {"name": chunks[0]} | {
        f"more{n}": concat(lit("-"), chunk)
        for n, chunk in enumerate(chunks[1:], start=1)
    }


def _rejoin_split_name(path: Column | str) -> Column:
    return regexp_replace(path, r"/more\d+=-", "")


def delivered_file_key() -> Column:
    """Return a key shared by all parts of a source file. Same-named files in different directories get distinct keys."""
    return regexp_replace(
        _rejoin_split_name("path"), f"(/name=[^/]+){_PART_PATTERN}$", "$1"
    )


def with_file_name(rows: DataFrame) -> DataFrame:
    """Add a ``file_name`` column with the original file name, decoded from ``path``."""
    staged_name = regexp_extract(
        _rejoin_split_name("path"), f"/name=([^/]+){_PART_PATTERN}$", 1
    )
    plain_name = replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    encoded_name = when(staged_name != "", translate(staged_name, "~", "%")).otherwise(
        plain_name
    )
    return rows.withColumn("file_name", url_decode(encoded_name))


class Landing:
    """An append-only directory of source files at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def stage(self, staged_lines: DataFrame) -> Landing:
        """Write ``(file_name, line_number, line_text)`` rows as files, skipping files that have already landed.

        The new files are published atomically.
        """
        if self._folder.names():
            staged_lines = staged_lines.join(self.files(), "file_name", "left_anti")
        lines = staged_lines.withColumn(
            "part", floor(col("line_number") / LINES_PER_PART)
        )
        is_header = col("line_number") == 1
        headers = lines.groupBy("file_name", "part").agg(
            coalesce(F.max(when(is_header, col("line_text"))), lit("continued")).alias(
                "line_text"
            )
        )
        name_columns = _name_partition_columns(
            staged_lines.agg(F.max(length(_escape_file_name("file_name")))).first()[0]
            or 1
        )
        temp_dir = generate_temp_name()
        (
            lines.filter(~is_header)
            .unionByName(headers, allowMissingColumns=True)
            .withColumns(name_columns)
            .select(*name_columns, "part", "line_number", "line_text")
            .repartition(*name_columns, "part")
            .sortWithinPartitions(*name_columns, "part", asc_nulls_first("line_number"))
            .drop("line_number")
            .write.partitionBy(*name_columns, "part")
            .text(f"{self.path}/{temp_dir}")
        )
        self._folder.publish(temp_dir, temp_dir.replace("_draft", "delivery"))
        return self

    def files(self) -> DataFrame:
        """List ``(path, file_name)`` for every source file or part file without reading its contents."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return with_file_name(files_df.select(col("_metadata.file_path").alias("path")))

    def lines(self, layout: TableSchema) -> DataFrame:
        """Read the raw lines of a table's source files, as input for `extract_records`."""
        return self._lines(self.spark.read, layout)

    def numbered_lines(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Return ``(file_name, line_number, line_text)`` for all files, or only for the given ``paths`` from `files`.

        A task reads a file block sequentially, so a line's number is its position in the block plus the line counts of
        the preceding blocks. The header of every part file after the first is excluded.
        """
        text_df = self.spark.read.text(
            self.path, lineSep="\n", recursiveFileLookup=True
        )
        lines = checkpoint(
            (
                text_df
                if paths is None
                else text_df.filter(col("_metadata.file_path").isin(list(paths)))
            ).select(
                col("_metadata.file_path").alias("path"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("place"),
                expr(r"trim(TRAILING '\r' FROM value)").alias("line_text"),
            )
        )
        part_number = regexp_extract("path", r"/part=(\d+)/[^/]+$", 1).try_cast(
            "bigint"
        )
        file_window = Window.partitionBy(delivered_file_key()).orderBy(
            part_number, "block"
        )
        header_offset = (
            (col("block") == 0) & (row_number().over(file_window) > 1)
        ).cast("int")
        blocks = (
            lines.groupBy("path", "block")
            .agg(F.min("place").alias("first"), F.max("place").alias("last"))
            .withColumn("first", col("first") + header_offset)
            .withColumn(
                "lines_to_last", F.sum(col("last") - col("first") + 1).over(file_window)
            )
        )
        line_number = (col("lines_to_last") - col("last") + col("place")).alias(
            "line_number"
        )
        joined_df = lines.join(with_file_name(blocks), ["path", "block"]).filter(
            col("place") >= col("first")
        )
        return joined_df.select("file_name", line_number, "line_text")

    def line_stream(
        self, layout: TableSchema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the same data as `lines` as a stream, processing each file once regardless of its age."""
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return self._lines(
            (
                reader.option("maxFilesPerTrigger", files_per_batch)
                if files_per_batch
                else reader
            ),
            layout,
        )

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, layout: TableSchema
    ) -> DataFrame:
        # Same predicate as `feeds`, but on the raw path: Spark uses it to prune files, then re-evaluates it per line.
        is_table_file = _rejoin_split_name("_metadata.file_path").rlike(
            rf"{_file_name_pattern(layout)}[^/]*({_PART_PATTERN})?$"
        )
        text_df = reader.text(self.path, lineSep="\n", recursiveFileLookup=True).filter(
            is_table_file
        )
        return text_df.select(
            col("_metadata.file_path").alias("path"),
            (col("_metadata.file_block_start") == 0).alias("in_first_block"),
            expr(r"trim(TRAILING '\r' FROM value)").alias("line_text"),
        )


def open_landing(
    workspace: Workspace,
    data_dir: str,
    landing_dir: str | None = None,
    layouts: Sequence[TableSchema] = BASE_TABLES,
) -> Landing:
    """Open ``landing_dir`` if given; otherwise stage the files for ``layouts`` from the staged lines table."""
    if landing_dir is not None:
        return Landing(workspace.spark, landing_dir)
    staged_lines = read_table(workspace.spark, data_dir, STAGED_LINES).filter(
        reduce(or_, map(feeds, layouts))
    )
    return Landing(workspace.spark, workspace.path("landing")).stage(staged_lines)


def extract_records(lines: DataFrame) -> DataFrame:
    """Return ``(path, line_text, file_name)``, dropping blank lines and the first line of each file.

    Spark's text reader provides no line numbers, and its CSV reader treats the first non-blank line as the header.
    However, a task reads its blocks sequentially, so the header is the first row of a file's first block. Detecting it
    in the same pass keeps the result correct for any input splits, which change as executors are added or removed.
    """

    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path = ""
        for batch in filter(len, batches):
            first_block_paths = pc.if_else(batch["in_first_block"], batch["path"], "")
            previous_paths = pa.concat_arrays(
                [pa.array([last_path], first_block_paths.type), first_block_paths[:-1]]
            )
            is_header = pc.and_(
                batch["in_first_block"], pc.not_equal(first_block_paths, previous_paths)
            )
            last_path = first_block_paths[-1].as_py()
            yield batch.filter(pc.invert(is_header)).select(["path", "line_text"])

    data_lines = lines.mapInArrow(skip_headers, "path string, line_text string")
    return with_file_name(data_lines.filter(trim("line_text") != ""))
