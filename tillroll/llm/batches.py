"""Helpers for running NumPy code over Spark's Arrow batches in size-bounded chunks of text."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import lengths_to_offsets, run_offsets
from tillroll.operators.joins import spread

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless already set. Spark's default allows 64 MB, held in memory several times."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _release_unused_memory() -> None:
    """Return unused memory to the OS, so reused workers do not retain peak allocations that other workers need."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError):  # malloc_trim is glibc-only
        ctypes.CDLL(None).malloc_trim(0)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def text_or_empty(column: Column | str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return coalesce(
        (col(column) if isinstance(column, str) else column).cast("string"), lit("")
    )


def runs(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of at most `CHUNK_ROWS` texts and about ``chunk_bytes`` bytes. No text is split."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), -(-chunk_bytes // CHUNK_ROWS)
    )
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
        )
    )


def apply_text_udf(
    text: Column | str, compute_fields: Callable[[pa.Array], Columns], ddl: str
) -> Column:
    """Apply ``compute_fields`` to each chunk of texts in an Arrow UDF, returning a struct with schema ``ddl``."""
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def text_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(compute_fields(texts[chunk]), schema)
            for chunk in runs(texts)
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    _use_small_batches(SparkSession.active())
    return text_udf(text_or_empty(text))


def annotate(
    docs_df: DataFrame, compute_fields: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns in ``ddl``, computed from ``text``, replacing input columns of the same name."""
    struct_col = apply_text_udf("text", compute_fields, ddl)
    return docs_df.withColumns(
        {name: struct_col[name] for name in StructType.fromDDL(ddl).names}
    )


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields column mappings instead of record batches."""
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_batches = 0
        for num_batches, columns in enumerate(work(batches), 1):
            yield pa.RecordBatch.from_pydict(columns, schema)
        if num_batches > 1:
            _release_unused_memory()

    _use_small_batches(rows.sparkSession)
    return rows.mapInArrow(map_partition, ddl)


def map_texts(
    df: DataFrame, work: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``work`` to each chunk of documents and return the resulting rows."""
    return map_batches(
        df,
        lambda batches: (
            work(rows[chunk]) for rows in batches for chunk in runs(rows["text"])
        ),
        ddl,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Columns],
    ddl: str,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``work`` to each group. The caller must bound group sizes; ``tasks`` optionally sets the partition count.

    Repartitioning by all keys is deliberate: Spark would otherwise reuse a partitioning on a subset of them.
    """
    schema = arrow_schema(ddl)
    groups = (rows.repartition(tasks, *keys) if tasks else spread(rows, *keys)).groupBy(
        *keys
    )
    return groups.applyInArrow(
        lambda group: pa.Table.from_pydict(work(group), schema), ddl
    )
