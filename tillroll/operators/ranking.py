"""Distributed ranking without a single-partition sort: running totals, exact ntiles and top-k per group."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from tillroll.functions.ratios import integer_divide
from tillroll.session import create_small_df
from tillroll.sources.workspace import checkpoint


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each ``by`` group, and ``group_size``.

    Intended for a few large groups, such as one per measure. With ``weight``, ``position`` is the running total of
    that column and ``group_size`` is its sum. ``order_by`` must uniquely order the rows within a group.

    A window over the group would sort it in a single task. Instead, rows are range-partitioned, numbered within each
    partition and offset by the sizes of the preceding partitions. Range boundaries are sampled, so the partitioned
    data is checkpointed to keep them stable.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"range_id": spark_partition_id(), "row_id": monotonically_increasing_id()}
        )
    )
    keys = [*by, "range_id"]
    partition_sizes = partitioned_df.groupBy(keys).agg(
        F.sum(weight or lit(1)).alias("size"), F.min("row_id").alias("first_row_id")
    )
    if weight is None:
        local_position = col("row_id") - col("first_row_id") + 1
    else:
        local_position = F.sum(weight).over(Window.partitionBy(keys).orderBy("row_id"))
    position = (col("range_start") + local_position).alias("position")
    return partitioned_df.join(_with_offsets(partition_sizes, by), keys).select(
        *df.columns, position, "group_size"
    )


def _with_offsets(partition_sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each partition's offset within its group, and the group size. Collects one row per partition and group."""
    partitions_by_group = defaultdict(list)
    for row in sorted(partition_sizes.collect(), key=lambda row: row["range_id"]):
        partitions_by_group[tuple(row[name] for name in by)].append(row.asDict())
    offset_rows = []
    for partitions in partitions_by_group.values():
        *offsets, total = accumulate(
            (partition["size"] for partition in partitions), initial=0
        )
        offset_rows += [
            {**partition, "range_start": offset, "group_size": total}
            for partition, offset in zip(partitions, offsets)
        ]
    return create_small_df(
        partition_sizes.sparkSession,
        offset_rows,
        f"{partition_sizes.schema.toDDL()}, range_start bigint, group_size bigint",
    )


def tile(num_tiles: int) -> Column:
    """Compute SQL ``ntile`` on `with_position` output. The first ``group_size % num_tiles`` tiles get an extra row."""
    row_index = col("position") - 1
    tile_size = integer_divide("group_size", lit(num_tiles))
    remainder = col("group_size") % num_tiles
    in_larger_tile = row_index < remainder * (tile_size + 1)
    tile_index = when(
        in_larger_tile, integer_divide(row_index, tile_size + 1)
    ).otherwise(integer_divide(row_index - remainder, tile_size))
    return (tile_index + 1).cast("int")


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark limits each group to ``k`` rows per task before the shuffle, so no task receives a large group in full.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= k)


def custom_sort_key(column: str, values: Sequence[str]) -> Column:
    """Return a sort key that puts ``values`` first, in the order given, and everything else after them."""
    return coalesce(
        nullif(array_position(lit(list(values)), col(column)), lit(0)),
        lit(len(values) + 1),
    )


def highest(df: DataFrame, column: str) -> Column:
    """Return the maximum of ``column`` as a scalar subquery that Spark can push down into a scan."""
    return df.agg(F.max(column)).scalar()


def filter_to_max(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` equals its maximum value."""
    return df.filter(col(column) == highest(df, column))
