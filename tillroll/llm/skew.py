"""Joins, running totals and tiled pairwise comparisons for skewed data, where one key may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.storage import ScratchDirectory
from tillroll.operators.joins import (
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    detect_hot_keys,
    salted_join,
)

MIN_BUCKETS = 256
ROWS_PER_BUCKET = 1_000_000

TILE_KEY = ["head", "first_block", "second_block"]


def join_skewed(
    fact_df: DataFrame,
    master: DataFrame,
    key: str,
    how: str = "inner",
    sizes: str | None = None,
) -> DataFrame:
    """Shuffle join to a table that is too large or wide to broadcast, salting the hot keys of ``fact_df``.

    ``sizes`` names a column of ``master`` with each key's fact row count, which avoids probing ``fact_df`` for hot keys.
    """
    if sizes is None:
        hot_keys = detect_hot_keys(fact_df, key)
    else:
        hot_keys = [
            row[key]
            for row in master.filter(col(sizes) >= HOT_KEY_ROWS)
            .sort(desc(sizes))
            .head(MAX_HOT_KEYS)
        ]
    return salted_join(fact_df, master, key, hot_keys, how)


def with_preceding_weight(
    rows: DataFrame, group_col: str, weight: Column, draw: Column, name: str
) -> DataFrame:
    """Add column ``name`` with each group's exclusive running total of ``weight``, in a random order set by ``draw``.

    Groups are split into buckets that are summed independently, so no task has to sort a whole group. ``rows`` is
    scanned three times, and ``group_col`` must not contain nulls.
    """
    bucket_col = f"{name}_lot"
    offset_col = f"{name}_lot_start"
    bucketed_df = rows.withColumn(
        bucket_col, pmod(draw, lit(max(MIN_BUCKETS, rows.count() // ROWS_PER_BUCKET)))
    )
    offsets_df = bucketed_df.groupBy(group_col, bucket_col).agg(
        F.sum(weight).alias(offset_col)
    )
    offsets_df = offsets_df.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(group_col).orderBy(bucket_col))
        - col(offset_col),
    )
    window = (
        Window.partitionBy(group_col, bucket_col)
        .orderBy(draw)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_weight = col(offset_col) + F.sum(weight).over(window) - weight
    return (
        bucketed_df.join(offsets_df, [group_col, bucket_col])
        .withColumn(name, preceding_weight)
        .drop(bucket_col, offset_col)
    )


def block_count(weight: Column, block_weight: int) -> Column:
    return ceil(weight / block_weight)


def in_tiles(
    members: DataFrame, member: str, block_weight: int, scratch: ScratchDirectory
) -> DataFrame:
    """Replicate each group's members across tiles, so that any two with different ``kin`` are paired in exactly one.

    ``members`` has one row per ``head`` (the group key) and ``member``, with its ``weight`` and ``kin`` (its cluster).
    Members of the same cluster need not be compared. Each group is hash-partitioned into blocks of about
    ``block_weight``. A tile (`TILE_KEY`) pairs a block with itself or with another, and ``block`` identifies a row's
    block. In a large group, the heaviest cluster gets dedicated blocks that are never paired with each other, so the
    cost of a large cluster of known duplicates is linear in its size.
    """
    clusters_df = members.groupBy("head", "kin").agg(
        F.sum("weight").alias("weight"), count("*").alias("members")
    )
    groups_df = clusters_df.groupBy("head").agg(
        F.max(struct("weight", "kin")).alias("crowd"),
        F.sum("weight").alias("total"),
        F.sum("members").alias("members"),
    )
    isolated_weight = when(col("total") > block_weight, col("crowd.weight")).otherwise(
        0
    )
    layouts_df = groups_df.filter(col("crowd.weight") < col("total")).select(
        "head",
        "members",
        when(isolated_weight > 0, col("crowd.kin")).alias("crowd"),
        block_count(isolated_weight, block_weight).alias("crowd_blocks"),
        block_count(col("total") - isolated_weight, block_weight).alias("stray_blocks"),
    )
    is_isolated = col("kin") == col("crowd")
    num_mixed_blocks = col("stray_blocks")
    member_hash = xxhash64(member, "head")
    block = when(
        is_isolated, num_mixed_blocks + pmod(member_hash, "crowd_blocks")
    ).otherwise(pmod(member_hash, num_mixed_blocks))
    num_tiles = when(is_isolated, num_mixed_blocks).otherwise(
        num_mixed_blocks + col("crowd_blocks")
    )
    return (
        join_skewed(members, scratch.store(layouts_df), "head", sizes="members")
        .select(
            *members.columns,
            block.alias("block"),
            explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
        )
        .withColumns(
            {
                "first_block": least("block", "partner"),
                "second_block": greatest("block", "partner"),
            }
        )
        .drop("partner", "weight")
    )
