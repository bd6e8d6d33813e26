"""Size-based repartitioning that bounds the rows per aggregation task as the input grows.

Spark partially aggregates each input split in a hash table before the shuffle. When the grouping key includes an id,
as in any distinct count, few rows combine and the hash table grows as large as the split: millions of rows.
Repartitioning first, with a partition count based on the row count, replaces that shuffle and keeps each table small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from tillroll.operators.joins import MAX_HOT_KEYS, PROBE_FRACTION

TASK_ROWS = 400_000
PORTIONED_FROM = (
    1_000_000  # an input or a single group with fewer rows than this fits in one task
)


def repartition_by_size(
    rows: DataFrame, size: int, *keys: str, ranged: bool = False
) -> DataFrame:
    """Repartition by ``keys``, targeting `TASK_ROWS` rows per partition. Small inputs are returned unchanged.

    ``size`` is the estimated row count. ``ranged`` selects range partitioning instead of hash partitioning.
    """
    if size < PORTIONED_FROM:
        return rows
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, size // TASK_ROWS + 1
    )
    return (rows.repartitionByRange if ranged else rows.repartition)(
        num_partitions, *keys
    )


def aggregate_in_partitions(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which must group by ``keys``, after repartitioning by key into bounded partitions.

    Hot keys too large for one task skip the repartition, so their partial aggregation stays distributed across the
    cluster. Group sizes are estimated from a sample and affect only the query plan, never the result.
    """
    if not keys:
        return aggregate(rows)
    key_hash = xxhash64(*keys)
    sample_counts = (
        rows.select(key_hash.alias("group"))
        .sample(PROBE_FRACTION, seed=0)
        .rollup("group")
        .count()
    )
    top_counts = sample_counts.filter(
        col("count") >= PORTIONED_FROM * PROBE_FRACTION
    ).orderBy(desc("count"))
    hot_key_sizes = {
        key: round(count / PROBE_FRACTION)
        for key, count in top_counts.head(MAX_HOT_KEYS)
    }
    remaining_size = hot_key_sizes.pop(None, 0) - sum(hot_key_sizes.values())
    if remaining_size < PORTIONED_FROM:
        return aggregate(rows)
    if not hot_key_sizes:
        return aggregate(repartition_by_size(rows, remaining_size, *keys))
    is_hot_key = key_hash.isin(list(hot_key_sizes))
    return aggregate(
        repartition_by_size(rows.filter(~is_hot_key), remaining_size, *keys)
    ).union(aggregate(rows.filter(is_hot_key)))
