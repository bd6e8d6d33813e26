"""Broadcast and salted join helpers for growing dimension tables and skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

BROADCAST_ROWS = (
    500_000  # Under 100 MB in memory for rows with an ID and a few short attributes
)

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1000
PROBE_FRACTION = 0.01
SPLITS_PER_TASK = 4


def fits_broadcast(
    rows: DataFrame, size: Column | None = None, limit: int | None = None
) -> bool:
    """Return whether broadcast joins are enabled and ``rows`` is small enough to broadcast.

    By default, compares the row count to `BROADCAST_ROWS`, which assumes narrow rows. Pass ``size`` to use a different
    aggregate and ``limit`` to override the threshold.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    measured_size = rows.count() if size is None else rows.agg(size).first()[0] or 0
    return measured_size <= (BROADCAST_ROWS if limit is None else limit)


def _tasks(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a row fan-out, which Spark cannot predict from the input size."""
    return rows.repartition(_tasks(rows.sparkSession), *keys)


def lookup(
    facts: DataFrame,
    master: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a narrow ``master`` table, avoiding skew from hot keys such as the house card.

    Broadcasts ``master`` if its row count is small enough, and otherwise uses a salted join. Pass ``probe`` to detect
    hot keys from a DataFrame that is cheaper to read than ``facts``.
    """
    if fits_broadcast(master):
        return facts.join(broadcast(master), key, how)
    return salted_join(
        facts, master, key, detect_hot_keys(facts if probe is None else probe, key), how
    )


def detect_hot_keys(facts: DataFrame, key: str) -> list:
    """Estimate the most frequent keys, including null, from a sample. They affect the join plan, never its result."""
    key_counts = facts.select(key).sample(PROBE_FRACTION, seed=0).groupBy(key).count()
    hot_key_counts = key_counts.filter(col("count") >= HOT_KEY_ROWS * PROBE_FRACTION)
    return [
        row[key] for row in hot_key_counts.orderBy(desc("count")).head(MAX_HOT_KEYS)
    ]


def salted_join(
    facts: DataFrame,
    master: DataFrame,
    key: str,
    hot_keys: list,
    how: str = "inner",
    by: str | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting ``hot_keys`` by input partition ID to preserve their parallelism.

    Only ``master`` rows with hot keys are replicated, once per salt bucket. ``by`` names an ID column in ``facts`` to
    hash for the salt instead, which distributes rows more widely when the join fans out. Null can also be a hot key:
    it never matches, but a left join must still keep its rows.
    """
    if not hot_keys:
        return facts.join(master, key, how)
    is_hot_key = when(col(key).isNull(), None in hot_keys).otherwise(
        col(key).isin(hot_keys)
    )
    num_salt_buckets = when(
        is_hot_key, SPLITS_PER_TASK * _tasks(facts.sparkSession)
    ).otherwise(1)
    salted_facts = facts.withColumn(
        "split", pmod(F.hash(by) if by else spark_partition_id(), num_salt_buckets)
    )
    replicated_master = master.withColumn(
        "split", explode(sequence(lit(0), num_salt_buckets - 1))
    )
    return salted_facts.join(replicated_master, [key, "split"], how).drop("split")
