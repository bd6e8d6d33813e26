"""Helpers for starting streaming queries with exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, str], None]


def start(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_writer(batch_df, run_id)`` on each micro-batch of ``stream_df``.

    If ``trigger_interval`` is set, e.g. ``"10 minutes"``, the query keeps running at that interval. Otherwise, it
    processes all available data and terminates before this function returns.

    Spark replays an interrupted batch on restart. ``run_id`` is stable across replays and differs between
    checkpoints, so a table can record it as an idempotency key.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_writer(batch_df, f"{query_id}/{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_aggregate_updates(
    agg_df: DataFrame,
    apply_updates: Callable[[DataFrame], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``apply_updates`` on the groups of the streaming aggregate ``agg_df`` updated by each micro-batch.

    Updated groups contain full totals rather than deltas, so replaying a batch is idempotent.
    """

    def write_batch(batch_df: DataFrame, _run_id: str) -> None:
        # Cache so state is updated only once. Repartition because Spark cannot cache the state store's partitioning.
        updates_df = batch_df.repartition(
            batch_df.sparkSession.sparkContext.defaultParallelism
        ).persist()
        try:
            apply_updates(updates_df)
        finally:
            updates_df.unpersist()

    return start(agg_df, write_batch, checkpoint_dir, trigger_interval, "update")
