"""Incrementally update the product search index from a stream of description updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.descriptions import latest_updates
from tillroll.operators.search_index import SearchIndex
from tillroll.streaming import runner

FRESHNESS = "1 hour"


def stream_search_index(
    updates_df: DataFrame,
    index: SearchIndex,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Replace the index entries for each updated product.

    The state store holds the latest update per product, so duplicate or stale updates have no effect. Pass
    `FRESHNESS` as ``trigger_interval`` to keep the query running.
    """
    latest_df = latest_updates(
        updates_df.join(index.products, "product_id", "left_semi")
    )
    return runner.stream_aggregate_updates(
        latest_df, index.apply, checkpoint_dir, trigger_interval
    )
