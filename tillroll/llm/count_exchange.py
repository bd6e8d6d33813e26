"""Aggregate counts of 64-bit keys across many senders, and return to each sender the totals for its own keys.

A sender range-partitions its sorted keys and sends one request row to each range's shard. The shard sums the counts
and responds in request order, so responses need no keys. Senders and shards both grow with the corpus, so above
``fan_out`` shards, requests go through relays: a relay merges a few senders' requests for one wide key range, forwards
them to the subranges, and routes the responses back. Each sender or relay has at most ``fan_out`` destinations, so
the row count grows linearly with the corpus, and a hot key held by every sender reaches its shard once per relay.

A sender flagged ``deleted`` also receives the totals over the non-deleted senders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillroll.functions.ratios import integer_divide
from tillroll.llm.arrays import from_binary, lengths_to_offsets, run_offsets, to_binary
from tillroll.llm.batches import Columns, arrow_schema, map_batches, map_groups
from tillroll.llm.storage import ScratchDirectory

FAN_OUT = 1024
GROUPS_PER_TASK = 8

TOTALS_SENDER = -1  # sentinel sender id for the per-shard summary rows
REQUESTS_SCHEMA = (
    "sender bigint, deleted boolean, shard bigint, keys binary, counts binary"
)

_RESPONSES_SCHEMA = "sender bigint, shard bigint, deleted boolean, counts binary, retained binary, sums array<bigint>"
_RELAYS_SCHEMA = """relay bigint, deleted boolean, shard bigint, keys binary, counts binary,
    senders binary, offsets binary, places binary"""


@dataclass(frozen=True)
class ShardRouter:
    """Routes keys to ``fan ** hops`` shards, splitting each key range into ``fan`` subranges at every hop."""

    fan: int
    hops: int
    hop: int = 1

    @classmethod
    def to(cls, min_shards: int, fan_out: int = FAN_OUT) -> ShardRouter:
        """Build a router for at least ``min_shards`` shards, using the fewest hops and then the smallest fan-out."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        hops = next(hops for hops in count(1) if fan_out**hops >= min_shards)
        return cls(next(fan for fan in count(1) if fan**hops >= min_shards), hops)

    @property
    def count_type(self) -> type:
        """The count dtype at this hop. First-hop counts are below 2**32; a relay's sums may be larger."""
        return np.uint32 if self.hop == 1 else np.int64

    def onward(self) -> ShardRouter:
        return replace(self, hop=self.hop + 1)

    def tasks(self, rows: DataFrame) -> int:
        return get_num_partitions(rows, self.fan**self.hops)

    def questions(
        self, sender: int, deleted: bool, keys: np.ndarray, counts: np.ndarray
    ) -> Columns:
        """Build a sender's `REQUESTS_SCHEMA` rows for this hop from sorted, distinct, uniformly hashed ``keys``."""
        shard_ids = ((keys >> 32) * self.fan**self.hop >> 32).astype(np.int64)
        offsets = run_offsets(shard_ids)
        return {
            "sender": np.full(len(offsets) - 1, sender),
            "deleted": np.full(len(offsets) - 1, deleted),
            "shard": shard_ids[offsets[:-1]],
            "keys": to_binary(keys, offsets),
            "counts": to_binary(counts.astype(self.count_type), offsets),
        }


def get_num_partitions(rows: DataFrame, num_groups: int) -> int:
    """Return the session's shuffle partition count, increased if needed to limit the groups per task."""
    return max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_groups // GROUPS_PER_TASK,
    )


def unpack_responses(responses: pa.Table, column: str) -> np.ndarray:
    """Decode one sender's responses into an array of totals aligned with its sorted keys."""
    return from_binary(responses.sort_by("shard")[column], np.int64)[0]


def _merge_requests(
    route: ShardRouter, questions: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the inverse index and count of each requested key, and the request offsets."""
    keys, offsets = from_binary(questions["keys"], np.uint64)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    return (
        distinct_keys,
        inverse,
        from_binary(questions["counts"], route.count_type)[0],
        offsets,
    )


def _build_shard_responses(route: ShardRouter, questions: pa.Table) -> Columns:
    _, inverse, counts, offsets = _merge_requests(route, questions)
    deleted = questions["deleted"].to_numpy()
    deleted_mask = np.repeat(deleted, np.diff(offsets))
    totals, retained = (
        np.bincount(inverse, weights).astype(np.int64)
        for weights in (counts, counts * ~deleted_mask)
    )
    shard_stats = [
        int(agg_func(values))
        for values in (totals, retained)
        for agg_func in (np.sum, np.count_nonzero)
    ]
    offsets = np.append(offsets, offsets[-1])
    deleted = np.append(deleted, False)
    return {
        "sender": np.append(questions["sender"].to_numpy(), TOTALS_SENDER),
        "shard": np.full(len(deleted), questions["shard"][0].as_py()),
        "deleted": deleted,
        "counts": to_binary(totals[inverse], offsets),
        "retained": to_binary(
            retained[inverse[deleted_mask]],
            lengths_to_offsets(np.diff(offsets) * deleted),
        ),
        "sums": [None] * len(questions) + [shard_stats],
    }


def _build_relay_row(route: ShardRouter, questions: pa.Table) -> Columns:
    """Build one row with the merged request and the metadata needed to route its response back to the senders."""
    keys, inverse, counts, offsets = _merge_requests(route, questions)
    arrays = {
        "keys": keys,
        "counts": np.bincount(inverse, counts).astype(np.int64),
        "senders": questions["sender"].to_numpy(),
        "offsets": offsets,
        "places": inverse.astype(np.uint32),
    }
    group_columns = {
        name: [questions[name][0].as_py()] for name in ("relay", "deleted", "shard")
    }
    return group_columns | {name: [values.tobytes()] for name, values in arrays.items()}


def _forward_requests(
    route: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        keys = from_binary(row["keys"], np.uint64)[0]
        counts = from_binary(row["counts"], np.int64)[0]
        yield route.questions(
            row["relay"][0].as_py(), row["deleted"][0].as_py(), keys, counts
        )


def _route_responses(
    relays_df: DataFrame, responses_df: DataFrame, route: ShardRouter
) -> DataFrame:
    """Split the responses received by each relay into responses for its upstream senders."""
    schema = arrow_schema(_RESPONSES_SCHEMA)
    keys = ["relay", "wide_shard"]

    def split_by_sender(relay: pa.Table, responses: pa.Table) -> pa.Table:
        senders, offsets = (
            from_binary(relay[name], np.int64)[0] for name in ("senders", "offsets")
        )
        inverse = from_binary(relay["places"], np.uint32)[0]
        deleted = relay["deleted"][0].as_py()
        retained = unpack_responses(responses, "retained")[
            inverse if deleted else inverse[:0]
        ]
        columns = {
            "sender": senders,
            "shard": np.full(len(senders), relay["wide_shard"][0].as_py()),
            "deleted": np.full(len(senders), deleted),
            "counts": to_binary(
                unpack_responses(responses, "counts")[inverse], offsets
            ),
            "retained": to_binary(retained, offsets * deleted),
            "sums": [None] * len(senders),
        }
        return pa.Table.from_pydict(columns, schema)

    pending = relays_df.select(
        "relay",
        col("shard").alias("wide_shard"),
        "deleted",
        "senders",
        "offsets",
        "places",
    )
    parent_shard = (
        integer_divide("shard", lit(route.fan)).cast("bigint").alias("wide_shard")
    )
    received = responses_df.select(
        col("sender").alias("relay"), parent_shard, "shard", "counts", "retained"
    )
    pending, received = (
        df.repartition(route.tasks(df), *keys).groupBy(*keys)
        for df in (pending, received)
    )
    return pending.cogroup(received).applyInArrow(split_by_sender, _RESPONSES_SCHEMA)


def exchange_counts(
    questions: DataFrame, route: ShardRouter, scratch: ScratchDirectory
) -> DataFrame:
    """Compute the responses to requests built by `ShardRouter.questions` and materialize them in ``scratch``.

    Senders must be numbered from 0. Each request gets a row with its ``sender``, ``shard`` and ``deleted``, plus the
    totals ``counts`` and ``retained``, which `unpack_responses` decodes. Rows for `TOTALS_SENDER` hold ``sums``
    instead: each shard's total count and number of keys with a non-zero count, first over all senders and then over
    the non-deleted senders.
    """
    if route.hop == route.hops:
        build_responses = partial(_build_shard_responses, route)
        return scratch.store(
            map_groups(
                questions,
                ["shard"],
                build_responses,
                _RESPONSES_SCHEMA,
                route.tasks(questions),
            )
        )

    # A relay never mixes deleted and non-deleted senders, so it can act as a single sender at the next hop.
    bucket = pmod(xxhash64("sender"), lit(route.fan ** (route.hops - route.hop)))
    keyed_df = questions.withColumn("relay", 2 * bucket + col("deleted").cast("bigint"))
    with ScratchDirectory(questions.sparkSession) as hop_scratch:
        merged_df = map_groups(
            keyed_df,
            ["relay", "shard"],
            partial(_build_relay_row, route),
            _RELAYS_SCHEMA,
            route.tasks(questions),
        )
        relays_df = hop_scratch.store(merged_df)
        next_route = route.onward()
        requests_df = relays_df.select("relay", "deleted", "keys", "counts")
        responses_df = exchange_counts(
            map_batches(
                requests_df, partial(_forward_requests, next_route), REQUESTS_SCHEMA
            ),
            next_route,
            hop_scratch,
        )
        is_summary = col("sender") == TOTALS_SENDER
        return scratch.store(
            _route_responses(relays_df, responses_df.filter(~is_summary), route).union(
                responses_df.filter(is_summary)
            )
        )
