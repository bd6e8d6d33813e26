from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tillroll.llm import count_exchange
from tillroll.llm.arrays import mix64
from tillroll.llm.batches import arrow_schema
from tillroll.llm.count_exchange import (
    REQUESTS_SCHEMA,
    TOTALS_SENDER,
    ShardRouter,
    exchange_counts,
    unpack_responses,
)
from tillroll.llm.storage import ScratchDirectory


def make_sender_counts(
    num_senders: int,
) -> list[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Give each sender a huge count for key 0 and a random subset of 3,000 keys. Mark every fifth sender deleted."""
    rng = np.random.default_rng(num_senders)
    sender_counts = []
    for sender in range(num_senders):
        keys = np.unique(mix64(np.append(0, rng.integers(3000, size=400))))
        sender_counts.append(
            (
                sender,
                sender % 5 == 0,
                keys,
                np.where(keys == 0, 2**32 - 1, rng.integers(3, size=len(keys))),
            )
        )
    return sender_counts


def answered(spark, sender_counts, router: ShardRouter) -> pa.Table:
    requests = pa.concat_tables(
        pa.Table.from_pydict(router.questions(*entry), arrow_schema(REQUESTS_SCHEMA))
        for entry in sender_counts
    )
    with ScratchDirectory(spark) as scratch:
        return exchange_counts(
            spark.createDataFrame(requests), router, scratch
        ).toArrow()


@pytest.mark.parametrize("fan_out, hops", [(27, 1), (6, 2), (3, 3)])
def test_each_sender_receives_global_totals_for_its_keys(spark, fan_out, hops):
    sender_counts = make_sender_counts(20)
    router = ShardRouter.to(27, fan_out)
    assert router.hops == hops
    totals = {"counts": Counter(), "retained": Counter()}
    for _, is_deleted, keys, counts in sender_counts:
        for name in ["counts"] if is_deleted else totals:
            totals[name].update(dict(zip(keys.tolist(), counts.tolist())))

    responses = answered(spark, sender_counts, router)
    for sender, is_deleted, keys, _ in sender_counts:
        sender_responses = responses.filter(pc.equal(responses["sender"], sender))
        assert unpack_responses(sender_responses, "counts").tolist() == [
            totals["counts"][key] for key in keys.tolist()
        ]
        assert unpack_responses(sender_responses, "retained").tolist() == [
            totals["retained"][key] for key in keys.tolist() if is_deleted
        ]
    sums = np.sum(
        responses.filter(pc.equal(responses["sender"], TOTALS_SENDER))[
            "sums"
        ].to_pylist(),
        axis=0,
    ).tolist()
    assert sums == [
        value
        for counter in totals.values()
        for value in (counter.total(), len(+counter))
    ]


def test_rows_per_hop_scale_linearly_with_corpus_size(spark, monkeypatch):
    original_map_groups = count_exchange.map_groups
    row_counts = []

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(count_exchange, "map_groups", map_groups_spy)
    for size in (
        4,
        16,
        64,
    ):  # With as many shards as senders, direct routing would need size * size rows
        row_counts.clear()
        answered(spark, make_sender_counts(size), ShardRouter.to(size, fan_out=4))
        assert row_counts[0] == 4 * size and max(row_counts) <= 2 * 4 * size


@pytest.mark.parametrize(
    "shards, fan, hops",
    [(1, 1, 1), (1024, 1024, 1), (1025, 33, 2), (50_000_000, 369, 3)],
)
def test_router_minimizes_hops_and_fan_out(shards, fan, hops):
    assert ShardRouter.to(shards) == ShardRouter(fan, hops)
