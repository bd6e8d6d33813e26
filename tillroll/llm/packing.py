"""Pack document pieces into training sequences using minimum bin slack.

Each sequence starts with the longest remaining piece, and subset-sum dynamic programming over a bitset finds the pieces
that best fill the remaining capacity (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Pieces of equal length are
interchangeable, so the search only needs a length histogram, and each combination is reused while enough pieces remain.
The plan for a whole corpus therefore has a few thousand rows, and Spark assigns the pieces to the planned positions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.ratios import integer_divide
from tillroll.llm.skew import with_preceding_weight
from tillroll.llm.storage import store
from tillroll.session import create_small_df

SEQUENCE_LENGTH = 2048

_PLACEMENTS_SCHEMA = """length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint,
    first_offset bigint"""


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts per length that come closest to ``capacity`` without exceeding it.

    Bit ``n`` of ``reachable`` is set if some subset of pieces sums to ``n``. Lengths are tried in the given order, in
    groups of 1, 2, 4, ... pieces (binary splitting), and the search stops at the first exact fit.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, n_pieces in available.items():
        if length > capacity:
            continue
        remaining = min(n_pieces, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not (prev_reachable >> total) & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_sequences(
    pieces_by_length: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield (length combination, sequence count) pairs that together cover all pieces.

    Long pieces are tried first, saving short ones for gaps that nothing else fits. Each combination at least halves
    the remaining count of one of its lengths and leaves it below ``capacity``, which bounds the number of combinations.
    """
    available = dict(sorted(pieces_by_length.items(), reverse=True))
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        combination = Counter({longest: 1}) + solve_subset_sum(
            available, capacity - longest
        )
        available[longest] += 1
        n_sequences = min(
            available[length] // n_pieces for length, n_pieces in combination.items()
        )
        for length, n_pieces in combination.items():
            available[length] -= n_sequences * n_pieces
            if not available[length]:
                del available[length]
        yield combination, n_sequences


def _plan_placements(
    pieces_by_length: Mapping[int, int], capacity: int
) -> Iterator[dict]:
    """Yield records that map rank ranges within each piece length to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for combination, n_sequences in plan_sequences(pieces_by_length, capacity):
        offset = 0
        for length, n_pieces in combination.items():
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + n_sequences * n_pieces,
                "per_sequence": n_pieces,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] += n_sequences * n_pieces
            offset += length * n_pieces
        first_sequence += n_sequences


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``, filling each sequence contiguously from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise ``ValueError``.
    Other columns are passed through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Every row gets
    its own position, including duplicates and rows with a null id. Pieces of equal length are shuffled using ``seed``.
    """
    input_df = pieces.drop("sequence_id", "offset")
    sort_key = xxhash64("doc_id", "piece", lit(seed))
    rows = store(
        input_df.select(
            struct("*").alias("row"),
            col("length").cast("bigint"),
            sort_key.alias("draw"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    pieces_by_length = dict(rows.groupBy(valid_length).count().collect())
    if None in pieces_by_length:
        raise ValueError(
            f"{pieces_by_length[None]} pieces have no length from 1 to {capacity}"
        )

    placements = create_small_df(
        pieces.sparkSession,
        list(_plan_placements(pieces_by_length, capacity)),
        _PLACEMENTS_SCHEMA,
    )
    ranked = with_preceding_weight(rows, "length", lit(1), col("draw"), "rank")
    relative_rank = col("rank") - col("first_rank")
    return (
        ranked.join(broadcast(placements), "length")
        .filter((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (
                col("first_sequence") + integer_divide(relative_rank, "per_sequence")
            ).alias("sequence_id"),
            (
                col("first_offset")
                + relative_rank % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.

    A sequence has at most as many pieces as tokens, so the collected lists are bounded.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
