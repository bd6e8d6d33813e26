"""Mix sources to target weights, producing shards with the same source distribution.

Each source is shuffled with a seed, concatenated and split into blocks with a fixed word count. Block slots in the mix
(seats) are apportioned to sources by the Sainte-Lague highest-quotient method. Consecutive seats form a shard, so each
shard has a whole number of blocks per source, and rounding error in one shard is offset in the next. A source fills its
seats by cycling through its blocks from a seeded offset. No block is repeated until all have been used, and adjacent
blocks stay together, so only documents at quota boundaries are split.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.ratios import integer_divide
from tillroll.llm.apportionment import allocate_capped_shares, sainte_lague
from tillroll.llm.batches import Columns, map_batches, text_or_empty
from tillroll.llm.skew import join_skewed, with_preceding_weight
from tillroll.llm.storage import store
from tillroll.session import create_small_df

MAX_SOURCES = 100_000

_SOURCES_SCHEMA = """source string, party int, source_size bigint, weight double, target double, blocks bigint, votes double,
    seats bigint"""


@dataclass(frozen=True)
class SourceMix:
    """The sampling plan returned by `mix_sources`.

    - ``sources``: each source's size, weight, target word count, block count and allocated seats.
    - ``quotas``: the number of blocks per ``shard`` and ``source``.
    - ``spans``: per ``shard``, one row each time a span (``doc_id``, ``first_word``, ``words``) is sampled.
    - ``documents``: each document's ``size``, its source's size and target, and its total sampled words (``taken``).
    - ``block_words``: the block size in words.
    """

    sources: DataFrame
    quotas: DataFrame
    spans: DataFrame
    documents: DataFrame
    block_words: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once for every time its middle word is sampled, so no text is split."""
        midpoint = integer_divide("size", lit(2)) - col("first_word")
        join_key = to_json(_document_struct()).alias(
            "document"
        )  # rows with a null id share one key per source
        copy_counts = (
            self.spans.filter((midpoint >= 0) & (midpoint < col("words")))
            .groupBy(join_key)
            .count()
        )
        joined = join_skewed(
            docs.select(join_key, struct("*").alias("row")), copy_counts, "document"
        )
        return joined.select("row", explode(sequence(lit(1), "count"))).select("row.*")


def _document_struct() -> Column:
    return struct("doc_id", col("source").cast("string").alias("source")).alias(
        "document"
    )


def _plan_sources(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float] | Sequence[float],
    share: float,
    max_repeats: int,
    block_words: int,
    min_seats: int,
) -> tuple[list[dict], int]:
    """Return one allocation record per source, and the effective block size."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    source_weights = (
        [weights.get(name, 0) for name in names]
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    source_weights = [
        Fraction(str(weight)) for weight in islice(source_weights, len(names))
    ]
    if (
        len(source_weights) < len(names)
        or min([share, *source_weights]) < 0
        or min(max_repeats, block_words) < 1
    ):
        raise ValueError(
            "a mix needs weights and a share of at least 0, and repeats and blocks of at least 1"
        )
    caps = [Fraction(max_repeats * sizes[name]) for name in names]
    targets = allocate_capped_shares(
        Fraction(str(share)) * sum(sizes.values()), source_weights, caps
    )
    if min_seats:
        block_words = max(
            1, min(block_words, sum(targets) // (min_seats * max(len(names), 1)))
        )

    # Scale targets by each source's block count (the last block may be partial), so a capped source gets its full cap.
    block_counts = [-(-sizes[name] // block_words) for name in names]
    votes = [
        float(target * count / max(sizes[name], 1))
        for name, target, count in zip(names, targets, block_counts)
    ]
    seats = sainte_lague(votes, sum(int(vote + 0.5) for vote in votes))
    return [
        {
            "source": name,
            "party": source_index,
            "source_size": sizes[name],
            "weight": float(source_weights[source_index]),
            "target": float(targets[source_index]),
            "blocks": block_counts[source_index],
            "votes": votes[source_index],
            "seats": seats[source_index],
        }
        for source_index, name in enumerate(names)
    ], block_words


def _compute_shard_quotas(
    spark: SparkSession, votes: Sequence[float], seats: int, shard_seats: int
) -> DataFrame:
    """Return the seats allocated to each source (``party``) in each shard (``quota``) and before it (``first_seat``)."""

    def allocate_seats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            before, after = (
                np.array(sainte_lague(votes, min(n * shard_seats, seats)))
                for n in (shard, shard + 1)
            )
            indices = np.flatnonzero(after > before)
            quota = (after - before)[indices]
            yield {
                "shard": np.full(len(indices), shard),
                "party": indices,
                "first_seat": before[indices],
                "quota": quota,
            }

    shards = spark.range(-(-seats // shard_seats))
    return map_batches(
        shards,
        allocate_seats,
        "shard bigint, party int, first_seat bigint, quota bigint",
    )


def _spans(
    docs: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a block to each seat, then merge each document's parts per shard and pass over the source."""
    position = (
        pmod(xxhash64("source", lit(seed)), "blocks") + col("first_seat") + col("seat")
    )
    seats = quotas.withColumn(
        "seat", explode(sequence(lit(0), col("quota") - 1))
    ).select(
        "party",
        "shard",
        integer_divide(position, "blocks").alias("round"),
        (position % col("blocks")).alias("block"),
    )
    shuffled = with_preceding_weight(
        docs, "party", col("size"), xxhash64("doc_id", lit(seed)), "start"
    )
    start = col("start")
    end = col("start") + col("size")
    width = lit(block_words)
    parts = shuffled.withColumn(
        "block",
        explode(sequence(integer_divide(start, width), integer_divide(end - 1, width))),
    )
    part_start = greatest(start, col("block") * width)
    part_end = least(end, (col("block") + 1) * width)
    return (
        # Force a sort-merge join: Spark estimates the size of seats from the shard count and would broadcast it.
        parts.join(seats.hint("merge"), ["party", "block"])
        .groupBy("shard", "source", "doc_id", "size", "round")
        .agg(
            F.min(part_start - start).alias("first_word"),
            F.sum(part_end - part_start).alias("words"),
        )
        .drop("round")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_repeats: int = 1,
    block_words: int = 1024,
    shard_words: int = 1 << 24,
    seed: int = 0,
    min_seats: int = 0,
) -> SourceMix:
    """Sample ``share`` times the corpus word count by source weight, using each word at most ``max_repeats`` times.

    ``weights`` maps sources to weights, defaulting to 0, or is a list that is cycled over the sources in code-point
    order, nulls last. A capped source's shortfall is redistributed to the others by weight. Each source's sampled word
    count is within two blocks of its target. The result is deterministic for a seed, regardless of input partitioning.

    Blocks have ``block_words`` words. If ``min_seats`` is set, the block size is reduced when sources would otherwise
    average fewer seats than that, which keeps a small mix as close to its targets as a large one.

    A document's size is its word count, split on ASCII whitespace; null or empty text has size 0 and is never sampled.
    A null source is treated as a regular source. Rows with the same ``doc_id`` and ``source``, including nulls, form one
    document: their sizes are summed and they are sampled together. Other columns are ignored. Raises ``ValueError`` if
    there are more than `MAX_SOURCES` sources.
    """
    spark = docs.sparkSession
    word_count = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
    doc_sizes = docs.select(
        "doc_id", col("source").cast("string"), word_count.alias("size")
    )
    doc_sizes = store(
        doc_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )
    sizes = dict(doc_sizes.groupBy("source").agg(F.sum("size")).head(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} values")

    plan, block_words = _plan_sources(
        sizes, weights, share, max_repeats, block_words, min_seats
    )
    sources = create_small_df(spark, plan, _SOURCES_SCHEMA)
    votes = [source["votes"] for source in plan]
    seats = sum(source["seats"] for source in plan)
    quotas = _compute_shard_quotas(
        spark, votes, seats, max(1, shard_words // block_words)
    ).join(broadcast(sources), "party")
    source_lookup = broadcast(sources.withColumnRenamed("source", "name"))
    doc_sizes = doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name")))
    spans = _spans(doc_sizes.filter(col("size") > 0), quotas, block_words, seed)

    sampled_words = spans.groupBy(_document_struct()).agg(F.sum("words").alias("taken"))
    documents = doc_sizes.select("*", _document_struct()).join(
        sampled_words, "document", "left"
    )
    return SourceMix(
        sources.drop("party", "votes"),
        quotas.select("shard", "source", "quota"),
        spans,
        documents.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        ),
        block_words,
    )
