"""Exact integer BM25 ranking using pipelined term partitioning (Moffat, Webber, Zobel and Baeza-Yates, 2007).

Terms are assigned to partitions (``owner``) by document frequency. Queries (``items``) are processed in batches
(``bundle``), with one stage per term partition, from the rarest terms to the most frequent. Each stage cogroups a batch
with the partition's posting lists, adds their contributions to the batch's sparse document accumulators, and passes
these to the next stage. The last stage selects the top documents, so the accumulators that frequent terms create are
never shuffled.

Posting lists are split by document shard, and each batch runs through the pipeline once per shard. A term that occurs
in every document therefore causes no skew, and task memory is bounded by one shard and one batch. Accumulators are
never pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    asc_nulls_last,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    length,
    lit,
    ln,
    pmod,
    sequence,
    shiftright,
    size,
)

from tillroll.llm.arrays import (
    from_binary,
    from_lists,
    owners,
    run_offsets,
    to_binary,
    whole,
)
from tillroll.llm.batches import (
    Columns,
    arrow_schema,
    map_batches,
    map_texts,
    runs,
    text_or_empty,
)
from tillroll.llm.storage import ScratchDirectory, store
from tillroll.llm.words import ALPHANUMERIC, Words
from tillroll.operators.ranking import top_per_group

SHARD_DOCUMENTS = 4096
SHARD_POSTINGS = 1 << 20
ITEMS_PER_BATCH = 256
GROUPS_PER_TASK = 16
FILTER_BITS = 1 << 24

# Maximum document frequency, as a fraction of the corpus, for the first two term partitions; a third has the rest.
OWNER_SHARES = (1 / 256, 1 / 32)

_INDEX_SCHEMA = "shard bigint, term bigint, holders binary, counts binary, doc_ids array<bigint>, lengths array<bigint>"
_BATCH_SCHEMA = "shard bigint, bundle int, doc_ids array<bigint>, lengths array<bigint>, cells binary, scores binary"
_HITS_SCHEMA = "bundle int, slot int, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent, scaled to use only integer arithmetic after the logarithm."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, doc_freq: Column, num_docs: int) -> Column:
        return floor(1000 * ln((2.0 * num_docs + 2) / (2.0 * doc_freq + 1)))

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, num_tokens: int
    ) -> np.ndarray:
        """Return each document's length normalisation term for the denominator. The product may exceed 64 bits."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * num_docs) // num_tokens
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    def saturation(
        self, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


def _extract_item_terms(items: pa.RecordBatch) -> Columns:
    words = Words.of(items["text"], ALPHANUMERIC)
    return {
        "item_id": items["item_id"].take(owners(words.offsets)),
        "term": words.hashes().view(np.int64),
    }


def _build_term_filter(terms_df: DataFrame) -> np.ndarray:
    """Build a fixed-size bitset of the query terms. A false positive only costs an unused posting list."""
    bit = pmod("term", lit(FILTER_BITS))
    mask = call_function("shiftleft", lit(1), (bit % 8).cast("int"))
    nonzero_bytes = (
        terms_df.groupBy(shiftright(bit, 3).alias("byte"))
        .agg(bit_or(mask).alias("flags"))
        .toArrow()
    )
    bitset = np.zeros(FILTER_BITS // 8, np.uint8)
    bitset[nonzero_bytes["byte"].to_numpy()] = nonzero_bytes["flags"].to_numpy()
    return bitset


@dataclass(frozen=True)
class _PostingsBlock:
    """A block of documents and their (term, document, term frequency) postings for terms that pass the filter."""

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch, wanted: np.ndarray) -> _PostingsBlock:
        words = Words.of(docs["text"], ALPHANUMERIC)
        hashes = words.hashes()
        bits = (hashes % FILTER_BITS).astype(np.int64)
        matches = np.flatnonzero(wanted[bits >> 3] >> (bits & 7) & 1)
        terms, term_indices = np.unique(hashes[matches], return_inverse=True)
        pairs, term_freqs = np.unique(
            term_indices * len(docs) + owners(words.offsets)[matches],
            return_counts=True,
        )
        return cls(
            docs["doc_id"],
            words.counts(),
            terms[pairs // len(docs)],
            pairs % len(docs),
            term_freqs,
        )


def _build_shard_rows(
    shard_id: int, blocks: Sequence[_PostingsBlock]
) -> Iterator[Columns]:
    """Yield a shard's metadata row, with documents sorted by id for tie-breaking, then one row per posting list."""
    doc_ids = pa.concat_arrays([block.doc_ids for block in blocks])
    id_order = pc.sort_indices(doc_ids).to_numpy()
    doc_lengths = np.concatenate([block.lengths for block in blocks])[id_order]
    null_cols = {name: [None] for name in ("term", "holders", "counts")}
    yield {
        "shard": [shard_id],
        **null_cols,
        "doc_ids": [doc_ids.take(id_order).to_pylist()],
        "lengths": [doc_lengths],
    }

    block_offsets = np.cumsum([0, *(len(block.lengths) for block in blocks)])
    doc_indices = np.argsort(id_order)[
        np.concatenate(
            [block.holders + start for block, start in zip(blocks, block_offsets)]
        )
    ]
    terms, term_freqs = (
        np.concatenate([getattr(block, name) for block in blocks])
        for name in ("terms", "counts")
    )
    term_order = np.argsort(terms, kind="stable")
    offsets = run_offsets(terms[term_order])
    num_lists = len(offsets) - 1
    yield {
        "shard": np.full(num_lists, shard_id),
        "term": terms[term_order][offsets[:-1]].view(np.int64),
        "holders": to_binary(doc_indices[term_order].astype(np.uint16), offsets),
        "counts": to_binary(term_freqs[term_order].astype(np.uint32), offsets),
        **{
            name: pa.nulls(num_lists, pa.list_(pa.int64()))
            for name in ("doc_ids", "lengths")
        },
    }


def _build_index(
    wanted: np.ndarray, shard_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard_id, blocks = TaskContext.get().partitionId() << 32, []
    for docs in (batch[chunk] for batch in batches for chunk in runs(batch["text"])):
        for start in range(0, len(docs), shard_documents):
            new_block = _PostingsBlock.of(docs[start : start + shard_documents], wanted)
            exceeds_doc_limit = (
                sum(len(block.lengths) for block in (*blocks, new_block))
                > shard_documents
            )
            if (
                exceeds_doc_limit
                or sum(len(block.terms) for block in blocks) > SHARD_POSTINGS
            ):
                yield from _build_shard_rows(shard_id, blocks)
                shard_id, blocks = shard_id + 1, []
            blocks.append(new_block)
    if blocks:
        yield from _build_shard_rows(shard_id, blocks)


@dataclass(frozen=True)
class _BatchScorer:
    """Scorer for one query batch in one stage. Accumulators are indexed by ``slot * docs_in_shard + doc_index``."""

    bm25: Bm25
    documents: int
    terms: int
    k: int

    def _accumulated(self, batch: pa.Table, postings: pa.Table) -> np.ndarray:
        length_norms = self.bm25.damping(
            from_lists(batch["lengths"])[0], self.documents, self.terms
        )
        cells, (slots, slot_offsets) = from_binary(batch["cells"], np.uint32)[
            0
        ], from_lists(postings["slots"])
        scores = np.zeros(
            (
                int(
                    max(cells.max(initial=0) // len(length_norms), slots.max(initial=0))
                )
                + 1,
                len(length_norms),
            ),
            int,
        )
        scores.ravel()[cells] = from_binary(batch["scores"], np.int64)[0]

        doc_indices, offsets = from_binary(postings["holders"], np.uint16)
        term_freqs = from_binary(postings["counts"], np.uint32)[0].astype(np.int64)
        term_scores = postings["weight"].to_numpy()[
            owners(offsets)
        ] * self.bm25.saturation(term_freqs, length_norms[doc_indices])
        for term in range(len(postings)):
            span = slice(offsets[term], offsets[term + 1])
            scores[
                slots[slot_offsets[term] : slot_offsets[term + 1], None],
                doc_indices[span],
            ] += term_scores[span]
        return scores

    def hand_on(self, batch: pa.Table, postings: pa.Table) -> Columns:
        scores = self._accumulated(batch, postings).ravel()
        cells = np.flatnonzero(scores)
        offsets = np.array([0, len(cells)])
        accumulators = {
            "cells": to_binary(cells.astype(np.uint32), offsets),
            "scores": to_binary(scores[cells], offsets),
        }
        return dict(zip(batch.column_names, batch.columns)) | accumulators

    def select(self, batch: pa.Table, postings: pa.Table) -> Columns:
        scores = self._accumulated(batch, postings)
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
        slot, rank = np.nonzero(np.take_along_axis(scores, top_k, axis=1))
        return {
            "bundle": np.full(len(slot), batch["bundle"][0].as_py()),
            "slot": slot,
            "doc_id": whole(batch["doc_ids"]).flatten().take(top_k[slot, rank]),
            "score": scores[slot, top_k[slot, rank]],
        }


def _run_stage(
    batches_df: DataFrame,
    postings_df: DataFrame,
    work: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
    num_tasks: int,
) -> DataFrame:
    """Cogroup each query batch with its posting lists and apply ``work``.

    Both inputs derive from the same table, so their columns are re-aliased to avoid ambiguous references.
    """
    schema = arrow_schema(ddl)
    keys = ["shard", "bundle"]
    left, right = (
        df.toDF(*df.columns).repartition(num_tasks, *keys).groupBy(keys)
        for df in (batches_df, postings_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda batch, postings: pa.Table.from_pydict(work(batch, postings), schema), ddl
    )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    bm25: Bm25 = Bm25(),
    owner_shares: Sequence[float] = OWNER_SHARES,
    shard_documents: int = SHARD_DOCUMENTS,
    bundle_items: int = ITEMS_PER_BATCH,
) -> DataFrame:
    """Return the top ``k`` documents with a positive BM25 score for each query in ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. The result
    has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Texts are tokenised in full into runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lower-cased, and terms are identified by 64-bit hashes. Each
    query's terms are deduplicated. All statistics are computed over the whole corpus.

    Documents that are null or have no words are excluded from statistics and results. Such queries return no hits, nor
    does any query on an empty corpus. Ties are broken by ascending ``doc_id``, nulls last. Every row of ``docs`` is a
    separate document, including duplicates. Rows with the same ``item_id``, including null, form one query. The last
    three parameters affect only partitioning, not the result.
    """
    if k < 1 or not 0 < shard_documents <= 1 << 16 or not 0 < bundle_items <= 1 << 12:
        raise ValueError(
            "k must be positive, a shard may have 1 to 65,536 documents and a bundle 1 to 4,096 items"
        )
    spark = docs.sparkSession
    with ScratchDirectory(spark) as scratch:
        texts_df = items.select(
            col("item_id").cast("bigint"), text_or_empty().alias("text")
        )
        query_terms_df = scratch.store(
            map_texts(
                texts_df, _extract_item_terms, "item_id bigint, term bigint"
            ).distinct()
        )
        num_batches = (
            query_terms_df.select("item_id").distinct().count() // bundle_items + 1
        )
        slot = dense_rank().over(Window.partitionBy("bundle").orderBy("item_id")) - 1
        query_terms_df = query_terms_df.withColumn(
            "bundle", pmod(F.hash("item_id"), lit(num_batches))
        ).withColumn("slot", slot)

        texts_df = docs.select(
            col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        index_df = scratch.store(
            map_batches(
                texts_df,
                partial(
                    _build_index, _build_term_filter(query_terms_df), shard_documents
                ),
                _INDEX_SCHEMA,
            )
        )
        shards_df = index_df.filter(col("term").isNull()).select(
            "shard", "doc_ids", "lengths"
        )
        postings_df = index_df.dropna(subset="term").select(
            "shard", "term", "holders", "counts"
        )
        nonempty_count = F.sum(size(array_remove("lengths", 0)))
        total_length = F.sum(
            aggregate("lengths", lit(0).cast("bigint"), lambda acc, x: acc + x)
        )
        num_shards, num_docs, num_tokens = (
            stat or 0
            for stat in shards_df.agg(count("*"), nonempty_count, total_length).first()
        )

        doc_freq = col("frequency")
        term_partition = sum(
            ((doc_freq > cutoff * num_docs).cast("int") for cutoff in owner_shares),
            lit(0),
        )
        routing_df = scratch.store(
            postings_df.groupBy("term")
            .agg(F.sum(length("holders") / 2).alias("frequency"))
            .join(
                query_terms_df.groupBy("term", "bundle").agg(
                    collect_list("slot").alias("slots")
                ),
                "term",
            )
            .select(
                "term",
                "bundle",
                "slots",
                bm25.weight(doc_freq, num_docs).alias("weight"),
                term_partition.alias("owner"),
            )
            .filter(col("weight") > 0)
        )

        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_shards * num_batches / GROUPS_PER_TASK),
        )
        scorer = _BatchScorer(bm25, num_docs, max(num_tokens, 1), k)
        scores_df = shards_df.withColumns({"cells": lit(b""), "scores": lit(b"")})
        scores_df = scores_df.withColumn(
            "bundle", explode(sequence(lit(0), lit(num_batches - 1)))
        )
        stages = [(scorer.hand_on, _BATCH_SCHEMA)] * len(owner_shares) + [
            (scorer.select, _HITS_SCHEMA)
        ]
        for stage_index, (stage_fn, schema) in enumerate(stages):
            stage_postings_df = postings_df.join(
                routing_df.filter(col("owner") == stage_index), "term"
            ).drop("term", "owner")
            scores_df = _run_stage(
                scores_df, stage_postings_df, stage_fn, schema, num_tasks
            )

        top_k_df = top_per_group(
            scores_df,
            ["bundle", "slot"],
            [desc("score"), asc_nulls_last("doc_id")],
            k,
            "rank",
        )
        result_df = top_k_df.join(
            query_terms_df.select("bundle", "slot", "item_id").distinct(),
            ["bundle", "slot"],
        )
        return store(result_df.select("item_id", "rank", "doc_id", "score"))
