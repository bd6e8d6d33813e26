"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order. An
estimate's reliability depends on its context count, so there is one set of mixture weights per bucket, keyed by the
longest observed context and the bit length of its count. The weights are fitted by expectation-maximisation on a
held-out (deleted) subset of the training documents, using counts from the remaining ones. The final model then uses the
counts from all training documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tillroll.llm.arrays import run_offsets, segment_sums
from tillroll.llm.batches import Columns, text_or_empty
from tillroll.llm.count_exchange import FAN_OUT
from tillroll.llm.ngram_counts import (
    BLOCK_BYTES,
    SHARD_TOKENS,
    TokenBlock,
    CountedCorpus,
    VocabularyStats,
)
from tillroll.llm.storage import ScratchDirectory, store

MAX_ORDER = 4
COUNT_BUCKETS = 64
PSEUDOCOUNT = 0.1  # additive smoothing for the unigram baseline

EM_ROUNDS = 100
EM_TOLERANCE = 1e-4
PRIOR_TOKENS = 5

_LEVELS_PER_HALVING = 2
_ZERO_LEVEL = 255
_SCORES_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class ScoredCorpus:
    """``weights[n, bit_length]`` holds the mixture weights for the uniform and n-gram estimates when ``n`` is the
    highest order with an observed context and that context's count has the given bit length.
    """

    scores: DataFrame
    vocabulary: VocabularyStats
    weights: np.ndarray


def _estimate_probabilities(
    block: TokenBlock, counts: list[np.ndarray], vocabulary: VocabularyStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood probability per order (0 for an unseen context)."""
    num_docs = counts[0][
        -1
    ]  # each document has one end token, so this also counts document starts
    context_counts = [
        np.full(len(block.tokens), vocabulary.tokens),
        *(block.previous(c, num_docs) for c in counts[:-1]),
    ]
    buckets = np.zeros(len(block.tokens), np.int64)
    for order, context_count in enumerate(context_counts, 1):
        buckets = np.where(
            context_count > 0,
            order * COUNT_BUCKETS + np.frexp(context_count)[1],
            buckets,
        )
    return buckets, [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ]


def _count_held_out_cells(
    vocabulary: VocabularyStats, block: TokenBlock, counts: list[np.ndarray]
) -> Columns:
    """Count tokens by bucket and estimates, quantised on a log scale to bound the number of cells for any corpus."""
    cells, estimates = _estimate_probabilities(block, counts, vocabulary)
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            level = np.rint(-_LEVELS_PER_HALVING * np.log2(estimate)).clip(
                0, _ZERO_LEVEL
            )
        cells = cells << 8 | level.astype(np.int64)
    cells.sort()
    offsets = run_offsets(cells)
    return {"cell": cells[offsets[:-1]], "tokens": np.diff(offsets)}


def fit_mixture_weights(
    group_ids: np.ndarray,
    estimates: np.ndarray,
    token_counts: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit per-group mixture weights over ``estimates`` by EM, weighting each row by ``token_counts``.

    ``prior`` has one row of weights per group. It initialises EM and has a strength of `PRIOR_TOKENS` tokens.
    """
    weights = prior
    for _ in range(EM_ROUNDS):
        responsibilities = weights[group_ids] * estimates
        responsibilities *= (token_counts / responsibilities.sum(axis=1))[:, None]
        expected_counts = PRIOR_TOKENS * prior + np.column_stack(
            [
                np.bincount(group_ids, column, len(prior))
                for column in responsibilities.T
            ]
        )
        weights, prev_weights = (
            expected_counts / expected_counts.sum(axis=1, keepdims=True),
            weights,
        )
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def _fit_interpolation_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit one row of weights per bucket, shrinking sparse buckets towards the pooled weights for their order."""
    histogram = corpus.map_deleted_blocks(
        partial(_count_held_out_cells, corpus.retained), "cell bigint, tokens bigint"
    )
    histogram = (
        histogram.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("cell")
    )
    cells = histogram["cell"].to_numpy()
    token_counts = histogram["tokens"].to_numpy()
    order = corpus.order
    buckets = cells >> 8 * order
    levels = (cells[:, None] >> 8 * np.arange(order)[::-1]) & 0xFF
    estimates = np.where(
        levels == _ZERO_LEVEL, 0, 0.5 ** (levels / _LEVELS_PER_HALVING)
    )
    estimates = np.insert(estimates, 0, 1 / (corpus.retained.distinct + 1), axis=1)

    order_mask = np.tri(order + 1)
    order_weights = fit_mixture_weights(
        buckets // COUNT_BUCKETS,
        estimates,
        token_counts,
        order_mask / order_mask.sum(axis=1, keepdims=True),
    )
    return fit_mixture_weights(
        buckets,
        estimates,
        token_counts,
        np.repeat(order_weights, COUNT_BUCKETS, axis=0),
    )


def _score_block(
    vocabulary: VocabularyStats,
    weights: np.ndarray,
    block: TokenBlock,
    counts: list[np.ndarray],
) -> Columns:
    buckets, estimates = _estimate_probabilities(block, counts, vocabulary)
    vocab_size = vocabulary.distinct + 1  # all out-of-vocabulary words share one entry
    mixture_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights.T, [1 / vocab_size, *estimates])
    )
    unigram_probs = (counts[0] + PSEUDOCOUNT) / (
        vocabulary.tokens + PSEUDOCOUNT * vocab_size
    )
    return {
        "doc_id": block.docs["doc_id"],
        "training": block.docs["training"],
        "n_tokens": np.diff(block.offsets),
        "n_known": segment_sums(counts[0] > 0, block.offsets),
        "base_score": segment_sums(np.log10(unigram_probs), block.offsets),
        "score": segment_sums(np.log10(mixture_probs), block.offsets),
    }


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    num_folds: int = 10,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    fan_out: int = FAN_OUT,
) -> ScoredCorpus:
    """Train a model on the documents where ``is_training`` is true, then score the full ``text`` of every document.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. No n-grams are pruned. One in
    ``num_folds`` training documents, selected by a hash of ``doc_id``, is held out to fit the interpolation weights.
    ``block_bytes`` and ``shard_tokens`` bound task memory, and ``fan_out`` bounds the rows emitted per block; none of
    the three affects the result.

    ``scores`` has one row per input row: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``score`` (the text's log10 probability), ``perplexity`` and ``base_score`` (the log10 probability under a unigram
    model with `PSEUDOCOUNT` added to every count). Training texts score higher because the model has seen them.

    A null or empty text consists of only the end token, and a text longer than a block is not split. A null
    ``is_training`` is treated as false. Duplicate rows are counted and scored separately. With no training documents,
    there is only one outcome and all scores are 0. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    is_training = coalesce(is_training, lit(False))
    is_held_out = is_training & (pmod(xxhash64("doc_id"), lit(num_folds)) == 0)
    flagged_df = docs.select(
        col("doc_id").cast("bigint"),
        is_training.alias("training"),
        is_held_out.alias("deleted"),
        text_or_empty().alias("text"),
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        corpus = CountedCorpus(
            flagged_df, order, scratch, block_bytes, shard_tokens, fan_out
        )
        weights = _fit_interpolation_weights(corpus)
        scores_df = store(
            corpus.map_blocks(
                partial(_score_block, corpus.training, weights), _SCORES_SCHEMA
            )
        )
    scores_df = scores_df.withColumn(
        "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
    )
    return ScoredCorpus(
        scores_df, corpus.training, weights.reshape(order + 1, COUNT_BUCKETS, order + 1)
    )
