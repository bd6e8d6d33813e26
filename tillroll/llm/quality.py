"""Text quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

The unlabelled corpus is a mix of high-quality (positive) and low-quality (negative) text. Given the class prior, the
fraction of positives, the negative risk has an unbiased estimator: the loss on the whole corpus minus the prior times
the loss on trusted text. Overfitting can drive this estimate below zero, so it is constrained to be non-negative
(Kiryo, Niu, du Plessis and Sugiyama, 2017).

The prior is estimated first, using best bin estimation. A classifier is trained on half of the corpus to separate
trusted from unlabelled text. The top-scoring texts of the held-out half are assumed to be all positive, so the prior is
the fraction of unlabelled texts in that score range divided by the fraction of trusted texts in it (Garg, Wu, Smola,
Balakrishnan and Lipton, 2021).

Only the trusted texts are sampled. All unlabelled texts are used for both prior estimation and training.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftright, xxhash64

from tillroll.llm.arrays import from_binary, to_binary
from tillroll.llm.batches import (
    Columns,
    annotate,
    apply_text_udf,
    map_batches,
    map_groups,
)
from tillroll.llm.linear import sigmoid
from tillroll.llm.storage import ScratchDirectory
from tillroll.llm.style import STYLE_WIDTH, style_vectors
from tillroll.operators.joins import lookup

THRESHOLD = 0.3
MAX_POSITIVES = 20_000
SHARD_ROWS = 50_000

STEPS = 600
BATCH_SIZE = 1024
LEARNING_RATE = 0.1
L2_PENALTY = 1e-4  # regularisation strength on the squared weights
FEW_POSITIVES = 1000  # number of trusted texts at which the L2 penalty doubles
SCORE_BINS = 1000
BOUND_RISK = 0.1  # probability that a histogram violates the confidence bound used in best bin estimation

GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _extract_style_features(texts: pa.Array) -> Columns:
    vectors = style_vectors(texts).astype(np.float16)
    return {
        "style": to_binary(vectors.ravel(), STYLE_WIDTH * np.arange(len(texts) + 1))
    }


def _design_matrix(styles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the style vectors into matrix rows and append a column of ones for the intercept."""
    vectors = from_binary(styles, np.float16)[0].reshape(-1, STYLE_WIDTH)
    return np.hstack([vectors, np.ones((len(vectors), 1))], dtype=np.float32)


def _margins(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute margins with a row-wise sum, so that a text's margin does not depend on the rest of its batch."""
    return (inputs * weights).sum(axis=1)


def telling_apart(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradients with respect to the margins, treating all unlabelled text as negative."""
    return -sigmoid(-positive) / len(positive), sigmoid(unlabelled) / len(unlabelled)


def non_negative_risk(
    prior: float, positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the unbiased logistic risk with respect to the margins.

    If the estimated negative risk is below zero, return the gradients that increase it instead.
    """
    negative_grads = -prior * sigmoid(positive) / len(positive), sigmoid(
        unlabelled
    ) / len(unlabelled)
    if np.logaddexp(0, unlabelled).mean() < prior * np.logaddexp(0, positive).mean():
        return -negative_grads[0], -negative_grads[1]
    return (
        negative_grads[0] - prior * sigmoid(-positive) / len(positive),
        negative_grads[1],
    )


def fit_adam(
    gradient: GradientFn, positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit weights using mini-batch Adam with linear learning rate decay, centring inputs on the positives' mean."""
    centre = np.append(positives.mean(axis=0)[:-1], 0).astype(np.float32)
    positives = positives - centre
    unlabelled = unlabelled - centre
    weights, first_moment, second_moment = np.zeros((3, len(centre)), np.float32)
    rng = np.random.default_rng(0)
    datasets = (positives, unlabelled)
    batch_indices = [
        np.resize(rng.permutation(len(rows)), (STEPS, min(BATCH_SIZE, len(rows))))
        for rows in datasets
    ]
    penalty = L2_PENALTY * (1 + FEW_POSITIVES / len(positives))
    for step, step_indices in enumerate(zip(*batch_indices), 1):
        batches = [rows[indices] for rows, indices in zip(datasets, step_indices)]
        margin_grads = gradient(*(batch @ weights for batch in batches))
        grad = (
            margin_grads[0] @ batches[0]
            + margin_grads[1] @ batches[1]
            + penalty * np.append(weights[:-1], 0)
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3
        weights -= (
            LEARNING_RATE
            * (1 - step / (STEPS + 1))
            * first_moment
            / (1 - 0.9**step)
            / denominator
        )
    weights[-1] -= weights @ centre
    return weights


@dataclass(frozen=True)
class Prior:
    """Estimated class prior (the fraction of high-quality text) and its standard error."""

    share: float
    error: float = 0.0

    @classmethod
    def from_best_bin(cls, positives: np.ndarray, unlabelled: np.ndarray) -> Prior:
        """Estimate the prior from two held-out score histograms, using the tail ratio with the lowest upper bound."""
        sizes = positives.sum(), unlabelled.sum()
        if not all(sizes):
            return cls(0.5)
        positive_tail, unlabelled_tail = (
            np.cumsum(counts[::-1]) / size
            for counts, size in zip((positives, unlabelled), sizes)
        )
        positive_tail, unlabelled_tail = (
            positive_tail[positive_tail > 0],
            unlabelled_tail[positive_tail > 0],
        )
        slack = sum(math.sqrt(math.log(4 / BOUND_RISK) / (2 * size)) for size in sizes)
        best_bin = np.argmin((unlabelled_tail + slack) / positive_tail)
        rates = float(positive_tail[best_bin]), float(unlabelled_tail[best_bin])
        variance = sum(
            (rate * (1 - rate) + 1 / size) / size for rate, size in zip(rates, sizes)
        )
        return cls(min(rates[1] / rates[0], 1.0), math.sqrt(variance) / rates[0])

    def cautious(self) -> float:
        """Return a conservative prior for training.

        An underestimate only lowers the scores of high-quality text, whereas an overestimate causes false positives.
        """
        return max(0.95 * self.share - 2 * self.error, self.share / 2)


def _fit_shard_weights(
    gradient: GradientFn, positives: np.ndarray, shard: pa.Table
) -> Columns:
    weights = fit_adam(
        gradient,
        positives.astype(np.float32),
        _design_matrix(shard.sort_by("draw")["style"]),
    )
    return {
        "place": np.arange(len(weights)),
        "weight": weights,
        "rows": np.full(len(weights), len(shard)),
    }


def _train_weights(
    gradient: GradientFn, texts: DataFrame, max_positives: int
) -> np.ndarray | None:
    """Train one model per shard of ``texts`` against the trusted sample, then average the weights by shard size."""
    sample = texts.filter("trusted").orderBy("draw").limit(max_positives).toArrow()
    if not len(sample):
        return None
    positives = _design_matrix(sample.sort_by("draw")["style"]).astype(np.float16)
    sharded_df = texts.withColumn(
        "shard", pmod(shiftright("draw", 1), lit(texts.count() // SHARD_ROWS + 1))
    )
    fit_shard = partial(_fit_shard_weights, gradient, positives)
    weights_df = map_groups(
        sharded_df, ["shard"], fit_shard, "place int, weight float, rows bigint"
    )
    mean = (
        F.sum(col("weight").cast("decimal(18,9)") * col("rows")) / F.sum("rows")
    ).cast("double")
    return (
        weights_df.groupBy("place")
        .agg(mean.alias("weight"))
        .toArrow()
        .sort_by("place")["weight"]
        .to_numpy()
    )


def _score_histograms(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros((2, SCORE_BINS), np.int64)
    for batch in batches:
        bins = np.minimum(
            sigmoid(_margins(_design_matrix(batch["style"]), weights)) * SCORE_BINS,
            SCORE_BINS - 1,
        ).astype(int)
        counts[0] += np.bincount(
            bins[batch["trusted"].to_numpy(zero_copy_only=False)], minlength=SCORE_BINS
        )
        counts[1] += np.bincount(bins, minlength=SCORE_BINS)
    yield {
        "bin": np.arange(SCORE_BINS),
        "positives": counts[0],
        "unlabelled": counts[1],
    }


def _estimate_prior(texts: DataFrame, max_positives: int) -> Prior:
    is_train = pmod("draw", lit(2)) == 0
    weights = _train_weights(telling_apart, texts.filter(is_train), max_positives)
    if weights is None:
        return Prior(0.5)
    schema = "bin int, positives bigint, unlabelled bigint"
    counts_df = map_batches(
        texts.filter(~is_train), partial(_score_histograms, weights), schema
    )
    sums = [F.sum(name).alias(name) for name in ("positives", "unlabelled")]
    histograms = counts_df.groupBy("bin").agg(*sums).toArrow().sort_by("bin")
    return Prior.from_best_bin(
        histograms["positives"].to_numpy(), histograms["unlabelled"].to_numpy()
    )


def _score_texts(weights: np.ndarray, texts: pa.Array) -> Columns:
    """Compute the quality score of each text.

    Not a method, because Spark would then serialise the whole class, including driver-only training code.
    """
    inputs = _design_matrix(_extract_style_features(texts)["style"])
    return {
        "quality_score": sigmoid(_margins(inputs, weights)) * inputs[:, :-1].any(axis=1)
    }


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over `style_vectors`, and the `Prior` that it was trained with."""

    weights: np.ndarray
    prior: Prior

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted_df: DataFrame,
        max_positives: int = MAX_POSITIVES,
        prior: float | None = None,
    ) -> QualityClassifier:
        """Train on all ``docs``, using those with a ``doc_id`` in ``trusted_df`` as labelled positives.

        At most ``max_positives`` trusted texts, sampled by content hash, serve as positives in training. Pass ``prior``
        if the class prior is known. Texts are deduplicated by style vector, so copies and duplicate rows add no weight,
        and a text is trusted if any of its duplicates is. Null ids are never trusted, and texts that are null or have
        no words are ignored. If there are no trusted texts, training is skipped and every text with words scores 0.5.
        """
        if max_positives < 1 or not (prior is None or 0 < prior <= 1):
            raise ValueError(
                "max_positives must be positive, and a prior must lie in (0, 1]"
            )
        trusted_ids_df = (
            trusted_df.select(col("doc_id").cast("bigint"), lit(True).alias("trusted"))
            .dropna()
            .distinct()
        )
        features_df = docs.select(
            col("doc_id").cast("bigint"),
            apply_text_udf("text", _extract_style_features, "style binary")["style"],
        )
        with ScratchDirectory(docs.sparkSession) as scratch:
            features_df = scratch.store(features_df.toDF("doc_id", "style"))
            train_df = scratch.store(
                lookup(
                    features_df.filter(col("style") != lit(bytes(2 * STYLE_WIDTH))),
                    trusted_ids_df,
                    "doc_id",
                    "left",
                )
                .groupBy("style")
                .agg((count("trusted") > 0).alias("trusted"))
                .withColumn("draw", xxhash64("style"))
            )
            class_prior = (
                _estimate_prior(train_df, max_positives)
                if prior is None
                else Prior(prior)
            )
            weights = _train_weights(
                partial(non_negative_risk, class_prior.cautious()),
                train_df,
                max_positives,
            )
        return cls(
            np.zeros(STYLE_WIDTH + 1) if weights is None else weights, class_prior
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``quality_score`` column in [0, 1] to ``docs``, replacing any existing column of that name.

        The score depends only on the full, untruncated ``text``, so identical texts get the same score. Texts that are
        null or have no words score 0. No shuffle is needed, and empty input gives empty output.
        """
        return annotate(
            docs, partial(_score_texts, self.weights), "quality_score double"
        )
