"""Logistic regression classifiers over hashed text features, trained on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from tillroll.llm.arrays import (
    from_binary,
    from_lists,
    run_offsets,
    segment_sums,
    to_binary,
)
from tillroll.llm.batches import Columns, map_groups

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

SHARD_FEATURES = 3_000_000
EPOCHS = 4
MIN_STEPS = 4000
LEARNING_RATE = 0.5

FEATURES_SCHEMA = "indices binary, values binary"
_RANDOM_RESOLUTION = 1 << 40


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix in CSR format, with one row per text. Indices are unique within each row."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counted(
        cls, num_texts: int, occurrences: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> SparseFeatures:
        """Build log-scaled, L2-normalized counts from pairs of text indices and feature indices."""
        key_type = np.uint32 if num_texts * NUM_FEATURES <= 1 << 32 else np.uint64
        keys = [
            rows.astype(key_type) << FEATURE_BITS | cols.astype(key_type)
            for rows, cols in occurrences
        ]
        keys = np.sort(np.concatenate(keys))
        bounds = run_offsets(keys)
        keys = keys[bounds[:-1]]
        values = 1 + np.log(np.diff(bounds).astype(np.float32))
        offsets = np.searchsorted(
            keys >> FEATURE_BITS, np.arange(num_texts + 1, dtype=key_type)
        )
        values /= np.repeat(np.sqrt(segment_sums(values**2, offsets)), np.diff(offsets))
        return cls((keys & (NUM_FEATURES - 1)).astype(np.int32), values, offsets)

    @classmethod
    def read(cls, batch: pa.Table | pa.RecordBatch) -> SparseFeatures:
        indices, offsets = from_binary(batch["indices"], np.int32)
        return cls(indices, from_binary(batch["values"], np.float32)[0], offsets)

    def columns(self) -> Columns:
        return {
            "indices": to_binary(self.indices, self.offsets),
            "values": to_binary(self.values, self.offsets),
        }

    def with_dense(self, dense: np.ndarray) -> SparseFeatures:
        """Return these features with the columns of ``dense`` appended, at indices starting from `NUM_FEATURES`."""
        num_texts, num_dense = dense.shape
        insert_positions = np.repeat(self.offsets[1:], num_dense)
        return SparseFeatures(
            np.insert(
                self.indices,
                insert_positions,
                np.tile(NUM_FEATURES + np.arange(num_dense), num_texts),
            ),
            np.insert(self.values, insert_positions, dense.ravel()),
            self.offsets + num_dense * np.arange(num_texts + 1),
        )

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (self.indices[start:end], self.values[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds for each text and classifier. ``weights`` has one column per classifier."""
        margins = [
            values @ weights.take(indices, axis=0) for indices, values in self.rows()
        ]
        return np.array(margins, np.float64).reshape(len(margins), weights.shape[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _deterministic_rand(seed: int) -> Column:
    """Hash ``doc_id`` and ``text`` to a pseudorandom value in [0, 1). Ids alone may be null or duplicated."""
    return (
        pmod(xxhash64("doc_id", "text", lit(seed)), lit(_RANDOM_RESOLUTION))
        / _RANDOM_RESOLUTION
    )


def sample_training_rows(docs: DataFrame, fraction: Column, seed: int) -> DataFrame:
    """Sample about ``fraction`` of the deduplicated rows, adding each row's random value as ``draw``."""
    return (
        docs.withColumn("draw", _deterministic_rand(seed))
        .filter(col("draw") < fraction)
        .distinct()
    )


def _adagrad(
    features: SparseFeatures, targets: np.ndarray, num_features: int
) -> np.ndarray:
    weights = np.zeros((num_features, targets.shape[1]), np.float32)
    grad_sq_sums = np.full(num_features, 0.01, np.float32)
    rows = features.rows()
    rng = np.random.default_rng(0)
    for _ in range(max(EPOCHS, MIN_STEPS // len(rows))):
        for row_idx in rng.permutation(len(rows)):
            indices, values = rows[row_idx]
            active_weights = weights.take(indices, axis=0)
            errors = sigmoid(values @ active_weights) - targets[row_idx]
            grad_sq_sums[indices] = new_sums = grad_sq_sums.take(
                indices
            ) + values**2 * (errors @ errors / len(errors))
            weights[indices] = active_weights - np.outer(
                LEARNING_RATE * values / np.sqrt(new_sums), errors
            )
    return weights


def _make_shard_trainer(num_features: int) -> Callable[[pa.Table], Columns]:
    def train(shard: pa.Table) -> Columns:
        shard = shard.sort_by([("draw", "ascending"), ("indices", "ascending")])
        weights = _adagrad(
            SparseFeatures.read(shard),
            from_lists(shard["targets"])[0].reshape(len(shard), -1),
            num_features,
        )
        nonzero_indices = np.flatnonzero(weights)
        return {"place": nonzero_indices, "weight": weights.ravel()[nonzero_indices]}

    return train


def fit_logistic(
    examples: DataFrame, num_features: int, num_classifiers: int
) -> np.ndarray:
    """Fit several classifiers at once and return their weight matrix, which is all zeros if there are no examples.

    ``examples`` is a materialized table with the `FEATURES_SCHEMA` columns, ``targets`` (a probability per classifier)
    and ``draw``. It is split into shards of about `SHARD_FEATURES` feature values, a task runs AdaGrad on each shard,
    and Spark averages the weights. Shard assignment and row order are derived from ``draw``, so the result does not
    depend on the input partitioning.
    """
    weights = np.zeros(num_features * num_classifiers, np.float32)
    num_values = examples.agg(F.sum(length("indices") / 4)).first()[0]
    if num_values and num_classifiers:
        num_shards = int(num_values // SHARD_FEATURES) + 1
        sharded = examples.withColumn("shard", pmod(xxhash64("draw"), lit(num_shards)))
        fitted = map_groups(
            sharded,
            ["shard"],
            _make_shard_trainer(num_features),
            "place int, weight float",
        )
        averaged = (
            fitted.groupBy("place")
            .agg((F.sum("weight") / num_shards).cast("float").alias("weight"))
            .toArrow()
        )
        weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
    return weights.reshape(num_features, num_classifiers)
