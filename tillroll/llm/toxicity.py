"""Toxicity classification using weak supervision.

1. Lexicon and regex labeling functions vote on every document (`voters`). Any labels are used to mine more lexicons.
2. A generative label model estimates the accuracies and correlations of the labeling functions from the votes on all
   documents (`label_model`), and converts each document's votes into a probability of being toxic.
3. A linear classifier over words, stems and votes is trained on those probabilities. It also learns words that
   co-occur with the matched terms, so it generalises to texts on which no labeling function fires.
4. Long texts are scored both whole and in overlapping passages, so that clean text does not dilute a toxic passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.llm.arrays import to_lists
from tillroll.llm.batches import Columns, annotate, map_texts, runs, text_or_empty
from tillroll.llm.label_model import LabelModel
from tillroll.llm.linear import (
    FEATURE_BITS,
    FEATURES_SCHEMA,
    NUM_FEATURES,
    SparseFeatures,
    fit_logistic,
    sigmoid,
    sample_training_rows,
)
from tillroll.llm.storage import ScratchDirectory
from tillroll.llm.voters import (
    MAX_MINED_TERMS,
    STANDARD_LABELING_FUNCTIONS,
    TokenizedBatch,
    LabelingFunction,
    mine_lexicons,
)
from tillroll.operators.joins import lookup

MAX_LABELING_FUNCTIONS = (
    20  # limits the number of distinct vote patterns passed to the label model
)
THRESHOLD = 0.3


def _compute_votes(
    voters: Sequence[LabelingFunction], batch: TokenizedBatch
) -> np.ndarray:
    return np.column_stack([voter.votes(batch) for voter in voters]).astype(np.int64)


def _extract_features(batch: TokenizedBatch, votes: np.ndarray) -> SparseFeatures:
    word_buckets = batch.word_hashes >> (64 - FEATURE_BITS)
    stem_buckets = batch.stem_hashes & (NUM_FEATURES - 1)
    term_features = SparseFeatures.counted(
        len(votes), [(batch.owners, word_buckets), (batch.owners, stem_buckets)]
    )
    return term_features.with_dense(np.insert(votes, 0, 1, axis=1))


def _vote_patterns(voters: Sequence[LabelingFunction], texts: pa.Array) -> Columns:
    return {
        "pattern": _compute_votes(voters, TokenizedBatch(texts))
        @ (1 << np.arange(len(voters)))
    }


def _with_labels(df: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return df.withColumn("toxic", lit(None).cast("boolean"))
    return lookup(df, labels, "doc_id", "left")


def _fit_label_model(
    docs: DataFrame, labels: DataFrame | None, voters: Sequence[LabelingFunction]
) -> tuple[LabelModel, int]:
    """Fit the label model on the votes for all documents and return it with the document count."""
    patterns = _with_labels(
        annotate(docs, partial(_vote_patterns, voters), "pattern bigint"), labels
    )
    counts = (
        patterns.groupBy("pattern", col("toxic").cast("double").alias("label"))
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("pattern", "ascending"), ("label", "ascending")])
    votes = (counts["pattern"].to_numpy()[:, None] >> np.arange(len(voters))) & 1
    doc_counts = counts["count"].to_numpy()
    initial_probs = 1 - (1 - votes * [voter.trust for voter in voters]).prod(axis=1)
    return LabelModel.fit(
        votes, doc_counts, counts["label"].to_numpy(), initial_probs
    ), int(doc_counts.sum())


def _build_training_examples(
    voters: Sequence[LabelingFunction], label_model: LabelModel, docs: pa.RecordBatch
) -> Columns:
    batch = TokenizedBatch(docs["text"])
    votes = _compute_votes(voters, batch)
    labels = docs["toxic"].cast(pa.float64()).to_numpy(zero_copy_only=False)
    targets = np.where(np.isnan(labels), label_model.posterior(votes), labels).astype(
        np.float32
    )
    return {
        "draw": docs["draw"],
        "targets": to_lists(targets, np.arange(len(docs) + 1)),
        **_extract_features(batch, votes).columns(),
    }


def _margins(
    voters: Sequence[LabelingFunction], weights: np.ndarray, batch: TokenizedBatch
) -> np.ndarray:
    return _extract_features(batch, _compute_votes(voters, batch)).margins(weights)[
        :, 0
    ]


def _score_texts(
    voters: Sequence[LabelingFunction], weights: np.ndarray, texts: pa.Array
) -> Columns:
    batch = TokenizedBatch(texts)
    margins, (text_idx, passages) = _margins(voters, weights, batch), batch.passages()
    for rows in runs(passages):
        np.maximum.at(
            margins,
            text_idx[rows],
            _margins(voters, weights, TokenizedBatch(passages[rows])),
        )
    return {"toxicity": sigmoid(margins) * (batch.words.counts() > 0)}


@dataclass(frozen=True)
class ToxicityClassifier:
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        voters: Sequence[LabelingFunction] = STANDARD_LABELING_FUNCTIONS,
        max_training_rows: int = 20_000,
        seed: int = 0,
        max_terms: int = MAX_MINED_TERMS,
    ) -> ToxicityClassifier:
        """Train on the ``text`` of ``docs`` and optional ``labels`` (``toxic`` as 0 or 1 for some ``doc_id`` values).

        Lexicon mining uses all labelled documents and the label model uses all documents. Only the linear classifier
        trains on a sample, of up to roughly ``max_training_rows`` whole texts, with duplicate rows counted once. Null
        labels and labels for unknown documents are ignored, and conflicting labels for an id resolve to toxic.
        Raises `ValueError` instead of truncating if mining finds more than ``max_terms`` words and stems.
        """
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        with ScratchDirectory(docs.sparkSession) as scratch:
            if labels is not None:
                labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
                labels = scratch.store(
                    labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                )
                voters = [
                    *voters,
                    *mine_lexicons(lookup(texts, labels, "doc_id"), max_terms),
                ]
            if not 0 < len(voters) <= MAX_LABELING_FUNCTIONS:
                raise ValueError(
                    f"there must be 1 to {MAX_LABELING_FUNCTIONS} voters, mined ones included"
                )
            label_model, num_docs = _fit_label_model(texts, labels, voters)

            sample = _with_labels(
                sample_training_rows(
                    texts, lit(max_training_rows / max(num_docs, 1)), seed
                ),
                labels,
            )
            schema = f"draw double, targets array<float>, {FEATURES_SCHEMA}"
            examples = scratch.store(
                map_texts(
                    sample,
                    partial(_build_training_examples, voters, label_model),
                    schema,
                )
            )
            return cls(
                tuple(voters),
                label_model,
                fit_logistic(examples, NUM_FEATURES + 1 + len(voters), 1),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score from 0 to 1 to ``docs``, computed from the ``text`` column only.

        The score is the maximum over the whole text and its passages (see `TokenizedBatch.passages`).
        Null texts and texts with no words score 0. Rows are scored independently, so duplicates are preserved and
        there is no shuffle. An existing ``toxicity`` column is replaced.
        """
        return annotate(
            docs, partial(_score_texts, self.voters, self.weights), "toxicity double"
        )

    def voter_report(self) -> list[dict]:
        """Return each labeling function's accuracy, recall and strongest dependency, as the label model estimates."""
        model = self.label_model
        correlations = self.label_model.correlations()
        return [
            {
                "voter": self.voters[idx].name,
                "accuracy": float(model.accuracies()[idx]),
                "recall": float(model.recalls()[idx]),
                "depends_on": (
                    self.voters[parent_idx].name if parent_idx != idx else None
                ),
                "correlation": (
                    float(correlations[idx, parent_idx]) if parent_idx != idx else None
                ),
            }
            for idx, parent_idx in enumerate(model.parents)
        ]
