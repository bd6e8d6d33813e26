"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a separate logistic classifier over byte n-grams and words.
Codewords are far apart in Hamming distance, so some classifiers can be wrong without changing the prediction. Decoding
is loss-weighted (Escalera, Pujol and Radeva, 2010): each bit penalises a language by its classifier's loss, weighted by
that classifier's accuracy on the language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if

from tillroll.llm.arrays import owners, to_lists
from tillroll.llm.batches import (
    Columns,
    annotate,
    map_batches,
    map_texts,
    text_or_empty,
)
from tillroll.llm.linear import (
    FEATURE_BITS,
    FEATURES_SCHEMA,
    NUM_FEATURES,
    SparseFeatures,
    fit_logistic,
    sample_training_rows,
)
from tillroll.llm.storage import ScratchDirectory
from tillroll.llm.words import ALPHANUMERIC, Words, folded
from tillroll.session import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
NGRAM_BYTES = (2, 3, 4)

_MAX_EXHAUSTIVE_LANGUAGES = 5
_RANDOM_CODE_TRIALS = 50
_KNUTH_MULTIPLIER = 2654435761
_LETTER_OR_SPACE = np.array(
    [byte if chr(byte).isalpha() or byte >= 0x80 else 0x20 for byte in range(256)],
    np.uint8,
)


def build_codewords(languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for a few languages, otherwise the best random trial."""
    if languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return 2 * ((splits >> np.arange(languages)[:, None]) & 1) - 1
    balanced_code = np.tile(
        2 * (np.arange(languages) % 2)[:, None] - 1, math.ceil(6 * math.log2(languages))
    )
    rng = np.random.default_rng(0)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)),
        key=separation,
    )


def separation(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(distances[np.triu_indices(len(code), 1)].min(initial=code.shape[1]))


def _extract_features(texts: pa.Array) -> SparseFeatures:
    words = Words.of(folded(texts), ALPHANUMERIC)
    letters = _LETTER_OR_SPACE[words.data]
    offsets = np.append(
        words.text_starts - 1, len(letters) - 9
    )  # include the space preceding each text
    text_idx = owners(offsets).astype(np.uint32)
    windows = np.ndarray(offsets[-1], "<u4", letters, strides=(1,))
    is_letter = letters != 0x20

    # An n-gram must contain a letter and may have spaces only at its ends, so it never spans words or texts.
    occurrences = [(owners(words.offsets), words.hashes() >> (64 - FEATURE_BITS))]
    is_valid = is_letter[: len(text_idx)] | is_letter[1 : len(text_idx) + 1]
    for size in NGRAM_BYTES:
        ngram_hashes = (windows[is_valid] & (256**size - 1)) * _KNUTH_MULTIPLIER >> (
            32 - FEATURE_BITS
        )
        occurrences.append((text_idx[is_valid], ngram_hashes))
        is_valid = is_valid & is_letter[size - 1 : len(text_idx) + size - 1]
    return SparseFeatures.counted(len(texts), occurrences).with_dense(
        np.ones((len(texts), 1))
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


@dataclass(frozen=True)
class LanguageIdentifier:
    """``weights`` has one column per bit; ``reliability[language, bit]`` is that bit's accuracy on the language."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_training_rows: int = 12_000, seed: int = 0
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        The classifiers are trained on a sample of up to roughly ``max_training_rows`` full texts, with duplicate rows
        counted once. Half of the sample is allocated equally across languages so that rare ones are represented.
        """
        labelled_df = docs.select(
            "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
        ).dropna(subset="lang")
        counts = dict(
            sorted(labelled_df.groupBy("lang").count().head(MAX_LANGUAGES + 1))
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        code = build_codewords(len(counts))
        total = sum(counts.values())
        sampling_rates = [
            {
                "lang": lang,
                "language": index,
                "share": max_training_rows * (1 / total + 1 / len(counts) / count) / 2,
            }
            for index, (lang, count) in enumerate(counts.items())
        ]
        sampling_rates = create_small_df(
            docs.sparkSession, sampling_rates, "lang string, language int, share double"
        )
        sample_df = sample_training_rows(
            labelled_df.join(broadcast(sampling_rates), "lang"), col("share"), seed
        )
        examples_df = map_texts(
            sample_df.select("language", "draw", "text"),
            partial(_build_examples, code),
            f"language int, draw double, targets array<float>, {FEATURES_SCHEMA}",
        )
        with ScratchDirectory(docs.sparkSession) as scratch:
            examples_df = scratch.store(examples_df)
            weights = fit_logistic(examples_df, NUM_FEATURES + 1, code.shape[1])
            return cls(
                tuple(counts),
                code,
                weights,
                _estimate_reliability(examples_df, code, weights),
            )

    def identify(self, docs: DataFrame, min_lead: float = 0.1) -> DataFrame:
        """Predict each document's language using only its full ``text``. No shuffle is required.

        Adds ``lang_pred``, ``lang_score`` (confidence from 0 to 1, normalised over the trained languages) and
        ``ambiguous`` (the margin over the runner-up is below ``min_lead``), replacing input columns of those names.
        Ties go to the language that sorts first. A text that is null or has no letters is labelled ``und``, scored 0
        and marked ambiguous, as is every text if the model has no languages. Rows are processed independently, so
        duplicates are preserved.
        """
        predict_fn = partial(
            _predict_languages,
            self.languages,
            self.code,
            self.weights,
            self.reliability,
            min_lead,
        )
        return annotate(
            docs, predict_fn, "lang_pred string, lang_score double, ambiguous boolean"
        )


def decode(
    margins: np.ndarray, code: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return scores per text and language as a softmax over the negative loss-weighted distances to the codewords."""
    bit_weights = reliability / reliability.sum(axis=1, keepdims=True)
    distances = sum(
        np.logaddexp(0, -bit * margins) @ (bit_weights * (code == bit)).T
        for bit in (1, -1)
    )
    # The bits that distinguish two codewords rely on the same evidence, so rescale to count that evidence once.
    distances *= code.shape[1] / max(separation(code), 1)
    scores = np.exp(distances.min(axis=1, keepdims=True) - distances)
    return scores / scores.sum(axis=1, keepdims=True)


def _predict_languages(
    languages: tuple[str, ...],
    code: np.ndarray,
    weights: np.ndarray,
    reliability: np.ndarray,
    min_lead: float,
    texts: pa.Array,
) -> Columns:
    scores = np.zeros(
        (len(texts), len(languages) + 2)
    )  # first column is "und"; the last guarantees a runner-up
    if languages:
        scores[:, 1:-1] = decode(
            _extract_features(texts).margins(weights), code, reliability
        )
        scores[~_has_letter(texts).to_numpy(zero_copy_only=False)] = 0
    runner_up, best = np.sort(scores, axis=1)[:, -2:].T
    return {
        "lang_pred": pa.array([UNDETERMINED, *languages]).take(scores.argmax(axis=1)),
        "lang_score": best,
        "ambiguous": (best == 0) | (best - runner_up < min_lead),
    }


def _build_examples(code: np.ndarray, rows: pa.RecordBatch) -> Columns:
    rows = rows.filter(_has_letter(rows["text"]))
    target_bits = (code[rows["language"].to_numpy()] > 0).astype(np.float32)
    return {
        "language": rows["language"],
        "draw": rows["draw"],
        "targets": to_lists(
            target_bits.ravel(), code.shape[1] * np.arange(len(rows) + 1)
        ),
        **_extract_features(rows["text"]).columns(),
    }


def _estimate_reliability(
    examples_df: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each classifier's accuracy on each language, with Laplace (add-one) smoothing."""

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lang_idx = batch["language"].to_numpy()
            cell = lang_idx[:, None] * code.shape[1] + np.arange(code.shape[1])
            yield {
                "cell": cell.ravel(),
                "right": (
                    SparseFeatures.read(batch).margins(weights) * code[lang_idx] > 0
                ).ravel(),
            }

    accuracy_expr = (count_if("right") + 1) / (F.count("*") + 2)
    reliability = np.full(code.size, 0.5)
    for cell, accuracy in (
        map_batches(examples_df, evaluate_batches, "cell int, right boolean")
        .groupBy("cell")
        .agg(accuracy_expr)
        .collect()
    ):
        reliability[cell] = accuracy
    return reliability.reshape(code.shape)
