"""Tests for the quality classifier. All texts, including the deliberately corrupted ones, are synthetic."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_fold,
    make_df,
    generate_text,
    with_conflicting_columns,
    words,
    write,
)
from tillroll.llm import jobs, quality
from tillroll.llm.quality import THRESHOLD, Prior, QualityClassifier
from tillroll.llm.style import STYLE_WIDTH, style_vectors

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(word for word in text.split()[:9] for _ in range(12)),
]


def make_mixed_corpus(size: int, good_share: float) -> tuple[list[tuple], set[int]]:
    rng = random.Random(size)
    positive_ids = {doc_id for doc_id in range(size) if rng.random() < good_share}
    texts = (generate_text(rng, rng.randint(30, 120)) for _ in range(size))
    return [
        (n, text if n in positive_ids else rng.choice(TEXT_CORRUPTIONS)(text))
        for n, text in enumerate(texts)
    ], positive_ids


def fit_classifier(spark, docs, trusted_ids, **kwargs) -> QualityClassifier:
    trusted_ids_df = make_df(
        spark, [(doc_id,) for doc_id in trusted_ids], "doc_id bigint"
    )
    return QualityClassifier.fit(
        with_conflicting_columns(make_df(spark, docs)),
        with_conflicting_columns(trusted_ids_df),
        **kwargs,
    )


def scores(spark, classifier, docs) -> list[float]:
    scored_df = classifier.score(
        with_conflicting_columns(make_df(spark, docs)).withColumnRenamed(
            "score", "quality_score"
        )
    )
    return scored_df.toArrow()["quality_score"].to_pylist()


def test_style_vectors_match_reference_and_are_batch_independent():
    texts = [*EDGE_CASE_TEXTS, "a a a b\na a a b\n\nc d e f g c d e f g", "Tail"]
    vectors = style_vectors(pa.array(texts))
    assert vectors.shape == (len(texts), STYLE_WIDTH)
    for text, vector in zip(texts, vectors):
        assert np.array_equal(vector, style_vectors(pa.array([text], pa.string()))[0])
        if not (tokens := words(text)):
            assert not vector.any()
            continue
        ngrams = [
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        ]
        lines = [tuple(words(line)) for line in text.split("\n") if words(line)]
        adjacent_repeats = sum(a == b for a, b in zip(tokens, tokens[1:]))
        top_word_repeats = max(Counter(tokens).values()) - 1
        duplicate_ratios = [
            1 - len(set(items)) / len(items) for items in (tokens, ngrams, lines)
        ]
        assert vector[-8:-3] == pytest.approx(
            [
                adjacent_repeats / len(tokens),
                duplicate_ratios[0],
                top_word_repeats / len(tokens),
                *duplicate_ratios[1:],
            ]
        )


@pytest.mark.parametrize("shift", [0.0, 6.0])
def test_gradients_match_finite_differences_and_correct_negative_risk(shift):
    rng = np.random.default_rng(0)
    margins = np.append(rng.normal(shift, 1, 5), rng.normal(0, 1, 7))
    prior = 0.6

    def compute_risks(logits: np.ndarray) -> tuple[float, float]:
        positive_risk = prior * np.log1p(np.exp(-logits[:5])).mean()
        return (
            positive_risk,
            np.log1p(np.exp(logits[5:])).mean()
            - prior * np.log1p(np.exp(logits[:5])).mean(),
        )

    objective = (
        (lambda logits: -compute_risks(logits)[1])
        if shift
        else (lambda logits: sum(compute_risks(logits)))
    )
    assert (compute_risks(margins)[1] < 0) == bool(shift)
    numerical_gradients = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(12)
    ]
    gradients = quality.non_negative_risk(prior, margins[:5], margins[5:])
    assert np.concatenate(gradients) == pytest.approx(numerical_gradients, abs=1e-6)


def test_non_negative_correction_prevents_overfitting_to_labelled_positives():
    def uncorrected_risk(positive, unlabelled):
        return np.full(len(positive), -0.5 / len(positive)), quality.sigmoid(
            unlabelled
        ) / len(unlabelled)

    rng = np.random.default_rng(0)
    features = np.hstack([rng.normal(0, 0.3, (2040, 300)), np.ones((2040, 1))]).astype(
        np.float32
    )
    features[1040:, :4] += 1
    is_positive = np.arange(2000) < 1000
    accuracies = [
        np.mean(
            (
                features[40:] @ quality.fit_adam(risk_fn, features[:40], features[40:])
                > 0
            )
            == is_positive
        )
        for risk_fn in (partial(quality.non_negative_risk, 0.5), uncorrected_risk)
    ]
    assert accuracies[0] > 0.95 and accuracies[1] < 0.8


def test_best_bin_prior_is_robust_to_sparse_top_bin_and_low_score_bins():
    positives = np.array([0, 0, 500, 495, 5])
    unlabelled = np.array([3000, 1000, 3000, 2999, 1])
    assert Prior.from_best_bin(positives, unlabelled).share == pytest.approx(0.6)
    assert Prior.from_best_bin(0 * positives, unlabelled) == Prior(0.5)


@pytest.mark.parametrize(("good_share", "shard_rows"), [(0.3, 50_000), (0.8, 700)])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark, monkeypatch, good_share, shard_rows
):
    monkeypatch.setattr(quality, "SHARD_ROWS", shard_rows)
    docs, positive_ids = make_mixed_corpus(3000, good_share)
    classifier = fit_classifier(
        spark,
        docs,
        [doc_id for doc_id in positive_ids if doc_id % 2],
        max_positives=400,
    )
    assert classifier.prior.share == pytest.approx(good_share, abs=0.05)
    predictions = np.array(scores(spark, classifier, docs)) >= THRESHOLD
    assert np.mean(predictions == [doc_id in positive_ids for doc_id, _ in docs]) > 0.99


def test_classifier_is_invariant_to_duplicates_nulls_and_row_order(spark):
    docs, positive_ids = make_mixed_corpus(600, 0.7)
    trusted_ids = sorted(positive_ids)[::2]
    duplicates = [
        (1000 + i, docs[min(set(range(600)) - positive_ids)][1]) for i in range(400)
    ]
    edge_cases = [(None, docs[0][1]), (2000, None), (2001, " "), *docs[:50]]
    baseline_model = fit_classifier(spark, docs, trusted_ids)
    noisy_model = fit_classifier(
        spark, edge_cases + docs[::-1] + duplicates, [None, 2000, *trusted_ids * 2]
    )
    assert baseline_model.prior == noisy_model.prior and np.array_equal(
        baseline_model.weights, noisy_model.weights
    )

    long_text = " ".join(text for doc_id, text in docs if doc_id in positive_ids)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        long_text + TEXT_CORRUPTIONS[1](long_text) * 20,
    ]
    actual = scores(spark, baseline_model, list(enumerate(texts)))
    assert actual[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in actual)
    assert actual[-3] == actual[-2] > THRESHOLD > actual[-1]


def test_fit_without_trusted_ids_or_documents_returns_neutral_model(spark):
    for docs, trusted_ids in (([], [1]), ([(1, "some words")], [])):
        classifier = fit_classifier(spark, docs, trusted_ids)
        assert scores(spark, classifier, [(1, "some words"), (2, None)]) == [0.5, 0]
    assert scores(spark, classifier, []) == []
    with pytest.raises(ValueError):
        fit_classifier(spark, [], [], prior=0)


def test_quality_job_is_accurate_on_holdout_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.1"
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_scores(spark, str(data_dir)).collect()
    }
    labels = run_sql("SELECT doc_id, quality FROM labels", data_dir).to_pylist()
    assert all(
        row.held_out == (assign_fold(doc_id, 5) == 0)
        for doc_id, row in rows_by_id.items()
    )
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        class_rows = [
            rows_by_id[row["doc_id"]] for row in labels if row["quality"] == label
        ]
        assert (
            np.mean([row.predicted == label for row in class_rows if row.held_out])
            > min_recall
        )

    flipped_labels = [
        {**row, "quality": row["quality"] ^ rows_by_id[row["doc_id"]].held_out}
        for row in labels
    ]
    write(
        tmp_path,
        documents=run_sql("FROM documents", data_dir),
        labels=pa.Table.from_pylist(flipped_labels),
    )
    assert {
        row.doc_id: row for row in jobs.quality_scores(spark, str(tmp_path)).collect()
    } == rows_by_id


def test_scoring_serializes_weights_without_training_code(spark):
    docs_df = spark.createDataFrame(
        [(1, "a few plain words"), (2, None)], "doc_id bigint, text string"
    )
    scored_df = QualityClassifier(np.zeros(STYLE_WIDTH + 1), Prior(0.5)).score(docs_df)
    assert {row.doc_id: row.quality_score for row in scored_df.collect()} == {
        1: 0.5,
        2: 0.0,
    }
