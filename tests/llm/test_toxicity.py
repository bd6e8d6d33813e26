import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import run_sql
from tests.llm.corpus import (
    assign_fold,
    make_df,
    generate_text,
    table,
    with_conflicting_columns,
    write,
)
from tillroll.llm import jobs, stages
from tillroll.llm.label_model import LabelModel
from tillroll.llm.toxicity import THRESHOLD, ToxicityClassifier
from tillroll.llm.voters import (
    STANDARD_LABELING_FUNCTIONS,
    TokenizedBatch,
    mine_lexicons,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The abusive sentences and words below are synthetic test data.
UNSEEN_TOXIC_TERMS = ["grumbok", "grumbix", "zorfle"]


def generate_toxic_text(
    rng: random.Random, toxic_terms: list[str], length: int = 60
) -> str:
    tokens = generate_text(rng, length).split() + toxic_terms
    rng.shuffle(tokens)
    return " ".join(tokens)


def mine_terms(spark, rows: list[tuple[str, bool]]) -> dict[str, set[str]]:
    return {
        lf.name: set(lf.terms)
        for lf in mine_lexicons(make_df(spark, rows, "text string, toxic boolean"))
    }


def test_standard_labeling_functions_match_only_their_own_patterns():
    expected = {
        "You’re a total “IDIOT”.": {"insult", "personal attack"},
        "stupid, stupid weather": {"contempt", "repeated abuse"},
        "stupid, stupid weather " + "and rain " * 500: {"contempt"},
        "Oh sh*t, SHUT UP!!": {"masked profanity", "dismissal", "shouting"},
        "I will hurt you": {"threat"},
        "Scunthorpe's idiomatic dumbbells": set(),
        "": set(),
    }
    batch = TokenizedBatch(pa.array(list(expected)))
    votes = {lf.name: lf.votes(batch) for lf in STANDARD_LABELING_FUNCTIONS}
    assert [
        {name for name in votes if votes[name][i]} for i in range(len(expected))
    ] == list(expected.values())


def test_vote_uses_densest_window_within_document_boundaries():
    clean = ["rain"] * 20_000
    dense = [
        " ".join(clean[:offset] + ["idiot"] * 3 + clean[offset:])
        for offset in (0, 511, 9999, 20_000)
    ]
    sparse = [
        ("rain " * 400 + "idiot ") * 50,
        "rain " * 600 + "idiot idiot",
        "idiot idiot" + " rain" * 600,
    ]
    repeated_abuse_lf = next(
        lf for lf in STANDARD_LABELING_FUNCTIONS if lf.name == "repeated abuse"
    )
    assert (
        repeated_abuse_lf.votes(TokenizedBatch(pa.array(dense + sparse))).tolist()
        == [True] * 4 + [False] * 3
    )


def test_passages_cover_long_documents_and_preserve_original_text():
    tokens = [f"İȺẞ日W{i}" for i in range(600)]
    doc_indices, passages = TokenizedBatch(
        pa.array(["“" + "😀! ".join(tokens[:length]) for length in (0, 256, 600, 257)])
    ).passages()
    assert doc_indices.tolist() == [2, 2, 2, 2, 3, 3]
    assert passages.to_pylist() == [
        "😀! ".join(tokens[start : start + 256]) for start in (0, 128, 256, 344, 0, 1)
    ]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    recalls = np.array([0.8, 0.7, 0.6, 0.7, 0.5])
    false_positive_rates = np.array([0.02, 0.05, 0.01, 0.1, 0.2])
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], recalls, false_positive_rates
    )
    correlated_votes = votes[:, [4, 4]] ^ (rng.random((len(y_true), 2)) < 0.02)
    votes = np.hstack([votes, correlated_votes]).astype(np.int64)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )

    assert model.balance == pytest.approx(0.2, abs=0.02)
    assert model.recalls()[:5] == pytest.approx(recalls, abs=0.04)
    assert model.accuracies() == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.04
    )
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 4, 4]
    assert model.correlations()[4, 5] > 0.9 and abs(model.correlations()[0, 1]) < 0.05
    single_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0, 0], [0, 0, 0, 0, 1, 1, 1]])
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.01)


def test_mining_finds_toxic_terms_and_ignores_benign_words_in_duplicates(spark):
    rng = random.Random(0)
    rows = [
        (generate_toxic_text(rng, rng.sample(UNSEEN_TOXIC_TERMS, 2)), True)
        for _ in range(40)
    ]
    rows += [(generate_text(rng, 60), False) for _ in range(800)] + [
        ("an innocent bystander and a zorfle", True)
    ] * 500
    lexicons = {
        lf.name: set(lf.terms)
        for lf in mine_lexicons(make_df(spark, rows, "text string, toxic boolean"))
    }
    assert lexicons["telling words"] == set(UNSEEN_TOXIC_TERMS) and lexicons[
        "telling stems"
    ] == {"grum", "zorf"}
    assert "bystander" not in lexicons["repeated likely words"]


def test_mining_is_unaffected_by_heavily_duplicated_documents(spark):
    rng = random.Random(0)
    rows = [
        (generate_toxic_text(rng, rng.sample(UNSEEN_TOXIC_TERMS, 2)), True)
        for _ in range(40)
    ]
    rows += [(generate_text(rng, 200), False) for _ in range(260)]
    duplicates = [
        (generate_toxic_text(rng, UNSEEN_TOXIC_TERMS * 40, 20_000), True),
        (generate_toxic_text(rng, ["zorfle"]), False),
    ]
    lexicons = mine_terms(spark, rows + duplicates * len(rows))
    assert lexicons["telling words"] == set(UNSEEN_TOXIC_TERMS) and lexicons[
        "telling stems"
    ] == {"grum", "zorf"}
    assert lexicons == mine_terms(spark, rows + duplicates)


def test_mining_counts_contexts_exactly_at_any_cardinality(spark):
    term_counts = {
        "äöüßa": (7, 2),
        "b": (7, 3),
        "c": (70, 29),
        "d": (70, 30),
        "e": (700, 299),
        "f": (700, 300),
    }
    rows = [("", True), ("...", False)] + [
        ("w1 lone w2 lone w3 lone w4 lone", True)
    ] * 2
    for word, (context_count, clean_count) in term_counts.items():
        rows += [
            (f"{i}{word} {word} {i}{word} {word}", True) for i in range(context_count)
        ]
        rows += [(f"{word} " * clean_count, False)]
    lexicons = mine_terms(spark, rows)
    assert lexicons["repeated likely words"] == {"äöüßa", "c", "e"}
    assert lexicons["repeated likely stems"] == {"äöüß", "c", "e"}


def test_exceeding_max_terms_raises_instead_of_truncating(spark):
    rows = [
        (doc_id, f"w{doc_id} {UNSEEN_TOXIC_TERMS[doc_id % 3]}", True)
        for doc_id in range(12)
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, toxic boolean")
    lexicons = {lf.name: set(lf.terms) for lf in mine_lexicons(docs_df, max_terms=5)}
    assert lexicons["repeated likely words"] == set(UNSEEN_TOXIC_TERMS) and lexicons[
        "repeated likely stems"
    ] == {"grum", "zorf"}
    with pytest.raises(ValueError, match="more than 4 words and stems"):
        mine_lexicons(docs_df, max_terms=4)
    with pytest.raises(ValueError, match="more than 4 words and stems"):
        ToxicityClassifier.fit(docs_df, docs_df, max_terms=4)


def test_job_and_stage_forward_max_terms(spark, tmp_path):
    rows = [
        (doc_id, f"w{doc_id} {UNSEEN_TOXIC_TERMS[doc_id % 3]}") for doc_id in range(48)
    ]
    data_dir = write(
        tmp_path,
        documents=table(rows),
        labels=table([(doc_id, 1) for doc_id, _ in rows], LABELS_SCHEMA),
    )
    with pytest.raises(ValueError, match="more than 4 words and stems"):
        jobs.toxicity_scores(spark, data_dir, max_terms=4)
    with pytest.raises(ValueError, match="more than 4 words and stems"):
        stages.drop_toxic(spark, make_df(spark, rows), data_dir, max_terms=4)


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rng = random.Random(0)
    known_terms = ["idiot", "moron", "stupid", "trash", "bullshit"]
    texts = [
        generate_toxic_text(rng, rng.sample(known_terms, 3) + ["zorfle"])
        for _ in range(100)
    ]
    texts += [generate_text(rng, 60) for _ in range(500)]
    classifier = ToxicityClassifier.fit(
        with_conflicting_columns(make_df(spark, enumerate(texts))),
        max_training_rows=400,
    )
    report = {row["voter"]: row for row in classifier.voter_report()}
    assert (
        report["repeated abuse"]["accuracy"] > 0.9 and report["threat"]["recall"] < 0.05
    )

    text_with_toxic_suffix = generate_text(rng, 100_000) + " stupid idiot" * 1000
    eval_texts = [
        generate_toxic_text(rng, ["stupid", "idiot"]),
        text_with_toxic_suffix,
        generate_text(rng, 60),
        "zorfle ta",
        "unheard ta",
        "",
        None,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, text) for text in eval_texts * 2])
    )
    scores = [row["toxicity"] for row in classifier.score(docs_df).collect()]
    (
        toxic_score,
        long_score,
        clean_score,
        cooccurring_score,
        unseen_score,
        *empty_scores,
    ) = scores[: len(eval_texts)]
    assert (
        min(toxic_score, long_score) > THRESHOLD > clean_score
        and cooccurring_score > 1.5 * unseen_score
        and empty_scores == [0, 0]
    )
    assert scores[len(eval_texts) :] == pytest.approx(scores[: len(eval_texts)])


def test_detects_short_toxic_passage_anywhere_in_long_document(spark):
    rng = random.Random(0)
    lexicons = [UNSEEN_TOXIC_TERMS, ["idiot", "moron", "stupid"]]
    texts = [
        generate_toxic_text(rng, rng.sample(terms, 2)) for terms in lexicons * 60
    ] + [generate_text(rng, 60) for _ in range(800)]
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id < 120)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    classifier = ToxicityClassifier.fit(make_df(spark, enumerate(texts)), labels_df)

    clean_tokens = generate_text(rng, 20_000).split()
    toxic_passages = [generate_toxic_text(rng, terms[:2], 30) for terms in lexicons]
    eval_docs = [clean_tokens] + [
        [*clean_tokens[:offset], passage, *clean_tokens[offset:]]
        for passage in toxic_passages
        for offset in (0, 10_225, 20_000)
    ]
    scored = (
        classifier.score(make_df(spark, enumerate(map(" ".join, eval_docs))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["toxicity"] >= THRESHOLD for row in scored] == [False] + [True] * 6


def test_held_out_documents_are_scored_without_label_leakage(spark, tmp_path):
    rng = random.Random(1)
    ground_truth = {doc_id: doc_id % 8 == 0 for doc_id in range(1200)}
    docs = [
        (
            doc_id,
            generate_toxic_text(rng, rng.choices(UNSEEN_TOXIC_TERMS, k=2) * is_toxic),
        )
        for doc_id, is_toxic in ground_truth.items()
    ]
    labels = [
        (doc_id, int(is_toxic != (assign_fold(doc_id, 4) == 2)))
        for doc_id, is_toxic in ground_truth.items()
        if doc_id % 3
    ]
    labels += [(3, None), (8, 0), (None, 1), (9999, 1)]
    scored = jobs.toxicity_scores(
        spark,
        write(tmp_path, documents=table(docs), labels=table(labels, LABELS_SCHEMA)),
    ).collect()
    assert {row["doc_id"]: (row["held_out"], row["predicted"]) for row in scored} == {
        doc_id: (assign_fold(doc_id, 4) == 2, int(is_toxic))
        for doc_id, is_toxic in ground_truth.items()
    }


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in run_sql("FROM labels", data_root / "sf0.1").to_pylist()
    }
    held_out = (
        jobs.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    y_pred, y_true = np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in held_out
            if row.doc_id in labels
        ]
    ).T
    assert (
        y_pred @ y_true / y_pred.sum() > 0.95 and y_pred @ y_true / y_true.sum() > 0.9
    )
