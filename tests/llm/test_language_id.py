import random

import numpy as np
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
from tillroll.llm import jobs
from tillroll.llm.language_id import (
    LanguageIdentifier,
    build_codewords,
    decode,
    separation,
)

# Synthetic languages; the first two share most of their syllables.
SYLLABLES = {
    "aa": "ta ri mo ne lu sa",
    "ab": "ta ri mo ne zu ke",
    "cy": "да не по ро ми ст",
    "el": "κα το με πο λι ση",
    "ja": "の に は を た で",
    "ng": "ng wh ai oo ke ua",
    "sk": "sk rt vl zd př ch",
}


@pytest.mark.parametrize(
    ("languages", "least_separation"), [(2, 1), (4, 4), (5, 8), (7, 7), (60, 8)]
)
def test_decoding_corrects_bit_errors_below_half_the_min_hamming_distance(
    languages, least_separation
):
    codewords = build_codewords(languages)
    rng = np.random.default_rng(0)
    assert (
        separation(codewords) >= least_separation
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )
    margins = 3.0 * codewords
    for row in margins:
        row[rng.choice(len(row), (separation(codewords) - 1) // 2, replace=False)] *= -1
    assert decode(margins, codewords, np.ones(codewords.shape)).argmax(
        axis=1
    ).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[-3.0, 1.0, 1.0]])
    assert decode(margins, codewords, np.ones((2, 3))).argmax() == 1
    assert decode(margins, codewords, np.array([[0.2, 1, 1], [1, 1, 1]])).argmax() == 0


def test_identifies_held_out_documents_without_their_labels(
    spark, corpus_dir, tmp_path
):
    docs = run_sql("SELECT doc_id, text, lang FROM documents", corpus_dir).to_pylist()
    masked_rows = [
        (
            doc["doc_id"],
            doc["text"],
            "xx" if assign_fold(doc["doc_id"], 4) == 2 else doc["lang"],
        )
        for doc in docs
    ]
    predictions_df = jobs.document_languages(
        spark, write(tmp_path, documents=table(masked_rows))
    )
    predictions_by_id = {row["doc_id"]: row for row in predictions_df.collect()}
    is_correct = []
    for doc in docs:
        row = predictions_by_id[doc["doc_id"]]
        assert (
            row["held_out"] == (assign_fold(doc["doc_id"], 4) == 2)
            and 0 <= row["score"] <= 1
        )
        assert row["lang_pred"] in (
            ("de", "en", "es", "fr")
            if any(map(str.isalpha, doc["text"] or ""))
            else ("und",)
        )
        if row["held_out"] and doc["lang"]:
            is_correct.append(row["lang_pred"] == doc["lang"])
    assert len(predictions_by_id) == len(docs) and np.mean(is_correct) > 0.95


def test_handles_multiple_scripts_rare_languages_and_mixed_texts(spark):
    rng = random.Random(0)
    labels = [*SYLLABLES] * 12 + ["aa"] * 1000
    train_df = make_df(
        spark,
        [
            (doc_id, generate_text(rng, 40, SYLLABLES[lang]), lang)
            for doc_id, lang in enumerate(labels)
        ],
    )
    identifier = LanguageIdentifier.fit(
        with_conflicting_columns(train_df), max_training_rows=200
    )

    unambiguous_rows = [
        (None, generate_text(rng, 30, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
    ] * 2
    unambiguous_rows.append(
        (
            1,
            generate_text(rng, 20, SYLLABLES["cy"])
            + " "
            + generate_text(rng, 200_000, SYLLABLES["el"]),
            "el",
        )
    )
    mixed_row = (
        2,
        generate_text(rng, 100, SYLLABLES["cy"])
        + " "
        + generate_text(rng, 100, SYLLABLES["el"]),
    )
    test_df = with_conflicting_columns(
        make_df(spark, [*unambiguous_rows, mixed_row, (3, "42 — !"), (4, None)])
    )
    *unambiguous_preds, mixed_pred, digits_pred, null_pred = identifier.identify(
        test_df, min_lead=0.5
    ).collect()
    assert all(
        row["lang_pred"] == row["lang"] and not row["ambiguous"]
        for row in unambiguous_preds
    )
    assert mixed_pred["lang_pred"] in ("cy", "el") and mixed_pred["ambiguous"]
    assert {
        (row["lang_pred"], row["lang_score"], row["ambiguous"])
        for row in (digits_pred, null_pred)
    } == {("und", 0, True)}


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, True)), ([(1, "only one", "en")], ("en", 1, False))],
)
def test_handles_empty_or_single_language_training_data(spark, rows, expected):
    identifier = LanguageIdentifier.fit(make_df(spark, rows))
    assert identifier.identify(make_df(spark, [(1, "text")])).first()[-3:] == expected
    assert identifier.identify(make_df(spark, [])).collect() == []
