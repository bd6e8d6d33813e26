"""Compare the language and toxicity classifiers with per-text Python references. The toxic words are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import make_df, generate_text
from tillroll.llm import language_id
from tillroll.llm.label_model import LabelModel
from tillroll.llm.language_id import LanguageIdentifier, build_codewords, separation
from tillroll.llm.linear import FEATURE_BITS, NUM_FEATURES
from tillroll.llm.toxicity import ToxicityClassifier
from tillroll.llm.voters import (
    PASSAGE_WORDS,
    STEM_CHARACTERS,
    WINDOW_WORDS,
    Lexicon,
    Pattern,
)

UINT64_MASK = (1 << 64) - 1
LABELING_FUNCTIONS = (
    Lexicon("any", ["zorfle"]),
    Lexicon("dense", ["grumbok"], min_hits=2, min_share=0.005, stems=True),
    Pattern("shouted", r"[A-Z]{4}!", cased=True),
)


def reference_mix64(value: int) -> int:
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value &= UINT64_MASK
        value = (value ^ value >> shift) * multiplier
    return value


def reference_word_hash(word: str) -> int:
    data = word.encode()
    first_block, *tail_blocks = (
        int.from_bytes(data[i : i + 8], "little") for i in range(0, len(data), 8)
    )
    tail_hash = sum(
        reference_mix64(reference_mix64(block) + 8 * index)
        for index, block in enumerate(tail_blocks, 1)
    )
    return reference_mix64(reference_mix64(first_block) + tail_hash + len(data))


def said(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def reference_margin(
    features: Counter, dense_features: list, weights: np.ndarray
) -> np.ndarray:
    values = {index: 1 + math.log(count) for index, count in features.items()}
    l2_norm = math.hypot(*values.values())
    return (
        sum(value / l2_norm * weights[index] for index, value in values.items())
        + dense_features @ weights[NUM_FEATURES:]
    )


def reference_language_probs(model: LanguageIdentifier, text: str) -> list[float]:
    features = Counter(
        reference_word_hash(word) >> (64 - FEATURE_BITS) for word in said(text)
    )
    for letters in re.findall(r"[^\W\d_]+", text.lower()):
        padded = f" {letters} ".encode()
        for size in language_id.NGRAM_BYTES:
            ngrams = (
                int.from_bytes(padded[i : i + size], "little")
                for i in range(len(padded) - size + 1)
            )
            features.update(
                (ngram * 2654435761 & 0xFFFFFFFF) >> (32 - FEATURE_BITS)
                for ngram in ngrams
            )
    margins = reference_margin(features, [1], model.weights)
    num_bits = model.code.shape[1]
    distances = [
        sum(
            weight * math.log1p(math.exp(-bit * margin))
            for bit, weight, margin in zip(codeword, bit_weights, margins)
        )
        / sum(bit_weights)
        for codeword, bit_weights in zip(model.code, model.reliability)
    ]
    likelihoods = [
        math.exp(-distance * num_bits / separation(model.code))
        for distance in distances
    ]
    return [likelihood / sum(likelihoods) for likelihood in likelihoods]


def reference_votes(text: str) -> list[int]:
    words = said(text)
    stem_matches = [word[:STEM_CHARACTERS] == "grum" for word in words]
    max_window_hits = max(
        sum(stem_matches[i : i + WINDOW_WORDS]) for i in range(len(words))
    )
    is_dense = max_window_hits >= max(2, 0.005 * min(len(words), WINDOW_WORDS))
    return [
        int("zorfle" in words),
        int(is_dense),
        int(bool(re.search(r"[A-Z]{4}!", text))),
    ]


def reference_toxicity(model: ToxicityClassifier, text: str) -> float:
    word_spans = [match.span() for match in re.finditer(r"[^\W_]+", text)]
    last_start = len(word_spans) - PASSAGE_WORDS
    passage_starts = (
        [*range(0, last_start, PASSAGE_WORDS // 2), last_start]
        if last_start > 0
        else []
    )
    margins = []
    for passage in [
        text,
        *(
            text[word_spans[start][0] : word_spans[start + PASSAGE_WORDS - 1][1]]
            for start in passage_starts
        ),
    ]:
        features = Counter(
            reference_word_hash(word) >> (64 - FEATURE_BITS) for word in said(passage)
        )
        features.update(
            reference_word_hash(word[:STEM_CHARACTERS]) % NUM_FEATURES
            for word in said(passage)
        )
        margins.append(
            reference_margin(features, [1, *reference_votes(passage)], model.weights)[0]
        )
    return 1 / (1 + math.exp(-max(margins)))


def test_language_predictions_match_reference(spark):
    rng = random.Random(0)
    syllables = {"aa": "ta ri mo ne", "ab": "ta ri zu kéberg", "cy": "да не по ро"}
    docs = [
        (n, generate_text(rng, 20, syllables[lang]), lang)
        for n, lang in enumerate(list(syllables) * 30)
    ]
    model = LanguageIdentifier.fit(make_df(spark, docs))
    texts = [
        generate_text(rng, size, " ".join(syllables.values()))
        for size in (1, 2, 5, 40, 3000)
    ] + ["Ta2ri, ДА!"]
    for row in model.identify(make_df(spark, enumerate(texts))).collect():
        probs = reference_language_probs(model, row.text)
        second_prob, top_prob = sorted(probs)[-2:]
        assert (row.lang_pred, row.ambiguous) == (
            model.languages[probs.index(top_prob)],
            top_prob - second_prob < 0.1,
        )
        assert row.lang_score == pytest.approx(top_prob, abs=1e-4)


def test_tie_predicts_first_language_and_is_flagged_ambiguous(spark):
    codewords = build_codewords(2)
    model = LanguageIdentifier(
        ("aa", "bb"),
        codewords,
        np.zeros((NUM_FEATURES + 1, 1), np.float32),
        np.full(codewords.shape, 0.5),
    )
    assert model.identify(make_df(spark, [(1, "word")])).first()[-3:] == (
        "aa",
        0.5,
        True,
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 values"):
        LanguageIdentifier.fit(make_df(spark, [(n, "word", f"l{n}") for n in range(3)]))


def test_toxicity_scores_match_reference(spark):
    rng = random.Random(1)

    def make_text(length: int, num_insertions: int) -> str:
        tokens = generate_text(rng, length).split()
        for word in rng.choices(
            ["Zorfle", "grumbok", "grumbixes,", "STOP!", "naïve"], k=num_insertions
        ):
            tokens.insert(rng.randrange(len(tokens)), word)
        return " ".join(tokens)

    docs = [(n, make_text(40, 6 * (n % 4 == 0))) for n in range(200)]
    model = ToxicityClassifier.fit(make_df(spark, docs), voters=LABELING_FUNCTIONS)
    texts = [
        make_text(length, num_insertions)
        for length in (3, 100, 257, 1500)
        for num_insertions in (0, 2, 9)
    ]
    for row in model.score(make_df(spark, enumerate(texts))).collect():
        assert row.toxicity == pytest.approx(
            reference_toxicity(model, row.text), abs=1e-4
        )
    assert model.score(make_df(spark, [])).count() == 0
    assert ToxicityClassifier.fit(make_df(spark, []), voters=LABELING_FUNCTIONS).score(
        make_df(spark, docs)
    ).count() == len(docs)


def test_posteriors_match_empirical_frequencies_when_fully_labelled():
    rng = np.random.default_rng(2)
    labels = (rng.random(4000) < 0.3).astype(int)
    votes = (rng.random((4000, 4)) < np.where(labels[:, None], 0.7, 0.2)).astype(int)
    votes[:, 3] = np.where(rng.random(4000) < 0.8, votes[:, 0], votes[:, 3])
    model = LabelModel.fit(votes, np.ones(4000), labels.astype(float), np.zeros(4000))
    assert model.parents[3] == 0

    def estimate_joint_count(pattern: tuple, label: int) -> float:
        rows = [
            row for row, row_label in zip(votes.tolist(), labels) if row_label == label
        ]
        joint_count = len(rows)
        for voter, parent in enumerate(model.parents):
            matching_rows = [
                row for row in rows if parent == voter or row[parent] == pattern[parent]
            ]
            joint_count *= sum(
                row[voter] == pattern[voter] for row in matching_rows
            ) / len(matching_rows)
        return joint_count

    patterns = list(product((0, 1), repeat=4))
    expected = [
        estimate_joint_count(pattern, 1)
        / (estimate_joint_count(pattern, 0) + estimate_joint_count(pattern, 1))
        for pattern in patterns
    ]
    assert model.posterior(np.array(patterns)) == pytest.approx(expected, abs=1e-3)
