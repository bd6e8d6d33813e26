import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_fold,
    make_df,
    table,
    with_conflicting_columns,
    words,
    write,
)
from tillroll.llm import jobs, sql
from tillroll.llm.language_model import fit_mixture_weights, score_documents

START, END = " start", " end"


class ReferenceTrigramModel:
    """Dictionary-based reference implementation of the trigram model, using the given mixture weights."""

    def __init__(self, texts, weights):
        self.weights = weights
        self.ngrams = Counter()
        self.contexts = Counter()
        for trigram in (trigram for text in texts for trigram in self.trigrams(text)):
            self.ngrams.update(trigram[-order:] for order in (1, 2, 3))
            self.contexts.update(trigram[-order:-1] for order in (1, 2, 3))
        self.vocabulary = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    @staticmethod
    def trigrams(text):
        tokens = [START, START, *words(text), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, trigram):
        context_counts = [self.contexts[trigram[-order:-1]] for order in (1, 2, 3)]
        estimates = [
            self.ngrams[trigram[-order:]] / max(count, 1)
            for order, count in enumerate(context_counts, 1)
        ]
        max_order = np.count_nonzero(context_counts)
        return self.weights[max_order, context_counts[max_order - 1].bit_length()] @ [
            1 / (len(self.vocabulary) + 1),
            *estimates,
        ]


def generate_markov_text(rng: random.Random) -> str:
    """Generate text in which each word is mostly predictable from the previous two, but not from the last alone."""
    word_ids = [rng.randrange(8), rng.randrange(8)]
    for _ in range(rng.randrange(80)):
        word_ids.append(
            (word_ids[-1] + word_ids[-2]) % 8
            if rng.random() < 0.8
            else rng.randrange(8)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("fan_out", [1024, 5])
def test_scores_match_reference_model_regardless_of_partitioning(spark, fan_out):
    rng = random.Random(0)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *(generate_markov_text(rng) for _ in range(300)),
            ]
        )
    ]
    rows += [rows[-1], (None, "w1 w2 never seen")]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    result = score_documents(
        docs_df,
        col("doc_id") % 5 != 0,
        block_bytes=4000,
        shard_tokens=1000,
        fan_out=fan_out,
    )

    model = ReferenceTrigramModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 5],
        result.weights,
    )
    actual = result.scores.collect()
    texts_by_id = dict(rows)
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        trigrams = model.trigrams(texts_by_id[row["doc_id"]])
        assert row["score"] == pytest.approx(
            sum(math.log10(model.probability(trigram)) for trigram in trigrams)
        )
        assert row["perplexity"] == pytest.approx(10 ** (-row["score"] / len(trigrams)))
    for context in [(START, START), ("w1", "w2"), ("unseen", "w2"), ("w1", "unseen")]:
        assert sum(
            model.probability((*context, word))
            for word in [*model.vocabulary, "unseen"]
        ) == pytest.approx(1)
    assert result.weights[3, 8, 3] > 0.8


def test_text_longer_than_block_size_is_fully_counted_and_scored(spark):
    rng = random.Random(1)
    long_text = " ".join(generate_markov_text(rng) for _ in range(2000)) + " last"
    rows = [(1, long_text), (2, "w1 last"), (3, f"{long_text} unseen")]
    result = score_documents(
        make_df(spark, rows), col("doc_id") < 3, block_bytes=4000, shard_tokens=50_000
    )

    model = ReferenceTrigramModel([long_text, "w1 last"], result.weights)
    for row, (_, text) in zip(
        result.scores.sort("doc_id").collect(), rows, strict=True
    ):
        trigrams = Counter(model.trigrams(text))
        assert (row["n_tokens"], row["n_known"]) == (
            trigrams.total(),
            trigrams.total() - text.count("unseen"),
        )
        assert row["score"] == pytest.approx(
            sum(n * math.log10(model.probability(t)) for t, n in trigrams.items())
        )


def test_job_matches_sql_unigram_baseline_and_outperforms_it_on_held_out_texts(
    spark, corpus_dir, tmp_path
):
    docs = run_sql("FROM documents", corpus_dir)
    held_out_ids = table(
        [
            (doc_id,)
            for doc_id in docs["doc_id"].to_pylist()
            if assign_fold(doc_id, 10) == 0
        ],
        "doc_id bigint",
    )
    expected = run_sql(
        sql.read_sql("unigram_scores"),
        write(tmp_path, documents=docs, held_out_ids=held_out_ids),
    )
    actual = jobs.language_model_scores(spark, corpus_dir).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    held_out_scores = actual.filter(actual["held_out"])
    assert (
        sum(held_out_scores["base_score"].to_pylist())
        < sum(held_out_scores["score"].to_pylist())
        < 0
    )


def test_expectation_maximization_recovers_mixture_weights_per_group():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    mixtures = np.array([[0.9, 0.1], [0.25, 0.75]])
    token_counts = (1e6 * mixtures @ components.T).ravel()
    fitted_weights = fit_mixture_weights(
        np.repeat([0, 1], 3),
        np.tile(components, (2, 1)),
        token_counts,
        np.full((3, 2), 0.5),
    )
    assert fitted_weights == pytest.approx(np.vstack([mixtures, [0.5, 0.5]]), abs=0.005)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_log_probabilities_are_zero_without_training_documents(spark, rows):
    scores_df = score_documents(make_df(spark, rows), lit(False), order=2).scores
    actual = scores_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    assert sorted(actual) == [
        (doc_id, len(words(text)) + 1, 0, 0.0, 0.0) for doc_id, text in rows
    ]
