import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.plans import only_scalable_plans
from tillroll.llm import jobs, sql
from tillroll.llm.ranked_search import Bm25, rank_documents

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ".join(words(text))
    )


def reference_bm25_ranking(docs, items, k, k1=20, b=50) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    terms_by_item, hits = defaultdict(set), []
    for item_id, text in items:
        terms_by_item[item_id] |= set(terms(text))

    def score_document(query_terms: set, term_freqs: Counter) -> int:
        length_norm = (
            100 - b + b * term_freqs.total() * len(doc_term_freqs) // total_terms
        )
        matched_terms = query_terms & set(term_freqs)
        idf_weights = {
            t: math.floor(
                1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[t] + 1))
            )
            for t in matched_terms
        }
        return sum(
            idf * (10**9 * term_freqs[t] // (1000 * term_freqs[t] + k1 * length_norm))
            for t, idf in idf_weights.items()
        )

    for item_id, query_terms in terms_by_item.items():
        scored = sorted(
            (-score_document(query_terms, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        ]
    return sorted(hits, key=repr)


def collect_ranking(spark, docs, items, *settings, **kwargs) -> list[tuple]:
    input_dfs = with_conflicting_columns(
        make_df(spark, docs)
    ), with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA))
    return sorted(
        map(tuple, rank_documents(*input_dfs, *settings, **kwargs).collect()), key=repr
    )


@pytest.mark.parametrize(
    "division",
    [
        {},
        {"owner_shares": (0.01, 0.05, 0.3), "shard_documents": 37, "bundle_items": 4},
        {"owner_shares": ()},
    ],
)
def test_ranking_matches_reference_regardless_of_partitioning(spark, division):
    rng = random.Random(5)
    docs = [
        (doc_id, "every " + generate_text(rng, rng.randint(1, 60)))
        for doc_id in rng.sample(range(9999), 300)
    ]
    docs += [(20_000 - i, docs[0][1]) for i in range(150)]
    items = [(item_id, "Every " + generate_text(rng, 8)) for item_id in range(12)] + [
        (12, docs[0][1]),
        (13, "unheard"),
    ]
    with only_scalable_plans():
        assert collect_ranking(
            spark, docs, items, 20, Bm25(12, 75), **division
        ) == reference_bm25_ranking(docs, items, 20, 12, 75)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (99, "filler " * 300_000 + "One needle"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "needle"),
        (50, "two"),
        (50, "three"),
        (50, "two"),
    ]
    items.append((51, "filler " * 9999))
    actual = collect_ranking(spark, docs, items)
    assert actual == reference_bm25_ranking(docs, items, 50)
    assert [doc_id for item_id, _, doc_id, _ in actual if item_id == 3][:6] == [
        3,
        3,
        4,
        5,
        6,
        None,
    ]


def test_empty_inputs_and_documents_without_terms_return_no_hits(spark):
    assert (
        collect_ranking(spark, [], [(1, "one")])
        == collect_ranking(spark, [(1, "one")], [])
        == []
    )
    assert collect_ranking(spark, [(1, None), (2, "...")], [(1, "one")]) == []


def test_length_normalization_does_not_overflow_on_large_corpus():
    assert Bm25().damping(np.array([10**7]), 10**12, 10**15).tolist() == [
        20 * (50 + 500_000)
    ]


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        Bm25(b_percent=101)
    with pytest.raises(ValueError):
        collect_ranking(spark, [], [], 0)


def test_benchmark_matches_job_equals_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = run_sql(sql.read_sql("benchmark_matches"), data_dir)
    assert_same_table(jobs.benchmark_matches(spark, str(data_dir)).toArrow(), expected)
