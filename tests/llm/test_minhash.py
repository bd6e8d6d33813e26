import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    components,
    apply_random_edits,
    make_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tillroll.llm import jobs, minhash, skew, sql
from tillroll.llm.minhash import drop_near_duplicates, find_near_duplicates
from tillroll.llm.signatures import MinHash, PostingLists
from tillroll.operators import joins


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def make_numbered_text(start: int, end: int) -> str:
    return " ".join(f"n{number}" for number in range(start, end))


def test_signature_collision_rate_matches_jaccard_similarity():
    hasher = MinHash(shingle_words=1)
    paired_texts = [
        make_numbered_text(start, start + size)
        for start in range(0, 40_000, 100)
        for size in (80, 100)
    ]
    keys = hasher.posting_keys(hasher.shingle_sets(pa.array(paired_texts)))
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * 128, abs=1)
    assert collisions.std() == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert collisions.min() > hasher.min_matches == 79


@pytest.mark.parametrize("needed", [1, 6, 9, 16])
def test_posting_list_merge_returns_rows_meeting_collision_threshold(needed):
    rng = np.random.default_rng(needed)
    keys = rng.geometric(0.6, (200, 16)) * 16 + np.arange(16)
    candidate_mask = rng.random(200) < 0.8
    index = PostingLists(keys)
    for probe in range(200):
        expected = np.flatnonzero(
            candidate_mask & ((keys == keys[probe]).sum(axis=1) >= needed)
        )
        assert (
            index.colliding(probe, candidate_mask, needed).tolist() == expected.tolist()
        )


def test_near_duplicate_job_matches_brute_force_sql(spark, corpus_dir):
    expected = run_sql(sql.read_sql("near_duplicate_documents"), corpus_dir)
    assert_same_table(
        jobs.near_duplicate_documents(spark, corpus_dir).toArrow(), expected
    )
    assert expected["kept"].to_pylist().count(False) > 10


def test_components_match_brute_force_with_skew_chains_shared_passages_and_ties(
    spark, monkeypatch, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    rng = random.Random(5)
    original, omitted_original, passage = (generate_text(rng, 150) for _ in range(3))
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [original] * 200 + [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(250)
    ]
    texts += [apply_random_edits(rng, omitted_original, 2) for _ in range(60)] + chain
    texts += [f"{passage} {generate_text(rng, length)}" for length in range(2, 120, 2)]
    texts += [
        make_numbered_text(0, 84),
        make_numbered_text(0, 104),
        make_numbered_text(200, 283),
        make_numbered_text(200, 304),
    ]
    rng.shuffle(texts)

    shingles = [shingle_set(text) for text in texts]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    expected = [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components(range(len(shingles)), edges).items()
    ]
    assert (
        sorted(
            find_near_duplicates(
                make_df(spark, enumerate(texts)), block_bytes=50_000
            ).collect()
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(0)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(rng, text, 1)),
        (7, other_text),
        (9, apply_random_edits(rng, other_text, 1)),
    ]
    rows += [
        (None, text),
        (None, text),
        (1, None),
        (2, None),
        (3, " "),
        (4, "Two words"),
        (6, "two\nWORDS"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row["doc_id"] for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        None,
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    "own_words", [(50, 50), (8, 70)], ids=["all_too_far", "some_close"]
)
def test_prunes_templated_candidates_without_missing_duplicates(
    spark, monkeypatch, own_words
):
    rng = random.Random(2)
    template = make_numbered_text(0, 250)
    texts = [
        f"{template} {make_numbered_text(1000 * n, 1000 * n + rng.randint(*own_words))}"
        for n in range(1, 161)
    ]
    texts += [apply_random_edits(rng, text, 2) for text in texts[:10]]
    tiled_doc_counts = []
    original_in_tiles = skew.in_tiles

    def spy_in_tiles(members_df, *args):
        tiled_doc_counts.append(members_df.select("doc_id").distinct().count())
        return original_in_tiles(members_df, *args)

    monkeypatch.setattr(minhash, "in_tiles", spy_in_tiles)
    actual = find_near_duplicates(
        make_df(spark, enumerate(texts)), block_bytes=10_000
    ).collect()
    shingles = [shingle_set(text) for text in texts]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    assert {row.doc_id: row.component_id for row in actual} == components(
        range(len(texts)), edges
    )
    assert own_words != (50, 50) or tiled_doc_counts[0] < len(texts) / 3


def test_empty_input_has_no_duplicates(spark):
    assert (
        find_near_duplicates(make_df(spark, [])).count()
        == drop_near_duplicates(make_df(spark, [])).count()
        == 0
    )
