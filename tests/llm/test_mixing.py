import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_df, with_conflicting_columns, words
from tests.plans import only_scalable_plans
from tillroll.llm import jobs, mixing
from tillroll.llm.apportionment import allocate_capped_shares, sainte_lague
from tillroll.llm.mixing import mix_sources


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=6).filter(any),
    st.integers(0, 200),
)
def test_sainte_lague_allocates_seats_to_highest_quotients(votes, seats):
    quotients = [
        (-Fraction(vote, 2 * allocated + 1), party)
        for party, vote in enumerate(votes)
        for allocated in range(seats)
    ]
    expected_seats = Counter(party for _, party in sorted(quotients)[:seats])
    assert sainte_lague(votes, seats) == [
        expected_seats[party] for party in range(len(votes))
    ]


def test_apportionment_matches_known_values():
    assert sainte_lague([53, 24, 23], 7) == [3, 2, 2]
    assert sainte_lague([3, 1, 2], 6 * 10**11) == [3 * 10**11, 10**11, 2 * 10**11]
    weights_and_caps = [
        [Fraction(number) for number in numbers]
        for numbers in ([3, 1, 2, 0], [10, 500, 70, 99])
    ]
    assert allocate_capped_shares(Fraction(120), *weights_and_caps) == [10, 40, 70, 0]
    assert allocate_capped_shares(Fraction(9999), *weights_and_caps) == [10, 500, 70, 0]


def test_source_mix_job_meets_targets_after_redistributing_capped_shares(
    spark, corpus_dir
):
    docs = jobs.read(spark, corpus_dir, "documents").collect()
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(words(doc["text"]))
    weights = dict(
        zip(
            [*sorted(name for name in source_sizes if name is not None), None],
            [3, 1, 2] * len(source_sizes),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        words_per_weight = (
            1.5 * source_sizes.total() - sum(capped_targets.values())
        ) / sum(uncapped_weights.values())
        if not (
            newly_capped := {
                name: 2 * source_sizes[name]
                for name in uncapped_weights
                if uncapped_weights[name] * words_per_weight > 2 * source_sizes[name]
            }
        ):
            break
        capped_targets |= newly_capped
    targets = capped_targets | {
        name: weight * words_per_weight for name, weight in uncapped_weights.items()
    }

    with only_scalable_plans():
        rows_by_id = {
            row["doc_id"]: row
            for row in jobs.source_mix(spark, corpus_dir).toArrow().to_pylist()
        }
    sampled_words = Counter()
    for doc in docs:
        row = rows_by_id[doc["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            len(words(doc["text"])),
            source_sizes[doc["source"]],
        )
        assert (
            row["target"] == pytest.approx(targets[doc["source"]])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        sampled_words[doc["source"]] += row["taken"]
    assert capped_targets and all(
        sampled_words[name] == target for name, target in capped_targets.items()
    )
    assert len(rows_by_id) == len(docs) and sampled_words == pytest.approx(
        targets, rel=0.01
    )


def test_shards_match_target_proportions_and_are_deterministic(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(0, 90), None, "aabcd"[doc_id % 5])
        for doc_id in range(1500)
    ]
    mix_kwargs = {
        "weights": {"a": 1, "b": 2, "c": 1},
        "share": 0.7,
        "max_repeats": 2,
        "block_words": 10,
    }
    mix = mix_sources(make_df(spark, rows), **mix_kwargs, shard_words=1010)

    quotas = defaultdict(Counter)
    for shard, source, quota in mix.quotas.collect():
        quotas[shard][source] = quota
    for shard in range(len(quotas) - 1):
        assert quotas[shard].total() == 101
        assert quotas[shard] == pytest.approx(
            {"a": 25.25, "b": 50.5, "c": 25.25}, abs=1.3
        )
    spans = mix.spans.collect()
    sample_counts = Counter()
    shard_word_counts = Counter()
    for span in spans:
        assert (
            0 <= span["first_word"] < span["first_word"] + span["words"] <= span["size"]
        )
        sample_counts.update(
            (span["source"], span["doc_id"], span["first_word"] + offset)
            for offset in range(span["words"])
        )
        shard_word_counts[span["shard"], span["source"]] += span["words"]
    assert {(word_key[0], count) for word_key, count in sample_counts.items()} == {
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("c", 1),
    }
    assert all(
        0 <= 10 * quotas[shard][source] - count < 10
        for (shard, source), count in shard_word_counts.items()
    )

    reordered_mix = mix_sources(
        make_df(spark, rows[::-1]).repartition(5), **mix_kwargs, shard_words=1010
    )
    assert sorted(reordered_mix.spans.collect()) == sorted(spans)
    reseeded_mix = mix_sources(make_df(spark, rows), **mix_kwargs, seed=1)
    assert {span["doc_id"] for span in reseeded_mix.spans.collect()} != {
        span["doc_id"] for span in spans
    }


def test_apply_mix_repeats_whole_rows(spark):
    rows = [
        (1, "a b", None, "s"),
        (1, "a b", None, "s"),
        (None, "c"),
        (3, None, None, "s"),
        (4, "d", None, "other"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    mix = mix_sources(docs_df, {"s": 1, None: 1}, share=10, max_repeats=2)
    mixed_df = mix.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:2] for row in mixed_df.collect()) == {
        (1, "a b"): 4,
        (None, "c"): 2,
    }
    word_counts_df = mix.documents.select("doc_id", "size", "taken").orderBy("doc_id")
    assert word_counts_df.collect() == [(None, 1, 2), (1, 4, 8), (3, 0, 0), (4, 1, 0)]


@pytest.mark.parametrize("rows", [[], [(1, " ", None, "s")]])
def test_empty_or_blank_corpus_produces_empty_mix(spark, rows):
    mix = mix_sources(make_df(spark, rows), [1])
    assert mix.documents.collect() == [(1, "s", 0, 0, 0.0, 0)] * len(rows)


def test_block_size_shrinks_only_to_satisfy_min_seats(spark):
    short_docs = [(n, "two words", None, "short") for n in range(2, 500)]
    docs_df = make_df(spark, [(1, "word " * 200_000, None, "long"), *short_docs])
    fixed_size_mix, resized_mix = (
        mix_sources(docs_df, [1], 0.004, block_words=100, min_seats=min_seats)
        for min_seats in (0, 200)
    )
    assert (fixed_size_mix.block_words, resized_mix.block_words) == (100, 2)
    assert [row.seats for row in fixed_size_mix.sources.collect()] == [4, 4]
    assert fixed_size_mix.documents.filter("doc_id = 1").select(
        "size", "taken"
    ).first() == (200_000, 400)


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 values"):
        mix_sources(
            make_df(spark, [(n, "text", None, f"source {n}") for n in range(3)]), [1]
        )
