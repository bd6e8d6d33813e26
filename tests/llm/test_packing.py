import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_conflicting_columns
from tests.plans import only_scalable_plans
from tillroll.llm import jobs, tokenizing
from tillroll.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack,
    plan_sequences,
)
from tillroll.llm.tokenizing import DEFAULT_TOKENIZER, WordEncoder, tokenize_and_chunk

LENGTH_COUNTS_STRATEGY = st.dictionaries(
    st.integers(1, 30), st.integers(1, 5), max_size=5
)
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    ",",
    ".",
    "'s",
    "'",
    "a",
    "Word",
    "é",
    "×",
    "\u00a0",
    "\u3000",
    "7",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def encoders() -> tuple[Tokenizer, WordEncoder]:
    return Tokenizer.from_file(get_tokenizer_path()), WordEncoder(
        Path(get_tokenizer_path()).read_text("utf-8")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_word_encoder_matches_reference_tokenizer(texts):
    tokenizer, word_encoder = encoders()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "CACHED_WORDS", 50)
        ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, database=None)
@given(LENGTH_COUNTS_STRATEGY, st.integers(0, 60))
def test_subset_sum_finds_largest_total_within_capacity(length_counts, capacity):
    selected = solve_subset_sum(length_counts, capacity)
    totals = (
        np.dot(list(length_counts), counts)
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    assert selected <= Counter(length_counts) and sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


@settings(deadline=None, database=None)
@given(LENGTH_COUNTS_STRATEGY, st.sampled_from([1, 10**12]))
def test_packing_plan_covers_all_chunks_and_has_bounded_size(
    length_counts, scale_factor
):
    length_counts = {
        length: count * scale_factor for length, count in length_counts.items()
    }
    plan = list(plan_sequences(length_counts, 30))
    packed_counts = Counter()
    for combination, num_sequences in plan:
        assert sum(combination.elements()) <= 30
        packed_counts.update(
            {length: count * num_sequences for length, count in combination.items()}
        )
    assert packed_counts == length_counts and len(plan) <= 20


def test_minimum_slack_uses_fewer_sequences_than_best_fit_decreasing():
    assert list(plan_sequences({3: 2, 2: 4}, 7)) == [({3: 1, 2: 2}, 2)]


def test_manifest_covers_each_token_once_in_nearly_full_sequences(spark, corpus_dir):
    with only_scalable_plans():
        rows = jobs.packed_sequences(spark, corpus_dir).toArrow().to_pylist()
    expected = []
    for doc_id, text in (
        jobs.read(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array(
            encoders()[0].encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for chunk_index, (start, end) in enumerate(
            pairwise(sorted({0, *range(len(ids), 0, -2048)}))
        ):
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)

    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk["length"] for chunk in chunks), initial=0)
        assert offsets == [chunk["offset"] for chunk in chunks] and total <= 2048
    assert len(sequences) <= sum(row["length"] for row in rows) // 2048 + 2


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_assembled_sequences_preserve_tokens_of_every_row(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (50, "a" + " a" * 6),
        (51, "a" + " a" * 7),
    ]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(make_df(spark, rows)),
        8,
        get_tokenizer_path(name),
        end_id=7,
    )
    actual, expected = Counter(), Counter()
    for sequence in assemble_sequences(pack(chunks_df, 8)).collect():
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(ids) == sequence["length"] <= 8
        bounds = pairwise([*sequence["offsets"], len(ids)])
        actual.update(
            (doc_id, *ids[start:end])
            for doc_id, (start, end) in zip(sequence["doc_ids"], bounds)
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        expected.update(
            (doc_id, *ids[max(end - 8, 0) : end]) for end in range(len(ids), 0, -8)
        )
    assert actual == expected


def test_packing_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert jobs.packing_manifest(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack(
            make_df(
                spark,
                [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)],
                "doc_id int, piece int, length int",
            ),
            8,
        )
