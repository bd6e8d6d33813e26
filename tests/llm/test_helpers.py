import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import EDGE_CASE_TEXTS, components, make_df, words
from tillroll.llm.batches import CHUNK_ROWS, runs
from tillroll.llm.components import connected_components
from tillroll.llm.skew import TILE_KEY, in_tiles, with_preceding_weight
from tillroll.llm.storage import ScratchDirectory, store
from tillroll.llm.words import Words, shingles
from tillroll.sources.files import Folder
from tillroll.sources.workspace import shared_folder

TEXTS_STRATEGY = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_TEXTS), st.text("aAbé \n\x00", max_size=40)),
    max_size=8,
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, shingle_size):
    tokenized = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    assert tokenized.strings(np.arange(len(tokenized.starts))).to_pylist() == [
        word for text in texts for word in words(text)
    ]
    expected = [
        [
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        ]
        for tokens in map(words, texts)
    ]
    hashes, offsets = shingles(tokenized, shingle_size)
    assert np.diff(offsets).tolist() == [len(doc_shingles) for doc_shingles in expected]
    all_shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


def test_stems_are_truncated_at_character_boundaries():
    stems = Words.of(pa.array(["ab école 日本語の文章"])).stems(3)
    assert stems.strings(np.arange(3)).to_pylist() == ["ab", "éco", "日本語"]


def test_chunks_cover_each_text_once_and_respect_size_limits():
    texts = pa.array(["x" * 300_000] * 10 + [None] * 10_000 + ["y" * 3_000_000, ""])
    chunks = list(runs(texts))
    assert [i for chunk in chunks for i in range(chunk.start, chunk.stop)] == list(
        range(len(texts))
    )
    assert (
        chunks[0] == slice(0, 4)
        and max(chunk.stop - chunk.start for chunk in chunks) <= CHUNK_ROWS
    )


def test_scratch_directory_removes_only_its_own_tables(spark):
    shared_dir = Folder(spark, shared_folder(spark))
    names_before = set(shared_dir.names())
    with ScratchDirectory(spark) as scratch:
        stored_df = store(scratch.store(spark.range(5)))
    assert len(set(shared_dir.names()) - names_before) == 1 and names_before <= set(
        shared_dir.names()
    )
    assert stored_df.count() == 5


@pytest.mark.parametrize("part_links", [60, 10_000])
def test_connected_components_with_long_path_large_star_and_degenerate_edges(
    spark, part_links
):
    ids = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *pairwise(ids[:40]),
        *((max(ids[40:200]), leaf) for leaf in ids[40:200]),
        *zip(ids[200::2], ids[201::2]),
    ]
    degenerate_edges = [
        (ids[0], None),
        (None, None),
        (ids[0], ids[0]),
        edges[0],
        edges[0][::-1],
    ]
    with ScratchDirectory(spark) as scratch:
        actual = connected_components(
            make_df(spark, edges + degenerate_edges, "a bigint, b bigint"),
            scratch,
            part_links,
        ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in components(ids, edges).items() if node != root
    )


def test_running_totals_are_contiguous_in_skewed_group(spark):
    df = spark.range(3000).selectExpr(
        "id", "least(id % 6, 3) AS `group`", "id % 7 AS w"
    )
    result_df = with_preceding_weight(
        df.union(df.filter("id < 5")), "group", col("w"), xxhash64("id"), "before"
    )
    running_totals = Counter()
    for row in sorted(result_df.collect(), key=lambda row: (row["before"], row["w"])):
        assert row["before"] == running_totals[row["group"]]
        running_totals[row["group"]] += row["w"]


def test_tiles_cover_each_cross_cluster_pair_once_and_skip_intra_cluster_pairs(spark):
    members = [(1, item, 0 if item < 600 else item, 1) for item in range(630)]
    members += [(2, 0, 5, 1), (2, 1, 5, 1), (3, 0, 5, 1), (3, 1, 6, 1)]
    tiles = defaultdict(lambda: defaultdict(list))
    members_df = make_df(
        spark, members, "head bigint, item bigint, kin bigint, weight int"
    )
    with ScratchDirectory(spark) as scratch:
        for row in in_tiles(members_df, "item", 20, scratch).collect():
            tiles[tuple(row[key] for key in TILE_KEY)][row["block"]].append(
                (row["item"], row["kin"])
            )
    pair_counts = Counter()
    for (bucket_id, left_block, right_block), blocks in tiles.items():
        pairs = (
            combinations(blocks[left_block], 2)
            if left_block == right_block
            else product(blocks[left_block], blocks[right_block])
        )
        pair_counts.update(
            (bucket_id, *sorted((a, b)))
            for (a, a_cluster), (b, b_cluster) in pairs
            if a_cluster != b_cluster
        )
    assert pair_counts == {
        (a[0], a[1], b[1]): 1
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    }
    tile_sizes = [sum(map(len, blocks.values())) for blocks in tiles.values()]
    assert max(tile_sizes) < 60 and sum(tile_sizes) == 600 * 2 + 30 * (2 + 30) + 2
