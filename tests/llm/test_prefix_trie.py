"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import md5, sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_conflicting_columns, words
from tests.plans import only_scalable_plans
from tillroll.llm import jobs
from tillroll.llm.prefix_trie import build_prefix_trie
from tillroll.llm.range_minimum import SparseTable

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_STAT_COLUMNS = [
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]


def build_reference_paths(rows, extra_conv_ids=()) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in extra_conv_ids})
    for conv_id, turn, role, text in (row for row in rows if row[0] is not None):
        role, text = role or "", text or ""
        digest = md5(f"{len(role.encode())}:{role}:{text}".encode()).hexdigest()
        turns_by_conv[conv_id].append((turn is not None, turn or 0, digest, role, text))
    return {
        conv_id: tuple(turn[3:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def build_reference_trie(paths: dict[int, tuple]) -> dict[tuple, tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[: depth - 1] if depth else None].add(path[:depth])
    leaf_counts, saved_tokens, node_stats = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        member_ids, child_nodes = members[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = sum(saved_tokens[child] for child in child_nodes) + (
            len(member_ids) - 1
        ) * len(words(node[-1][1] if node else ""))
        ends_checksum = sha256(
            ",".join(
                str(member_id) for member_id in member_ids if paths[member_id] == node
            ).encode()
        ).hexdigest()
        parent_id = members[node[:-1]][0] if node else None
        node_stats[member_ids[0], len(node)] = (
            parent_id,
            len(member_ids),
            len(child_nodes),
            leaf_counts[node],
            saved_tokens[node],
            ends_checksum,
        )
    return node_stats


def collect_node_stats(trie, ids_per_part=4096) -> dict[tuple, tuple]:
    rows = trie.with_end_checksums(ids_per_part).toArrow().to_pylist()
    node_stats = {
        (row["conv_id"], row["depth"]): tuple(row[name] for name in NODE_STAT_COLUMNS)
        for row in rows
    }
    assert len(node_stats) == len(rows)
    return node_stats


def make_branching_conversations(seed: int, num_conversations: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "assistant"]),
            rng.choice(["yes", "no thank you"]),
        )
        for conv_id in rng.sample(range(-50, 5000), num_conversations)
        for turn in range(rng.randint(1, 6))
    ]


@given(st.lists(st.integers(-1, 4), min_size=1, max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    indices = np.arange(len(values))
    indices_below = [index for index, value in enumerate(values) if value < threshold]
    assert table.next_below(indices, threshold).tolist() == [
        min([len(values), *(x for x in indices_below if x >= i)]) for i in indices
    ]
    assert table.previous_below(indices, threshold).tolist() == [
        max([-1, *(x for x in indices_below if x <= i)]) for i in indices
    ]
    starts, ends = np.triu_indices(len(values))
    assert table.minimum(starts, ends).tolist() == [
        min(values[a : b + 1]) for a, b in zip(starts, ends)
    ]


@pytest.mark.parametrize("block_turns", [3, 40, 100_000])
def test_nodes_and_intervals_match_reference_across_block_sizes(spark, block_turns):
    rows = make_branching_conversations(block_turns, 150)
    paths = build_reference_paths(rows, [7000, 7001])
    conv_ids_df = make_df(
        spark, [(7000,), (7001,), (7001,), (None,), rows[0][:1]], "conv_id bigint"
    )
    with only_scalable_plans():
        trie = build_prefix_trie(
            make_df(spark, rows, TURNS_SCHEMA), conv_ids_df, block_turns
        )
        assert collect_node_stats(trie, ids_per_part=2) == build_reference_trie(paths)

    members = sorted(trie.members.collect(), key=lambda member: member["rank"])
    assert [member["rank"] for member in members] == list(range(len(paths)))
    assert all(
        paths[member.member_id] == paths[member.conv_id][: member.depth]
        for member in members
    )
    for node in trie.nodes.collect():
        prefix = paths[node.conv_id][: node.depth]
        ids_in_interval = {
            member.member_id for member in members[node.first_rank : node.last_rank + 1]
        }
        assert ids_in_interval == {
            conv_id for conv_id, path in paths.items() if path[: node.depth] == prefix
        }


def test_handles_duplicate_and_long_conversations_spanning_blocks(spark):
    rows = make_branching_conversations(1, 300) + [
        (10_000 + i, turn, "user", "the same") for i in range(400) for turn in range(3)
    ]
    rows += [
        (conv_id, turn, "user", "the same")
        for conv_id in (20_000, 20_001)
        for turn in range(conv_id - 19_500)
    ]
    assert collect_node_stats(
        build_prefix_trie(make_df(spark, rows, TURNS_SCHEMA), block_turns=64), 16
    ) == build_reference_trie(build_reference_paths(rows))


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, text in enumerate(
            [*EDGE_CASE_TEXTS, long_text, long_text, long_text + "more"]
        )
    ]
    rows += [
        (100, None, None, "first"),
        (100, -5, "a", "b:c"),
        (101, None, "", "first"),
        (101, 9, "a:b", "c"),
    ]
    rows += [
        (102, 1, "user", "x"),
        (102, 1, "user", "y"),
        (103, 1, "user", "y"),
        (103, 1, "user", "x"),
    ]
    rows += [
        (104, 1, "user", "twice"),
        (104, 1, "user", "twice"),
        (None, 0, "user", "of no conversation"),
    ]
    turns_df = with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    paths = build_reference_paths(rows)
    trie = build_prefix_trie(turns_df)
    assert (
        collect_node_stats(trie) == build_reference_trie(paths)
        and paths[102] == paths[103]
        and len(paths[104]) == 2
    )
    for node in trie.with_turns(turns_df).collect():
        assert (node.role, node.text) == (
            paths[node.conv_id][node.depth - 1] if node.depth else (None, None)
        )
        assert node.n_tokens == len(words(node.text))


def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(spark):
    empty_df = make_df(spark, [], TURNS_SCHEMA)
    assert collect_node_stats(build_prefix_trie(empty_df)) == {}
    root_only_trie = build_prefix_trie(
        empty_df, make_df(spark, [(10,), (9,)], "conv_id bigint")
    )
    assert collect_node_stats(root_only_trie) == {
        (9, 0): (None, 2, 0, 1, 0, sha256(b"9,10").hexdigest())
    }


def test_trie_job_stored_and_saved_tokens_sum_to_input_total(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    nodes = jobs.conversation_trie(spark, data_dir).collect()
    [root] = [node for node in nodes if node.depth == 0]
    total_tokens = sum(
        len(words(row.text))
        for row in jobs.read(spark, data_dir, "conversations").collect()
    )
    assert sum(node.n_tokens for node in nodes) + root.saved_tokens == total_tokens
