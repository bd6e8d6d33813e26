"""Build a prefix trie of conversations using range minimum queries over a longest common prefix (LCP) array.

1. Each conversation is encoded as a path with one 128-bit digest per turn, and the paths are sorted globally. The
   members of any node then form a contiguous interval in that order.
2. The sorted paths are split into blocks of bounded size, and each path records how many leading turns it shares with
   its predecessor (its LCP).
3. Each prefix that a path does not share with its predecessor is a node. Its members are found by two independent binary
   searches, left and right, in the block's LCP sparse table, stopping where the LCP drops below its depth. This needs no
   stack, and nodes are computed independently. Subtree statistics are differences of prefix sums over the interval.
4. A search that crosses a block boundary continues in a second sparse table of per-block minima. A node of any size is
   therefore computed as partial aggregates, one per block, which Spark merges.

Very long conversations have their non-branching segments path-compressed; see `tillroll.llm.long_conversations`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    md5,
    min_by,
    octet_length,
    posexplode,
    regexp_count,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from tillroll.functions.ratios import integer_divide
from tillroll.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_lists,
)
from tillroll.llm.batches import (
    CHUNK_ROWS,
    Columns,
    map_batches,
    map_groups,
    text_or_empty,
)
from tillroll.llm.long_conversations import SEGMENT_TURNS, PathCompression, with_depth
from tillroll.llm.range_minimum import SparseTable
from tillroll.llm.storage import ScratchDirectory, store
from tillroll.operators.joins import spread
from tillroll.operators.ranking import with_position

BLOCK_TURNS = 1 << 17
IDS_PER_PART = 4096

NODE_KEY = ["conv_id", "depth"]

_DIGEST_DTYPE = np.dtype("V16")
_NEIGHBOURS_SCHEMA = "block bigint, place int, conv_id bigint, lcp bigint, is_fork boolean, words array<bigint>"
_PARTIAL_NODES_SCHEMA = """block bigint, depth bigint, is_new boolean, home bigint, parent_home bigint, first_rank bigint,
    last_rank bigint, conv_id bigint, parent_conv_id bigint, n_children bigint, forks bigint, saved_tokens bigint,
    n_tokens bigint, ends array<bigint>"""


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct prefix, keyed by `NODE_KEY`: its smallest member id and its turn count.

    The other columns are ``parent_conv_id`` (null for the root), ``n_convs`` (member count), ``n_children``, ``n_leaves``
    (leaves in its subtree, including itself), ``n_tokens`` (words in its last turn), ``saved_tokens`` (words saved in
    its subtree by storing each node only once), and ``first_rank`` and ``last_rank``.

    ``members`` has one row per conversation: ``member_id``, its zero-based ``rank`` in sort order, and its terminal
    node. A node's members are those ranked from ``first_rank`` to ``last_rank``, inclusive.
    """

    nodes: DataFrame
    members: DataFrame

    def with_turns(
        self, turns: DataFrame, segment_turns: int = SEGMENT_TURNS
    ) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn; ``turns`` must be the trie's input table."""
        ranked_turns = with_depth(
            _normalize_turns(turns).withColumn("digest", _turn_digest()),
            ["turn", "digest"],
            segment_turns,
        )
        return self.nodes.join(
            ranked_turns.select(*NODE_KEY, "role", "text"), NODE_KEY, "left"
        )

    def with_end_checksums(self, ids_per_part: int = IDS_PER_PART) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the ascending, comma-separated ids of members ending there.

        Ids are hashed incrementally in bounded chunks, so a large group of duplicates is never held in memory at once.
        """
        ids = array_join(
            sort_array(collect_list("member_id")).cast("array<string>"), ","
        ).alias("ids")
        parts = self.members.groupBy(
            *NODE_KEY, integer_divide("rank", lit(ids_per_part)).alias("part")
        ).agg(ids)
        sorted_parts = spread(parts, *NODE_KEY).sortWithinPartitions(*NODE_KEY, "part")
        checksums = map_batches(
            sorted_parts,
            _compute_checksums,
            "conv_id bigint, depth bigint, ends_sha256 string",
        )
        return self.nodes.join(checksums, NODE_KEY, "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in (*NODE_KEY, "ids")))
    )
    buffer = []
    for node_key, parts in groupby(rows, itemgetter(0, 1)):
        hasher = sha256(next(parts)[2].encode())
        for *_, ids in parts:
            hasher.update(f",{ids}".encode())
        buffer.append((*node_key, hasher.hexdigest()))
        if len(buffer) == CHUNK_ROWS:
            yield dict(zip((*NODE_KEY, "ends_sha256"), zip(*buffer)))
            buffer = []
    if buffer:
        yield dict(zip((*NODE_KEY, "ends_sha256"), zip(*buffer)))


def _normalize_turns(turns: DataFrame) -> DataFrame:
    text_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    return turns.select(col("conv_id").cast("bigint"), "turn", *text_cols).dropna(
        subset="conv_id"
    )


def _turn_digest() -> Column:
    return md5(concat_ws(":", octet_length("role"), "role", "text"))


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``digest`` and word count (``words``). The text is dropped after this scan."""
    word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    return _normalize_turns(turns).select(
        "conv_id", "turn", _turn_digest().alias("digest"), word_count.alias("words")
    )


def _build_paths(steps: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Build each conversation's ``path`` and per-step word counts (``words``)."""
    steps = steps.select(
        "conv_id", struct("turn", "step", "digest", "words").alias("step")
    )
    if conversations is not None:
        conv_ids = conversations.select(col("conv_id").cast("bigint")).dropna()
        steps = steps.unionByName(conv_ids, allowMissingColumns=True)
    sorted_steps = steps.groupBy("conv_id").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    return sorted_steps.select(
        "conv_id",
        unhex(array_join("steps.digest", "")).alias("path"),
        col("steps.words").alias("words"),
    )


def _blocks(paths: DataFrame, block_turns: int) -> DataFrame:
    """Sort paths into blocks, copying each block's last path into the next as an ``is_lead`` row for comparison."""
    weighted = paths.withColumn("weight", size("words") + 1)
    positioned = with_position(weighted, ["path", "conv_id"], weight="weight")
    end = col("position")
    block_size = lit(block_turns)
    block_id = integer_divide(end - col("weight"), block_size)
    next_id = integer_divide(end, block_size)
    block_ids = when(
        (next_id > block_id) & (end < col("group_size")), array(block_id, next_id)
    ).otherwise(array(block_id))
    exploded = positioned.select(
        "position",
        "conv_id",
        "path",
        "words",
        posexplode(block_ids).alias("is_lead", "block"),
    )
    return exploded.withColumn("is_lead", col("is_lead") == 1)


def _compare_adjacent_paths(block: pa.Table) -> Columns:
    """Compute each path's LCP (-1 for the first path overall) and whether it diverges before its predecessor ends."""
    block = block.sort_by("position")
    digests, offsets = from_binary(block["path"], _DIGEST_DTYPE)
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    pair = owners(lengths_to_offsets(lcp))
    depth = concat_ranges(0, lcp)
    is_mismatch = digests[offsets[pair] + depth] != digests[offsets[pair + 1] + depth]
    np.minimum.at(lcp, pair[is_mismatch], depth[is_mismatch])

    non_lead_rows = slice(int(block["is_lead"][0].as_py()), None)
    return {
        "block": block["block"][non_lead_rows].combine_chunks(),
        "place": np.arange(len(block) - non_lead_rows.start),
        "conv_id": block["conv_id"][non_lead_rows].combine_chunks(),
        "lcp": np.append(-1, lcp)[non_lead_rows],
        "is_fork": np.append(False, lcp < lengths[:-1])[non_lead_rows],
        "words": block["words"][non_lead_rows].combine_chunks(),
    }


@dataclass(frozen=True)
class _BlockIndex:
    """Per-block metadata shared with every task: block id, first rank, first LCP and minimum LCP."""

    names: np.ndarray
    first_ranks: np.ndarray
    first_lcps: np.ndarray
    least_lcps: SparseTable

    @classmethod
    def of(cls, neighbours: DataFrame) -> _BlockIndex:
        aggregates = [
            count("*").alias("paths"),
            min_by("lcp", "place").alias("first"),
            F.min("lcp").alias("least"),
        ]
        block_stats = (
            neighbours.groupBy("block").agg(*aggregates).toArrow().sort_by("block")
        )
        block_ids, path_counts, first_lcps, min_lcps = (
            column.to_numpy() for column in block_stats.columns
        )
        return cls(
            block_ids,
            lengths_to_offsets(path_counts),
            np.append(first_lcps, -1),
            SparseTable(min_lcps),
        )

    def homes(
        self,
        block: int,
        depth: np.ndarray,
        extends_left: np.ndarray,
        at_block_end: np.ndarray,
    ) -> pa.Array:
        """Return each multi-block interval's start block, or null otherwise. Start block and depth identify the node."""
        start = self.least_lcps.previous_below(np.full(len(depth), block - 1), depth)
        extends_right = at_block_end & (self.first_lcps[block + 1] >= depth)
        return pa.array(
            self.names[np.where(extends_left, start, block)],
            mask=~(extends_left | extends_right),
        )


def _build_partial_nodes(outline: _BlockIndex, block: pa.Table) -> Columns:
    """Compute partial aggregates for every node overlapping this block; ``is_new`` marks nodes that start here."""
    block = block.sort_by("place")
    ids = block["conv_id"].to_numpy()
    lcp = block["lcp"].to_numpy()
    n_paths = len(block)
    block_pos = int(np.searchsorted(outline.names, block["block"][0].as_py()))
    word_counts, word_offsets = from_lists(block["words"])
    lengths = np.diff(word_offsets)
    word_cumsum = lengths_to_offsets(word_counts)
    lcp_table = SparseTable(lcp)
    id_table = SparseTable(ids)

    def count_prefix_words(path: np.ndarray, n_turns: np.ndarray) -> np.ndarray:
        return (
            word_cumsum[word_offsets[path] + np.maximum(n_turns, 0)]
            - word_cumsum[word_offsets[path]]
        )

    def find_interval(
        path: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        left = lcp_table.previous_below(path, depth)
        right = lcp_table.next_below(path + 1, depth) - 1
        return (
            np.maximum(left, 0),
            right,
            outline.homes(block_pos, depth, left < 0, right == n_paths - 1),
        )

    # The first path also represents prefixes that continue from earlier blocks.
    min_depth = np.append(0, lcp[1:] + 1)
    node_offsets = lengths_to_offsets(lengths + 1 - min_depth)
    path = owners(node_offsets)
    depth = concat_ranges(min_depth, np.diff(node_offsets))
    is_new = depth > lcp[path]

    def get_node_index(left: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return node_offsets[left] + depth - min_depth[left]

    left, right, start_block = find_interval(path, depth)
    parent_depth = np.maximum(depth - 1, 0)
    parent_left, parent_right, parent_start_block = find_interval(path, parent_depth)
    n_children = np.bincount(
        get_node_index(parent_left, parent_depth)[is_new & (depth > 0)],
        minlength=len(path),
    )
    terminal_nodes = get_node_index(
        find_interval(np.arange(n_paths), lengths)[0], lengths
    )

    # Each member after a node's first overall duplicates the prefix shared with its predecessor and may add a leaf.
    sum_start = left + is_new
    fork_cumsum = lengths_to_offsets(block["is_fork"].to_numpy())
    shared_cumsum = lengths_to_offsets(count_prefix_words(np.arange(n_paths), lcp))
    return {
        "block": np.full(len(path), outline.names[block_pos]),
        "depth": depth,
        "is_new": is_new,
        "home": start_block,
        "parent_home": parent_start_block,
        "first_rank": outline.first_ranks[block_pos] + left,
        "last_rank": outline.first_ranks[block_pos] + right,
        "conv_id": id_table.minimum(left, right),
        "parent_conv_id": id_table.minimum(parent_left, parent_right),
        "n_children": n_children,
        "forks": fork_cumsum[right + 1] - fork_cumsum[sum_start],
        "saved_tokens": shared_cumsum[right + 1]
        - shared_cumsum[sum_start]
        - (right + 1 - sum_start) * count_prefix_words(path, depth - 1),
        "n_tokens": count_prefix_words(path, depth)
        - count_prefix_words(path, depth - 1),
        "ends": to_lists(
            ids, lengths_to_offsets(np.bincount(terminal_nodes, minlength=len(path)))
        ),
    }


def _merge_partial_nodes(partial_nodes: DataFrame) -> PrefixTrie:
    """Merge nodes that span blocks. Join keys include the block to avoid skew from a node's children or members."""
    sum_cols = ["n_children", "forks", "saved_tokens"]
    multi_block_nodes = partial_nodes.dropna(subset="home")
    totals = multi_block_nodes.groupBy("home", "depth").agg(
        struct(
            F.min("conv_id").alias("conv_id"),
            F.max("last_rank").alias("last_rank"),
            *(F.sum(name).alias(name) for name in sum_cols),
        ).alias("whole")
    )
    join_keys = ["block", "home", "depth"]
    totals = multi_block_nodes.select(join_keys).join(totals, ["home", "depth"])
    parents = totals.select(
        "block",
        col("home").alias("parent_home"),
        (col("depth") + 1).alias("depth"),
        col("whole.conv_id").alias("whole_parent"),
    )
    merged_cols = {
        name: coalesce(f"whole.{name}", name)
        for name in ("conv_id", "last_rank", *sum_cols)
    }
    merged = partial_nodes.join(totals, join_keys, "left").withColumns(merged_cols)

    nodes = merged.filter("is_new").join(
        parents, ["block", "parent_home", "depth"], "left"
    )
    nodes = nodes.select(
        *NODE_KEY,
        when(col("depth") > 0, coalesce("whole_parent", "parent_conv_id")).alias(
            "parent_conv_id"
        ),
        (col("last_rank") - col("first_rank") + 1).alias("n_convs"),
        "n_children",
        (col("forks") + 1).alias("n_leaves"),
        "saved_tokens",
        "n_tokens",
        "first_rank",
        "last_rank",
    )
    # A path sorts before its extensions, so members that end at a node come first in its interval.
    members = merged.select(
        *NODE_KEY, "first_rank", posexplode("ends").alias("place", "member_id")
    )
    return PrefixTrie(
        nodes,
        members.select(
            "member_id", (col("first_rank") + col("place")).alias("rank"), *NODE_KEY
        ),
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with an empty root at depth 0.

    ``conversations`` may supply additional ids; those without turns end at the root. Turns are ordered by ``turn``,
    nulls first. Ties are broken by digest, consistently across conversations, and duplicate rows count as separate turns.
    A null role or text is treated as an empty string, and texts are compared in full regardless of length. Rows with a
    null ``conv_id`` are dropped, and the trie has no nodes if there are no conversations. Other columns are ignored.

    To handle skew, conversations longer than ``segment_turns`` are split across tasks and path-compressed. That setting
    and ``block_turns`` affect partitioning and rank order, but not the resulting nodes or members.
    """
    with ScratchDirectory(turns.sparkSession) as scratch:
        compression = PathCompression.of(
            scratch.store(_hash_turns(turns)), segment_turns, scratch
        )
        blocks = _blocks(
            scratch.store(_build_paths(compression.steps, conversations)), block_turns
        )
        neighbours = scratch.store(
            map_groups(blocks, ["block"], _compare_adjacent_paths, _NEIGHBOURS_SCHEMA)
        )
        trie = _merge_partial_nodes(
            store(
                map_groups(
                    neighbours,
                    ["block"],
                    partial(_build_partial_nodes, _BlockIndex.of(neighbours)),
                    _PARTIAL_NODES_SCHEMA,
                )
            )
        )
    return PrefixTrie(
        compression.unfolded_nodes(trie.nodes),
        compression.unfolded_members(trie.members),
    )
