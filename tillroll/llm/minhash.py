"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated.
2. Each document is indexed by every coordinate-value pair of its signature, and posting list lengths are counted. With
   lists ordered rarest first, two documents can have enough collisions only if their prefixes share a list. This prefix
   filter eliminates nearly all documents, including those that only share a frequent passage.
3. Near duplicates share dozens of lists, so each prefix list is keyed by its most representative document, the head,
   and all lists with the same head are merged into one candidate group.
4. Groups are self-joined in tiles of bounded size (`signatures`): collisions are counted by prefix and skip merging,
   and pairs above the match threshold are verified on their full shingle sets. Each member is first compared with its
   head, which connects most of a large duplicate cluster. Members that are still unconnected are then compared with all
   other members, so no edge is missed. When there are many of these, as with pages generated from one template, an exact
   bound first prunes the members that cannot match any other.

Tiles emit spanning edges rather than all pairs, and connected components are computed across the cluster.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import to_lists, whole
from tillroll.llm.batches import Columns, map_groups, map_texts, text_or_empty
from tillroll.llm.components import connected_components
from tillroll.llm.signatures import MinHash
from tillroll.llm.skew import TILE_KEY, block_count, in_tiles, join_skewed
from tillroll.llm.storage import ScratchDirectory, store
from tillroll.operators.joins import lookup

BLOCK_BYTES = 1 << 20
SKEW_THRESHOLD_BLOCKS = 2  # Blocks of unconnected members above which bounding their overlap is cheaper than tiling

_ROUNDING_MARGIN = (
    0.01  # In shingles; avoids pruning a pair that is exactly at the threshold
)
_SIGNATURE_BYTES = 1024  # Per-document overhead in a tile, in addition to the text


def _compute_signatures(minhash: MinHash, docs: pa.RecordBatch) -> Columns:
    shingle_sets = minhash.shingle_sets(docs["text"])
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": [len(hashes) for hashes in shingle_sets],
        "digest": [
            blake2b(hashes, digest_size=16).hexdigest() for hashes in shingle_sets
        ],
        "keys": to_lists(
            minhash.posting_keys(shingle_sets).ravel(),
            minhash.coordinates * np.arange(len(docs) + 1),
        ),
    }


def _deduplicate_signatures(
    signatures: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return one signature per shingle set, keyed by its smallest ``doc_id``, and edges from duplicates to that id."""
    aggs = [
        F.min("doc_id").alias("root"),
        count("*").alias("copies"),
        first("keys").alias("keys"),
    ]
    distinct_sets = scratch.store(signatures.groupBy("digest").agg(*aggs))
    duplicated_sets = distinct_sets.filter(col("copies") > 1).drop("keys")
    duplicates = join_skewed(
        signatures.select("doc_id", "digest"), duplicated_sets, "digest", sizes="copies"
    )
    return distinct_sets.select(col("root").alias("doc_id"), "keys"), duplicates.select(
        "doc_id", "root"
    )


def _build_candidate_groups(
    signatures: DataFrame, minhash: MinHash, scratch: ScratchDirectory
) -> DataFrame:
    """Return (``head``, ``doc_id``) rows such that any two documents with enough collisions share a head."""
    postings = signatures.select("doc_id", explode("keys").alias("key"))
    shared_keys = scratch.store(
        postings.groupBy("key")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    # Singleton posting lists sort first in any prefix but yield no candidates, so they only shorten the rest of it.
    rarest_first = sort_array(collect_list(struct("length", "key"))).alias("lists")
    prefix_length = size("lists") - minhash.min_matches + 1
    prefixes = scratch.store(
        join_skewed(postings, shared_keys, "key", sizes="length")
        .groupBy("doc_id")
        .agg(rarest_first, F.sum("length").alias("company"))
        .filter(prefix_length > 0)
        .select(
            "doc_id",
            "company",
            explode(F.slice("lists.key", 1, prefix_length)).alias("key"),
        )
    )
    head = F.max(struct("company", "doc_id"))["doc_id"].alias("head")
    heads = scratch.store(
        prefixes.groupBy("key")
        .agg(head, count("*").alias("length"))
        .filter(col("length") > 1)
    )
    return scratch.store(
        join_skewed(prefixes, heads, "key", sizes="length")
        .select("head", "doc_id")
        .distinct()
    )


def _find_tile_edges(minhash: MinHash, tile: pa.Table) -> Columns:
    block_ids = tile["block"].to_numpy()
    old_roots = tile["kin"].to_numpy()
    block_masks = sorted(
        (block_ids == tile[key][0].as_py() for key in TILE_KEY[1:]),
        key=np.count_nonzero,
    )
    new_roots = minhash.components(whole(tile["text"]), *block_masks, old_roots)
    merged_roots, first_indices = np.unique(
        old_roots[old_roots != new_roots], return_index=True
    )
    return {
        "node": merged_roots,
        "root": new_roots[old_roots != new_roots][first_indices],
    }


def _build_head_tiles(
    members: DataFrame, block_bytes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Build tiles that pair each head, as block 0, with every block of its group's members."""
    is_head = col("doc_id") == col("head")
    aggs = [
        block_count(F.sum("weight"), block_bytes).alias("blocks"),
        count("*").alias("members"),
    ]
    group_sizes = scratch.store(members.filter(~is_head).groupBy("head").agg(*aggs))
    member_block = 1 + pmod(xxhash64("doc_id"), "blocks")
    second_blocks = when(is_head, sequence(lit(1), "blocks")).otherwise(
        array(member_block)
    )
    return join_skewed(members, group_sizes, "head", sizes="members").select(
        "head",
        lit(0).alias("first_block"),
        explode(second_blocks).alias("second_block"),
        when(is_head, 0).otherwise(member_block).alias("block"),
        col("doc_id").alias("kin"),
        "text",
    )


def _explode_shingles(minhash: MinHash, docs: pa.RecordBatch) -> Columns:
    """Return one row per text and shingle, adding the text's key as a sentinel so every text has a unique shingle."""
    text_keys = docs["text_key"].to_numpy()
    shingle_sets = minhash.shingle_sets(docs["text"])
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    text_indices = np.append(
        np.repeat(np.arange(len(shingle_sets)), sizes), np.arange(len(shingle_sets))
    )
    shingles = np.append(np.concatenate(shingle_sets).view(np.int64), text_keys)
    return {
        "text_key": text_keys[text_indices],
        "size": sizes[text_indices],
        "shingle": shingles,
    }


def _prune_candidates(
    members: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    block_bytes: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Drop the ``members`` of skewed groups that provably cannot match any other member of their group.

    A shingle unique to one member cannot be part of any overlap. A Jaccard similarity of ``t`` requires an overlap of
    ``t / (1 + t)`` times the sum of both set sizes, so a text's remaining shingles give ``room``: an upper bound on the
    size of any set it can match.
    """
    component_sizes = members.groupBy("head", "kin").agg(
        F.sum("weight").alias("weight")
    )
    unconnected = component_sizes.groupBy("head").agg(
        (F.sum("weight") - F.max("weight")).alias("apart")
    )
    skewed_heads = scratch.store(
        unconnected.filter(col("apart") > SKEW_THRESHOLD_BLOCKS * block_bytes).select(
            "head"
        )
    )
    if skewed_heads.isEmpty():
        return members
    text_key = xxhash64("doc_id", "text").alias("text_key")
    threshold = minhash.threshold
    skewed_members = scratch.store(
        lookup(members.select("head", text_key), skewed_heads, "head")
    )
    texts = lookup(
        candidates.select(text_key, "text"),
        skewed_members.select("text_key").distinct(),
        "text_key",
    )
    shingles = map_texts(
        texts,
        partial(_explode_shingles, minhash),
        "text_key bigint, size bigint, shingle bigint",
    )
    aggs = [
        count("*").alias("holders"),
        F.max("text_key").alias("text_key"),
        F.max("size").alias("size"),
    ]
    unique_counts = (
        shingles.groupBy("shingle")
        .agg(*aggs)
        .filter("holders = 1")
        .groupBy("text_key", "size")
        .count()
    )
    max_size = (
        (col("size") + 1 - col("count")) * (1 + threshold) / threshold
        - col("size")
        + _ROUNDING_MARGIN
    )
    bounds = scratch.store(
        skewed_members.join(unique_counts.withColumn("room", max_size), "text_key")
    )

    is_viable = col("room") >= threshold * col("size")
    group_bounds = (
        bounds.filter(is_viable)
        .groupBy("head")
        .agg(F.min("size").alias("smallest"), F.max("room").alias("roomiest"))
    )
    can_match = (
        is_viable & (col("room") >= col("smallest")) & (col("size") <= col("roomiest"))
    )
    to_drop = lookup(bounds, scratch.store(group_bounds), "head", "left").filter(
        ~can_match.eqNullSafe(True)
    )
    join_key = concat_ws(" ", "head", "text_key").alias("member")
    to_drop = scratch.store(to_drop.select(join_key, lit(True).alias("leaves")))
    keyed_members = members.select("*", text_key).select("*", join_key)
    return (
        lookup(keyed_members, to_drop, "member", "left")
        .filter(col("leaves").isNull())
        .select(members.columns)
    )


def _link_near_duplicates(
    groups: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_bytes: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return edges that connect all similar documents within each candidate group."""
    find_edges = partial(
        map_groups,
        keys=TILE_KEY,
        work=partial(_find_tile_edges, minhash),
        ddl="node bigint, root bigint",
    )
    heads_by_doc = groups.groupBy("doc_id").agg(collect_list("head").alias("heads"))
    candidates = (
        lookup(texts, groups.select("doc_id").distinct(), "doc_id")
        .distinct()
        .join(heads_by_doc, "doc_id")
    )
    candidates = scratch.store(
        candidates.withColumn("weight", octet_length("text") + _SIGNATURE_BYTES)
    )
    members = candidates.select(
        explode("heads").alias("head"), "doc_id", "text", "weight"
    )

    head_components = connected_components(
        find_edges(_build_head_tiles(members, block_bytes, scratch)), scratch
    )
    remaining = candidates.join(
        head_components, col("doc_id") == col("node"), "left"
    ).select(
        explode("heads").alias("head"),
        "doc_id",
        "text",
        "weight",
        coalesce("root", "doc_id").alias("kin"),
    )
    remaining = _prune_candidates(
        remaining.filter(col("doc_id") != col("head")),
        candidates,
        minhash,
        block_bytes,
        scratch,
    )
    tiles = in_tiles(remaining, "doc_id", block_bytes, scratch)
    return head_components.union(find_edges(tiles))


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster documents into connected components by whole-text similarity.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size counts as
    one shingle. Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct count), ``component_id`` (the
    smallest id in the component) and ``kept`` (whether that is the row's own id). Every edge is verified on the full
    shingle sets with an inclusive threshold, and posting lists, groups and candidate counts are never capped.

    A null, empty or blank text has no shingles and matches nothing. A row with a null id is kept and has no component.
    Rows with the same id share a component. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    with ScratchDirectory(docs.sparkSession) as scratch:
        schema = "doc_id bigint, n_shingles bigint, digest string, keys array<bigint>"
        signatures = scratch.store(
            map_texts(texts, partial(_compute_signatures, minhash), schema)
        )
        valid_signatures = signatures.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        deduped, duplicate_edges = _deduplicate_signatures(valid_signatures, scratch)
        edges = _link_near_duplicates(
            _build_candidate_groups(deduped, minhash, scratch),
            texts,
            minhash,
            block_bytes,
            scratch,
        )
        components = connected_components(edges.union(duplicate_edges), scratch)
        component_id = coalesce("root", "doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
        with_components = signatures.join(
            components, col("doc_id") == col("node"), "left"
        )
        return store(
            with_components.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each near-duplicate cluster and one row per duplicated id.

    All rows with a null id are kept. Only rows with duplicated ids are grouped, using map-side partial aggregation.
    """
    id_counts = (
        find_near_duplicates(docs, minhash)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = store(
        id_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    unflagged_docs = (
        lookup(rows, flagged_ids, "doc_id", "left")
        .filter(col("kept").isNull())
        .select("row.*")
    )
    if (duplicated_ids := flagged_ids.filter("kept")).isEmpty():
        return unflagged_docs
    canonical = min_by("row", xxhash64("row.text")).alias("row")
    return unflagged_docs.union(
        lookup(rows, duplicated_ids, "doc_id")
        .groupBy("doc_id")
        .agg(canonical)
        .select("row.*")
    )
