"""Near-duplicate embedding detection using spherical-cap filters for candidates and exact cosine for verification.

1. Deduplicate identical vectors.
2. List-decode each vector to the filters it passes (`cap_filters`).
3. Join vectors on those filters. Similar vectors share dozens of filters, so each filter is keyed by its first vector
   (the head), and all filters with the same head are merged into one group.
4. Compare each group in tiles of bounded size. A tile emits link counts and a spanning forest, never individual pairs.

Vectors within half the threshold angle of the same head are all linked to each other. They are counted without pairwise
comparison, so the cost of a tight cluster of near duplicates is linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mix64,
    to_lists,
    whole,
)
from tillroll.llm.batches import Columns, map_batches, map_groups
from tillroll.llm.cap_filters import FILTERS_PER_VECTOR, FilterFamily, directions
from tillroll.llm.components import connected_components, label_components
from tillroll.llm.skew import TILE_KEY, in_tiles, join_skewed
from tillroll.llm.storage import ScratchDirectory, store

BLOCK_VECTORS = 1024

_DECODE_BATCH_PRODUCTS = 1 << 19  # vectors times codebook words per decoded chunk
_COMPONENTS_PER_POSTING = (
    3  # per pass, so a pass's postings use about twice the disk space of the vectors
)
_ROUNDING_MARGIN = 1e-9
_EDGES_SCHEMA = "item bigint, first_id bigint, root bigint, links bigint"


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix of L2-normalised rows, zero-padding shorter vectors."""
    values, offsets = from_lists(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max()))
    matrix[owners(offsets), concat_ranges(0, np.diff(offsets))] = values
    return directions(matrix)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _decode_batches(
    family: FilterFamily, part: slice, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    codes, step = [], max(1, _DECODE_BATCH_PRODUCTS // family.book_words)
    for chunk in (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        codes = codes or family.codes(part)
        vectors = _to_unit_vectors(chunk["vector"])
        matches = [code.decode(vectors, family.height) for code in codes]
        row_idx = np.concatenate([indices for indices, _ in matches])
        filter_ids = np.concatenate(
            [ids * len(codes) + code_idx for code_idx, (_, ids) in enumerate(matches)]
        )
        join_keys = (
            mix64(filter_ids).view(np.int64) ^ chunk["space_key"].to_numpy()[row_idx]
        )
        offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(chunk)))
        yield {
            "item": chunk["item"],
            "filters": to_lists(join_keys[np.argsort(row_idx)], offsets),
        }


def _join_on_filters(
    items_df: DataFrame, family: FilterFamily, part: slice, scratch: ScratchDirectory
) -> DataFrame:
    """Return distinct (``item``, ``head``) pairs for shared filters, using the ``part`` slice of the family's codes."""
    vectors_df = items_df.select("item", "vector", xxhash64("space").alias("space_key"))
    decoded_df = map_batches(
        vectors_df,
        partial(_decode_batches, family, part),
        "item bigint, filters array<bigint>",
    )
    with ScratchDirectory(items_df.sparkSession) as pass_scratch:
        postings_df = pass_scratch.store(decoded_df).select(
            "item", explode("filters").alias("filter")
        )
        filters_df = postings_df.groupBy("filter").agg(
            F.min("item").alias("head"), count("*").alias("items")
        )
        shared_df = pass_scratch.store(filters_df.filter(col("items") > 1))
        return scratch.store(
            join_skewed(postings_df, shared_df, "filter", sizes="items")
            .select("item", "head")
            .distinct()
        )


def _find_filter_heads(
    items_df: DataFrame, family: FilterFamily, scratch: ScratchDirectory
) -> DataFrame:
    """Return the sorted heads of each item's shared filters, omitting items that share none.

    A short vector's postings are many times its size, so codes are joined in passes that each free their disk space.
    """
    step = family.width // (_COMPONENTS_PER_POSTING * FILTERS_PER_VECTOR)
    pass_dfs = [
        _join_on_filters(items_df, family, slice(i, i + step), scratch)
        for i in range(0, family.size, step)
    ]
    return (
        reduce(DataFrame.union, pass_dfs)
        .groupBy("item")
        .agg(array_sort(collect_set("head")).alias("heads"))
    )


def _with_tight_clusters(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Add the cluster id ``kin``: the item's first head if within half the threshold angle, otherwise its own hash."""

    @arrow_udf("double")
    def cosine_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.vecdot(*np.split(_to_unit_vectors(pa.concat_arrays([left, right])), 2))
        )

    centres_df = candidates_df.select(
        col("item").alias("home"), struct("space", "vector").alias("centre")
    )
    is_near = (
        cosine_udf("vector", "centre.vector")
        >= math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    )
    cluster_id = when(
        is_near & (col("space") == col("centre.space")), col("home")
    ).otherwise(xxhash64("item"))
    joined_df = join_skewed(
        candidates_df.withColumn("home", col("heads")[0]), centres_df, "home"
    )
    return joined_df.select(*candidates_df.columns, cluster_id.alias("kin"))


def _compare_tile(threshold: float, tile: pa.Table) -> Columns:
    """Return each linked item's neighbour count and the minimum id of its connected component within this tile."""
    head, left_block, right_block = (tile[key][0].as_py() for key in TILE_KEY)
    tile = tile.sort_by("first_id")
    block_ids, cluster_ids, copies, ids = (
        tile[name].to_numpy() for name in ("block", "kin", "copies", "first_id")
    )
    left = np.flatnonzero(block_ids == left_block)
    right = np.flatnonzero(block_ids == right_block)
    vectors = _to_unit_vectors(tile["vector"])
    space_ids = whole(tile["space"]).dictionary_encode().indices.to_numpy()
    adjacency = vectors[left] @ vectors[right].T >= threshold
    adjacency &= (cluster_ids[left, None] != cluster_ids[right]) & (
        space_ids[left, None] == space_ids[right]
    )
    if left_block == right_block:
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        # Deduplicate pairs that share several heads by counting them only under the smallest head.
        heads, offsets = from_lists(tile["heads"])
        smaller_heads, col_idx = np.unique(heads[heads < head], return_inverse=True)
        membership = np.zeros((len(tile), len(smaller_heads)), np.float32)
        membership[owners(offsets)[heads < head], col_idx] = 1
        adjacency &= membership[left] @ membership[right].T == 0
    src, dst = np.nonzero(adjacency)
    src, dst = left[src], right[dst]
    degrees = (
        np.bincount(src, copies[dst], len(tile))
        + np.bincount(dst, copies[src], len(tile))
    ).astype(np.int64)
    roots = label_components(len(tile), src, dst)
    linked = np.flatnonzero(degrees)
    return {
        "item": tile["item"].take(linked),
        "first_id": ids[linked],
        "root": ids[roots[linked]],
        "links": degrees[linked],
    }


def _build_edges(
    members_df: DataFrame,
    threshold: float,
    block_vectors: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Build edge rows of ``item``, its ``first_id``, a connected id ``root`` and a partial ``links`` count."""
    clusters_df = members_df.groupBy("kin").agg(
        F.min("first_id").alias("root"), F.sum("copies").alias("size")
    )
    intra_cluster_df = join_skewed(
        members_df.select("item", "first_id", "copies", "kin"),
        scratch.store(clusters_df),
        "kin",
        sizes="size",
    )
    intra_cluster_df = intra_cluster_df.select(
        "item", "first_id", "root", (col("size") - col("copies")).alias("links")
    )
    exploded_df = members_df.select(
        "*", explode("heads").alias("head"), lit(1).alias("weight")
    )
    tiles_df = in_tiles(exploded_df, "item", block_vectors, scratch)
    inter_cluster_df = map_groups(
        tiles_df, TILE_KEY, partial(_compare_tile, threshold), _EDGES_SCHEMA
    )
    return intra_cluster_df.filter(col("links") > 0).union(inter_cluster_df)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows directly linked), ``component_id``
    (minimum id in the connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``). Pairs below the
    threshold are never linked. A pair exactly at the threshold is found with probability ``recall``, and more similar
    pairs with near certainty; nothing is capped or sampled.

    A row has no links if its id, label or ``embedding`` is null, or if the vector is empty, is all zeros or contains a
    null or non-finite value. A row with a null id is kept and has no component. Vectors of different dimensions are
    never linked. Duplicate rows count as additional copies. Other columns are ignored.
    """
    if not (0.7 <= threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "cap filters need a threshold from 0.7 to below 1 and a recall between 0 and 1"
        )
    vector = col("embedding")
    vec_id = col("vec_id").cast("bigint")
    space = concat(size(vector).cast("string"), lit(" "), col("label").cast("string"))
    digest = concat_ws(
        " ", F.hex(xxhash64(space, vector)), F.hex(xxhash64(lit(1), vector, space))
    )
    digest = when(
        vec_id.isNotNull() & space.isNotNull() & _is_valid_vector(vector), digest
    )
    hashed_df = embeddings.select(
        vec_id, space.alias("space"), vector.alias("vector"), digest.alias("digest")
    )

    with ScratchDirectory(embeddings.sparkSession) as scratch:
        duplicate_groups = hashed_df.dropna().groupBy("digest", "space", "vector")
        items_df = duplicate_groups.agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        )
        items_df = scratch.store(items_df.withColumn("item", xxhash64("digest")))
        space_counts_df = items_df.groupBy("space").count()
        max_dim, max_count = space_counts_df.agg(
            F.max(split("space", " ")[0].cast("int")), F.max("count")
        ).first()
        family = FilterFamily.design(
            max_dim or 1, max_count or 1, threshold, recall, seed
        )

        candidates_df = scratch.store(
            items_df.drop("digest").join(
                _find_filter_heads(items_df, family, scratch), "item"
            )
        )
        edges_df = scratch.store(
            _build_edges(
                scratch.store(_with_tight_clusters(candidates_df, threshold)),
                threshold,
                block_vectors,
                scratch,
            )
        )
        degrees_df = items_df.join(
            edges_df.groupBy("item").agg(F.sum("links").alias("links")), "item", "left"
        ).select(
            "digest",
            "first_id",
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )
        roots_df = connected_components(
            edges_df.select("first_id", "root"), scratch
        ).withColumnRenamed("node", "first_id")
        duplicates_df = degrees_df.filter(col("n_links") > 0).join(
            roots_df, "first_id", "left"
        )
        row_keys_df = hashed_df.select(
            "vec_id", coalesce("digest", col("vec_id").cast("string")).alias("digest")
        )
        component_id = coalesce("root", "first_id", "vec_id")
        return store(
            join_skewed(row_keys_df, duplicates_df, "digest", "left").select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )
