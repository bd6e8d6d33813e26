"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tillroll.llm.batches import Columns, map_groups
from tillroll.llm.skew import join_skewed
from tillroll.llm.storage import ScratchDirectory

EDGES_PER_PARTITION = 500_000

_EDGES_SCHEMA = "node bigint, root bigint"


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component, given edges ``left``-``right``."""
    parent = np.arange(num_nodes)
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _to_star_edges(links: pa.Table) -> Columns:
    """Rewrite each component as a star, in which every other node points directly to the smallest node."""
    ids, indices = np.unique(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = ids[label_components(len(ids), *indices.reshape(2, -1))]
    return {"node": ids[ids != roots], "root": roots[ids != roots]}


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints_df = links.select("node", lit(1).alias("points")).union(
        links.select("root", lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees_df.filter((col("points") == 1) & (col("links") > 1)).isEmpty()


def _compress_paths(links: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest parent, if it has one."""
    parents_df = (
        links.groupBy("node")
        .agg(F.min("root").alias("further"))
        .withColumnRenamed("node", "root")
    )
    return join_skewed(links, parents_df, "root", "left").select(
        "node", coalesce("further", "root").alias("root")
    )


def connected_components(
    links: DataFrame,
    scratch: ScratchDirectory,
    partition_size: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its connected component.

    ``links`` has two integer columns; duplicate edges, self-loops and edges with a null endpoint are ignored. Each
    iteration builds partitions of about ``partition_size`` edges, contracts each into stars and then halves the
    remaining paths, so the number of iterations is logarithmic. The first iteration hash-partitions by both
    endpoints and later ones by the leaf endpoint, so the centre of a star does not become a hot key.
    """
    links = scratch.store(links.toDF("node", "root").filter(col("node") != col("root")))
    num_partitions = links.count() // partition_size + 1
    for i in count():
        keyed_df = links.withColumn(
            "part", pmod(xxhash64("node", lit(i) if i else "root"), lit(num_partitions))
        )
        links = scratch.store(
            map_groups(keyed_df, ["part"], _to_star_edges, _EDGES_SCHEMA)
        )
        if num_partitions == 1 or _has_converged(links):
            return links
        links = _compress_paths(links).distinct()
