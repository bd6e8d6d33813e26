"""Dense embeddings and nearest-neighbour search for sparse rows of weighted terms.

A sparse row has the arrays ``terms`` (64-bit hashes) and ``weights``. The full matrix stays on the executors: its
leading singular vectors are computed with a few passes of randomised subspace iteration (Halko, Martinsson and Tropp,
2011), and only a basis of at most `MAX_TERMS` rows is collected to the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, lit, pmod, sequence

MAX_TERMS = 16_384  # Embed only the top terms by document frequency; rarer terms still match lexically
MAX_DIMENSIONS = 256
OVERSAMPLING_DIMENSIONS = 32
POWER_ITERATIONS = 3

CHUNK_ROWS = 256
TILE_PROBES = 512
TILE_PRODUCTS = 4096

LEXICAL_WEIGHT = 0.3  # Weight of the sparse cosine similarity, which is added to the embedding similarity
MIN_SCORE = 0.02

# Pickle this module by value so that executors need only NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array), np.float64).reshape(
        len(list_array), len(list_array[0]) if len(list_array) else 0
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _to_normalized_coo(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO arrays of row indices, terms and weights, with each row L2-normalised."""
    row_indices = np.repeat(
        np.arange(len(rows)), np.asarray(pc.list_value_length(rows["terms"]))
    )
    terms, weights = (
        np.asarray(pc.list_flatten(rows[name])) for name in ("terms", "weights")
    )
    return (
        row_indices,
        terms,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
    )


def _to_dense(
    rows: pa.Table | pa.RecordBatch, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the sorted ``known`` terms that occur in ``rows``, and a dense matrix of their weights."""
    row_indices, terms, weights = _to_normalized_coo(rows)
    in_vocab = np.isin(terms, known)
    vocab_indices, col_indices = np.unique(
        np.searchsorted(known, terms[in_vocab]), return_inverse=True
    )
    block = np.zeros((len(rows), len(vocab_indices)), np.float32)
    block[row_indices[in_vocab], col_indices] = weights[in_vocab]
    return vocab_indices, block


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, CHUNK_ROWS) for start in range(0, len(batch), CHUNK_ROWS)
    )


def _partial_gram_products(
    known: np.ndarray, basis: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros_like(basis)
    for chunk in (chunk for batch in batches for chunk in _iter_chunks(batch)):
        vocab_indices, block = _to_dense(chunk, known)
        total[vocab_indices] += block.T @ (block @ basis[vocab_indices])
    starts = range(0, len(total), CHUNK_ROWS)
    yield pa.record_batch(
        {
            "start": starts,
            "values": [total[start : start + CHUNK_ROWS].tobytes() for start in starts],
        }
    )


def _sum_partials(parts: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
        for part in parts["values"]
    )
    return pa.table({"start": parts["start"][:1], "values": [total.tobytes()]})


def _multiply_gram(rows: DataFrame, known: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for the matrix ``A`` of ``rows`` by summing per-partition partial products."""
    schema = "start bigint, values binary"
    partials_df = rows.select("terms", "weights").mapInArrow(
        partial(_partial_gram_products, known, basis.astype(np.float32)), schema
    )
    total = (
        partials_df.groupBy("start")
        .applyInArrow(_sum_partials, schema)
        .toArrow()
        .sort_by("start")
    )
    return np.frombuffer(b"".join(total["values"].to_pylist())).reshape(basis.shape)


@dataclass(frozen=True)
class TermSpace:
    """A latent semantic space: sorted ``terms``, one row of ``directions`` per term, and singular values (``strengths``)."""

    terms: np.ndarray
    directions: np.ndarray
    strengths: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, terms: np.ndarray, dimensions: int) -> TermSpace:
        """Fit a truncated SVD of the materialised ``rows``, using ``terms`` as the vocabulary."""
        terms = np.sort(terms)
        if not len(terms):
            return cls(terms, np.zeros((0, 0)), np.zeros(0))
        subspace = np.random.default_rng(0).normal(
            size=(len(terms), min(dimensions + OVERSAMPLING_DIMENSIONS, len(terms)))
        )
        for _ in range(POWER_ITERATIONS):
            basis = np.linalg.qr(subspace)[0]
            subspace = _multiply_gram(rows, terms, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
        top_indices = np.argsort(-eigenvalues)[
            : min(dimensions, np.count_nonzero(eigenvalues > 1e-5 * eigenvalues.max()))
        ]
        return cls(
            terms,
            basis @ eigenvectors[:, top_indices],
            np.sqrt(eigenvalues[top_indices]),
        )

    @classmethod
    def read(cls, term_vectors: DataFrame) -> TermSpace:
        table = term_vectors.toArrow().sort_by("term")
        vectors = _to_matrix(table["vector"])
        singular_values = np.linalg.norm(vectors, axis=0)
        return cls(
            np.asarray(table["term"]), vectors / singular_values, singular_values
        )

    def term_vectors(self, spark: SparkSession) -> DataFrame:
        """Return ``(term, vector)`` embeddings. Each vector points towards the rows that contain its term."""
        table = pa.table(
            {
                "term": self.terms,
                "vector": _lists((self.directions * self.strengths).astype(np.float32)),
            }
        )
        return spark.createDataFrame(table, "term bigint, vector array<float>")

    def _embedded(self, projection: np.ndarray) -> Column:
        vocab, projection = self.terms, projection.astype(np.float32)

        @arrow_udf("array<float>")
        def embed(terms: pa.Array, weights: pa.Array) -> pa.Array:
            blocks = (
                _to_dense(chunk, vocab)
                for chunk in _iter_chunks(
                    pa.record_batch({"terms": terms, "weights": weights})
                )
            )
            vectors = [
                block @ projection[vocab_indices].astype(np.float64)
                for vocab_indices, block in blocks
            ]
            return _lists(
                _normalize_rows(
                    np.vstack([np.zeros((0, projection.shape[1])), *vectors])
                ).astype(np.float32)
            )

        return embed("terms", "weights")

    def row_vector(self) -> Column:
        """Project a sparse row into the latent space as an L2-normalised embedding."""
        return self._embedded(self.directions)

    def request_vector(self) -> Column:
        """Return the L2-normalised weighted sum of a query's term vectors, or zeros if all terms are out of vocabulary."""
        return self._embedded(self.directions * self.strengths)


def _filter_mask(filters: pa.StructArray, products: pa.Table) -> np.ndarray:
    """Return a query-by-product mask of the products that pass each query's filters. Null attributes never match."""
    mask = np.ones((len(filters), len(products)), bool)
    for field in filters.type:
        query_indices = np.flatnonzero(filters.field(field.name).is_valid())
        values = filters.field(field.name).take(query_indices)
        if field.name == "max_price":
            mask[query_indices] &= (
                np.asarray(products["unit_price"], np.float64)
                <= np.asarray(values)[:, None]
            )
        elif len(query_indices):
            filter_values = values.cast(products[field.name].type)
            encoded = (
                pc.index_in(column, filter_values).fill_null(-1)
                for column in (products[field.name], filter_values)
            )
            product_codes, filter_codes = map(np.asarray, encoded)
            mask[query_indices] &= product_codes == filter_codes[:, None]
    return mask


def _lexical_similarities(probes: pa.Table, products: pa.Table) -> np.ndarray:
    product_indices, product_terms, product_weights = _to_normalized_coo(products)
    order = np.argsort(product_terms)
    product_indices = product_indices[order]
    product_terms = product_terms[order]
    product_weights = product_weights[order]
    query_indices, query_terms, query_weights = _to_normalized_coo(probes)
    similarities = np.zeros((len(probes), len(products)))
    for row, start, end, weight in zip(
        query_indices,
        product_terms.searchsorted(query_terms),
        product_terms.searchsorted(query_terms, "right"),
        query_weights,
    ):
        similarities[row, product_indices[start:end]] += (
            weight * product_weights[start:end]
        )
    return similarities


def _top_k_in_block(k: int, probes: pa.Table, products: pa.Table) -> pa.Table:
    products, scores = products.sort_by("product_id"), np.zeros(
        (len(probes), len(products))
    )
    lexical_scores = _lexical_similarities(probes, products)
    if scores.size:
        scores = (
            _to_matrix(probes["vector"]) @ _to_matrix(products["vector"]).T
            + LEXICAL_WEIGHT * lexical_scores
        )
        scores *= _filter_mask(probes["wanted"].combine_chunks(), products)
    top_indices = np.argsort(-scores.round(6), axis=1, kind="stable")[:, :k]
    query_indices, ranks = np.nonzero(
        np.take_along_axis(scores, top_indices, axis=1) >= MIN_SCORE
    )
    product_indices = top_indices[query_indices, ranks]
    return pa.table(
        {
            "search_id": probes["search_id"].take(query_indices),
            "product_id": products["product_id"].take(product_indices),
            "score": scores[query_indices, product_indices],
            "shares_word": lexical_scores[query_indices, product_indices] > 0,
        }
    )


def find_nearest_products(probes: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Return ``(search_id, product_id, score, shares_word)`` candidates that include each query's filtered top ``k``.

    Both inputs are materialised sparse rows with a ``vector``; the queries (``probes``) also have a ``search_id`` and
    ``wanted`` filters. The inputs are hash-partitioned into blocks, and each pair of blocks is scored with one matrix
    multiplication. This keeps the search exact while bounding each task's memory use.
    """
    block_counts = {
        "probe_block": probes.count() // TILE_PROBES + 1,
        "product_block": products.count() // TILE_PRODUCTS + 1,
    }
    num_partitions = min(
        math.prod(block_counts.values()),
        4 * probes.sparkSession.sparkContext.defaultParallelism,
    )

    def group_by_tile(df: DataFrame, key: str, block_col: str, other_block_col: str):
        other_block_ids = explode(
            sequence(lit(0), lit(block_counts[other_block_col] - 1))
        )
        blocked_df = df.toDF(*df.columns).withColumn(
            block_col, pmod(F.hash(key), lit(block_counts[block_col]))
        )
        return (
            blocked_df.withColumn(other_block_col, other_block_ids)
            .repartition(num_partitions, *block_counts)
            .groupBy(*block_counts)
        )

    tiles = group_by_tile(probes, "search_id", *block_counts).cogroup(
        group_by_tile(products, "product_id", *reversed(block_counts))
    )
    schema = "search_id string, product_id string, score double, shares_word boolean"
    return tiles.applyInArrow(partial(_top_k_in_block, k), schema)
