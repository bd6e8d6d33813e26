"""Additive fingerprints: a homomorphic hash of a text's multiset of paragraphs.

Each paragraph is hashed to a wide vector of 32-bit lanes, and a fingerprint is the lane-wise sum modulo 2**32 (Bellare
and Micciancio, 1997). The sum is order-independent and invertible, so inserting or deleting a paragraph costs one
addition or subtraction, and the fingerprint of a shard or a whole corpus is the sum of its documents' fingerprints.

The first `IDENTITY_LANES` come from SHAKE-128 of the paragraph's exact bytes and determine equality. They protect
against accidental collisions, not adversarial ones. The remaining lanes count the paragraph's word trigrams using
signed feature hashing, so the angle between two fingerprints measures the lexical overlap of their texts. Equality
checks are valid until a paragraph repeats 2**32 times, and similarity estimates until a trigram repeats 2**31 times;
no single text is long enough to reach these limits.

A paragraph is a non-blank line with leading and trailing ASCII whitespace trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    lit,
    lpad,
    pmod,
    transform,
    unhex,
    zeroifnull,
)

from tillroll.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    segment_sums,
    to_binary,
    to_lists,
)
from tillroll.llm.batches import Columns, apply_text_udf
from tillroll.llm.words import Words, shingles

IDENTITY_LANES = 32
WORDING_LANES = 128
LANES = IDENTITY_LANES + WORDING_LANES
MODULUS = 1 << 32

_LANE = np.dtype(">i4")


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return to_binary(lanes.astype(_LANE).ravel(), LANES * np.arange(len(lanes) + 1))


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    """Unpack each fingerprint into a row of lanes, treating null as the fingerprint of an empty text."""
    values, _ = from_binary(
        fingerprints.fill_null(bytes(LANES * _LANE.itemsize)), _LANE
    )
    return values.astype(np.int64).reshape(len(fingerprints), LANES)


def _compute_fingerprints(texts: pa.Array) -> Columns:
    lines = pc.split_pattern(texts, "\n")
    paragraphs = pc.ascii_trim_whitespace(lines.flatten())
    non_empty = pc.not_equal(paragraphs, "")
    paragraphs = paragraphs.filter(non_empty)
    text_idx = pc.list_parent_indices(lines).filter(non_empty).to_numpy()

    encoded = paragraphs.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = b"".join(
        [
            shake_128(paragraph).digest(IDENTITY_LANES * _LANE.itemsize)
            for paragraph in encoded
        ]
    )
    vectors = np.frombuffer(digests, _LANE).reshape(-1, IDENTITY_LANES)
    identity_lanes = segment_sums(
        vectors, lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    )

    trigrams, offsets = shingles(Words.of(paragraphs), 3)
    bins = np.repeat(text_idx, np.diff(offsets)) * 2 * WORDING_LANES + (
        trigrams % (2 * WORDING_LANES)
    ).astype(np.int64)
    counts = np.bincount(bins, minlength=len(texts) * 2 * WORDING_LANES).reshape(
        -1, 2, WORDING_LANES
    )
    return {
        "fingerprint": _pack_lanes(
            np.hstack([identity_lanes.astype(np.int64), counts[:, 0] - counts[:, 1]])
        )
    }


def fingerprint(text: Column | str) -> Column:
    """Return the binary fingerprint of the full text, or all zeros if the text is null, empty or blank."""
    return apply_text_udf(text, _compute_fingerprints, "fingerprint binary")[
        "fingerprint"
    ]


def updated(
    previous: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Add the ``inserted`` paragraphs to a fingerprint and subtract the ``deleted`` ones, treating null as empty."""

    @arrow_udf("binary")
    def apply_delta_udf(
        fingerprints: pa.Array, added: pa.Array, removed: pa.Array
    ) -> pa.Array:
        return _pack_lanes(
            _unpack_lanes(fingerprints) + _unpack_lanes(added) - _unpack_lanes(removed)
        )

    return apply_delta_udf(previous, fingerprint(inserted), fingerprint(deleted))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the word-trigram cosine similarity of two texts from their fingerprints, in the range 0 to 1.

    Equal fingerprints score 1. An empty text scores 0 against any non-empty text, and unrelated texts score 0 with an
    error of about 0.1.
    """

    @arrow_udf("double")
    def cosine_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        unpacked = _unpack_lanes(left_batch), _unpack_lanes(right_batch)
        left_vectors, right_vectors = (
            lanes[:, IDENTITY_LANES:].astype(np.float64) for lanes in unpacked
        )
        norm_products = np.sqrt(
            np.vecdot(left_vectors, left_vectors)
            * np.vecdot(right_vectors, right_vectors)
        )
        similarity = (
            np.vecdot(left_vectors, right_vectors) / np.maximum(norm_products, 1)
        ).clip(0, 1)
        return pa.array(np.where(np.equal(*unpacked).all(axis=1), 1.0, similarity))

    return cosine_udf(left, right)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing column of that name.

    Null text is treated as empty. Rows are processed independently, so duplicates are preserved and no shuffle occurs.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def sum_fingerprints(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate row fingerprints into one ``fingerprint`` per group, such as a source or a snapshot.

    Lanes are partially aggregated before the shuffle, so each task emits one row per group regardless of group size.
    Null keys form their own group.
    """

    @arrow_udf("array<bigint>")
    def unpack_udf(fingerprints: pa.Array) -> pa.Array:
        return to_lists(
            _unpack_lanes(fingerprints).ravel(),
            LANES * np.arange(len(fingerprints) + 1),
        )

    sums = array(*(F.sum(col("fingerprint")[lane]) for lane in range(LANES)))
    totals_df = (
        df.select(*by, unpack_udf("fingerprint").alias("fingerprint"))
        .groupBy(*by)
        .agg(sums.alias("fingerprint"))
    )
    hex_lanes = transform(
        "fingerprint",
        lambda total: lpad(F.hex(pmod(zeroifnull(total), MODULUS)), 8, "0"),
    )
    return totals_df.withColumn("fingerprint", unhex(array_join(hex_lanes, "")))


def apply_edits(fingerprints: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply an edit log and return ``doc_id`` and the updated ``fingerprint``, without rereading the documents.

    ``edits`` may have any number of rows per ``doc_id``, in any order, with the ``inserted`` and ``deleted`` paragraphs
    as text. A document with no existing fingerprint is treated as initially empty.
    """
    deltas_df = edits.select(
        "doc_id",
        updated(lit(None).cast("binary"), "inserted", "deleted").alias("fingerprint"),
    )
    return sum_fingerprints(
        fingerprints.select("doc_id", "fingerprint").union(deltas_df), ["doc_id"]
    )
