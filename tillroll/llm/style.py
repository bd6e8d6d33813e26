"""Compact style feature vectors for text: character class bigrams, repetition statistics and a hashed bag of words."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import from_binary, owners, run_offsets, mix64
from tillroll.llm.words import Words, shingles

# Byte classes: lowercase letters and non-ASCII bytes, uppercase letters, digits, line breaks, spaces and tabs, common
# punctuation, exclamation and question marks, and everything else.
_CHAR_CLASSES = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[\n\r]",
    rb"[ \t]",
    rb"[.,;:'\"()-]",
    rb"[!?]",
    rb"(?s:.)",
)
_BYTE_TO_CLASS = bytes(
    next(
        k
        for k, pattern in enumerate(_CHAR_CLASSES)
        if re.fullmatch(pattern, bytes([value]))
    )
    for value in range(256)
)
_NUM_CLASS_PAIRS = len(_CHAR_CLASSES) ** 2

WORD_BUCKETS = 32
PHRASE_WORDS = 5
_NUM_MEASURES = 8

STYLE_WIDTH = _NUM_CLASS_PAIRS + WORD_BUCKETS + _NUM_MEASURES


def _relative_frequencies(
    text_ids: np.ndarray, bins: np.ndarray, num_texts: int, num_bins: int
) -> np.ndarray:
    counts = np.bincount(
        text_ids * num_bins + bins, minlength=num_texts * num_bins
    ).reshape(num_texts, num_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that are duplicates and the fraction that duplicate its most frequent."""
    keys = np.sort(text_ids.astype(np.uint64) << 48 | hashes >> 16)
    offsets = run_offsets(keys)
    run_text_ids = (keys[offsets[:-1]] >> 48).astype(np.int64)
    repeats = np.diff(offsets) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    item_counts = np.maximum(np.bincount(text_ids, minlength=num_texts), 1)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return (
        np.bincount(run_text_ids, repeats, num_texts) / item_counts,
        max_repeats / item_counts,
    )


def _line_hashes(
    words: Words, hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined word hash and the text index of each line that contains words."""
    line_ids = (
        np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts)
        + text_ids
    )
    line_starts = run_offsets(line_ids)[:-1]
    return mix64(np.add.reduceat(hashes, line_starts)), text_ids[line_starts]


def style_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row of `STYLE_WIDTH` features, roughly in [0, 1], per untruncated text. Empty texts get all zeros.

    Relative frequencies are square-root transformed to stabilise their sampling variance.
    """
    num_texts = len(texts)
    data, offsets = from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    char_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_bigrams = np.roll(char_classes, 1) * len(_CHAR_CLASSES) + char_classes
    bigram_freqs = _relative_frequencies(
        owners(offsets), class_bigrams, num_texts, _NUM_CLASS_PAIRS
    )

    words = Words.of(texts)
    hashes = words.hashes()
    text_ids = owners(words.offsets)
    word_counts = words.counts()
    bag_of_words = _relative_frequencies(
        text_ids, (hashes % WORD_BUCKETS).astype(np.int64), num_texts, WORD_BUCKETS
    )
    shingle_hashes, shingle_offsets = shingles(words, PHRASE_WORDS)
    word_bytes = np.bincount(text_ids, words.ends - words.starts, num_texts)
    adjacent_repeats = np.bincount(
        text_ids[1:],
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1]),
        num_texts,
    )
    scalar_features = [
        adjacent_repeats / np.maximum(word_counts, 1),
        *_repetition_ratios(hashes, text_ids, num_texts),
        _repetition_ratios(shingle_hashes, owners(shingle_offsets), num_texts)[0],
        _repetition_ratios(*_line_hashes(words, hashes, text_ids), num_texts)[0],
        np.log1p(word_counts) / 10,
        1 / np.sqrt(np.maximum(word_counts, 1)),
        np.log1p(word_bytes / np.maximum(word_counts, 1)) / 4,
    ]
    vectors = np.hstack(
        [np.sqrt(bigram_freqs), np.sqrt(bag_of_words), np.column_stack(scalar_features)]
    )
    return vectors * (word_counts > 0)[:, None]
