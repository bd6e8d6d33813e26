"""Split a batch of texts into words and shingles without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mix64,
    segment_sums,
    to_binary,
)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Lookup tables of the UTF-8 bytes that belong to a word. Both include all non-ASCII characters.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_CHARACTER_BYTES = np.repeat(
    [1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10]
)  # indexed by UTF-8 lead byte
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into a shared buffer with A-Z lower-cased."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # word index boundaries of each text
    text_starts: np.ndarray  # byte offset of each text in the buffer

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
        padded, text_offsets = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        data = b"".join((b" ", padded, b" " * 8)).lower()
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            np.frombuffer(data, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, text_offsets + 1),
            text_offsets[:-1] + 1,
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def stems(self, num_chars: int) -> Words:
        """Truncate each word to its first ``num_chars`` characters."""
        ends = self.starts
        for _ in range(num_chars):
            ends = np.minimum(ends + _CHARACTER_BYTES[self.data[ends]], self.ends)
        return replace(self, ends=ends)

    def strings(self, indices: np.ndarray) -> pa.Array:
        lengths = self.ends[indices] - self.starts[indices]
        return to_binary(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])

        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_idx] += segment_sums(
            mix64(mix64(tail_blocks) + offsets.view(np.uint64)),
            lengths_to_offsets(tail_counts),
        )
        return mix64(hashes + lengths.view(np.uint64))


def folded(texts: pa.Array) -> pa.Array:
    """Apply Unicode lower-casing and replace each non-ASCII symbol or punctuation mark with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return prefix_hashes * _ODD_MULTIPLIER + word_hashes


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and per-text offsets. Shorter texts get one shingle, or none if wordless."""
    counts = words.counts()
    padded = np.zeros(len(words.starts) + (len(counts) + 1) * (width - 1), np.uint64)
    padded[np.arange(len(words.starts)) + owners(words.offsets) * (width - 1)] = (
        words.hashes()
    )
    hashes = padded[: len(padded) - width + 1]
    for step in range(1, width):
        hashes = extend_hashes(hashes, padded[step : step + len(hashes)])
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    starts = words.offsets[:-1] + np.arange(len(counts)) * (width - 1)
    return mix64(hashes[concat_ranges(starts, shingle_counts)]), lengths_to_offsets(
        shingle_counts
    )
