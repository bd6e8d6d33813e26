"""MinHash signatures and an inverted-index similarity join over a bounded number of them within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from tillroll.llm.words import Words, shingles

_SHINGLE_BATCH_SIZE = 512
_SKIP_ROUNDS = 3


@dataclass(frozen=True)
class MinHash:
    """Match texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair is a candidate for verification if its signatures agree in at least `min_matches` of their ``coordinates``.
    The false negative rate is at most ``miss_probability`` at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.min_matches < 1
        ):
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1] and suit the coordinates"
            )

    @cached_property
    def min_matches(self) -> int:
        n, p = self.coordinates, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_probability for probability in cdf)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        hashes, offsets = shingles(Words.of(texts), self.shingle_words)
        sorted_hashes = (
            np.sort(hashes[start:end]) for start, end in pairwise(offsets.tolist())
        )
        return [values[run_offsets(values)[:-1]] for values in sorted_hashes]

    def posting_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one index key per set and coordinate, hashing the coordinate together with its MinHash value."""
        coordinate = np.arange(1, self.coordinates + 1, dtype=np.uint64)
        multipliers = mix64(coordinate)[:, None] | 1
        signatures = np.full(
            (len(sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, hashes in zip(signatures, sets):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                values = multipliers * hashes[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, values.min(axis=1), out=signature)
        return mix64(mix64(signatures) + coordinate).view(np.int64)

    def components(
        self,
        texts: pa.Array,
        left: np.ndarray,
        right: np.ndarray,
        initial_labels: np.ndarray,
    ) -> np.ndarray:
        """Return each text's connected component label after matching texts in the ``left`` and ``right`` masks.

        Starts from ``initial_labels`` and skips pairs that are already connected. Merged components take the smallest
        of their labels.
        """
        sets = self.shingle_sets(texts)
        index = PostingLists(self.posting_keys(sets))
        verifier = _JaccardVerifier(sets)
        labels = initial_labels.copy()
        pending = right.copy()
        threshold = Fraction(self.threshold).limit_denominator()
        for probe in np.flatnonzero(left):
            pending[probe] = False
            if (eligible := pending & (labels != labels[probe])).any():
                matches = verifier.similar(
                    probe, index.colliding(probe, eligible, self.min_matches), threshold
                )
                if len(matches):
                    merged_labels = labels[np.append(matches, probe)]
                    labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return labels


class PostingLists:
    """An inverted index from posting keys to rows, stored as one sorted array of ``list_id * num_rows + row``."""

    def __init__(self, keys: np.ndarray):
        self._rows = len(keys)
        _, list_ids, self._lengths = np.unique(
            keys.ravel(), return_inverse=True, return_counts=True
        )
        self._lists, self._starts = list_ids.reshape(keys.shape), lengths_to_offsets(
            self._lengths
        )
        self._postings = np.sort(
            (self._lists * self._rows + np.arange(self._rows)[:, None]).ravel()
        )

    def colliding(
        self, probe: int, eligible: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return the ``eligible`` rows found in at least ``min_matches`` of the probe's lists (Li, Lu and Lu, 2008).

        Such a row must appear outside the ``min_matches - 1`` longest lists, so only the others (the prefix) are
        merged. The long lists are binary-searched for each candidate, pruning those that can no longer reach the count.
        """
        list_ids = self._lists[probe][np.argsort(self._lengths[self._lists[probe]])]
        prefix = list_ids[: len(list_ids) - min_matches + 1]
        long_lists = list_ids[len(list_ids) - min_matches + 1 :]
        prefix_rows = (
            self._postings[concat_ranges(self._starts[prefix], self._lengths[prefix])]
            % self._rows
        )
        collisions = np.bincount(prefix_rows, minlength=self._rows) * eligible
        candidates = np.flatnonzero(collisions)
        collisions = collisions[candidates]
        remaining = len(long_lists)
        for chunk in np.array_split(long_lists, _SKIP_ROUNDS):
            targets = chunk[:, None] * self._rows + candidates
            found = self._postings.take(
                np.searchsorted(self._postings, targets), mode="clip"
            )
            collisions = collisions + (found == targets).sum(axis=0)
            remaining = remaining - len(chunk)
            can_match = collisions + remaining >= min_matches
            candidates = candidates[can_match]
            collisions = collisions[can_match]
        return candidates


class _JaccardVerifier:
    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(hashes) for hashes in sets])
        self._starts = lengths_to_offsets(self._sizes)
        unique_hashes, self._members = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._held = np.zeros(len(unique_hashes), bool)

    def similar(
        self, probe: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity with the probe is at least ``threshold``."""
        probe_shingles = self._members[self._starts[probe] : self._starts[probe + 1]]
        sizes = self._sizes[candidates]
        self._held[probe_shingles] = True
        intersection = segment_sums(
            self._held[self._members[concat_ranges(self._starts[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self._held[probe_shingles] = False
        union = len(probe_shingles) + sizes - intersection
        return candidates[
            (intersection > 0)
            & (threshold.denominator * intersection >= threshold.numerator * union)
        ]
