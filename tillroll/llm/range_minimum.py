"""Sparse table for constant-time range minimum queries and binary search for the nearest value below a threshold."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """Level ``k`` stores the minimum of every window of ``2**k`` values (Bender and Farach-Colton, 2000).

    All query methods are vectorised: they take arrays of indices and return one result per element.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self._levels = np.tile(values, (max(self.size.bit_length(), 1), 1))
        for level in range(1, len(self._levels)):
            prev_level = self._levels[level - 1]
            half = 1 << (level - 1)
            self._levels[level, :-half] = np.minimum(
                prev_level[:-half], prev_level[half:]
            )

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum value from index ``first`` to ``last``, inclusive."""
        level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        return np.minimum(
            self._levels[level, first], self._levels[level, last + 1 - (1 << level)]
        )

    def next_below(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the first index at or after ``start`` with a value below ``threshold``, or the table size if none."""
        index = start.astype(np.int64)
        for level in reversed(range(len(self._levels))):
            in_bounds = index + (1 << level) <= self.size
            index += (
                in_bounds & (self._levels[level].take(index, mode="clip") >= threshold)
            ) << level
        return index

    def previous_below(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the last index at or before ``start`` with a value below ``threshold``, or -1 if none."""
        index = start.astype(np.int64)
        for level in reversed(range(len(self._levels))):
            window_start = index + 1 - (1 << level)
            index -= (
                (window_start >= 0)
                & (self._levels[level].take(window_start, mode="clip") >= threshold)
            ) << level
        return index
