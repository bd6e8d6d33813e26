"""Spherical-cap filters whose directions form random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A unit vector passes a filter if its inner product with the filter's direction exceeds the cap height. Given a very
large number of filters, similar vectors are likely to share one and unrelated vectors are not. A product code makes
this efficient: each direction concatenates one codeword from each of a few small codebooks, so the filters that a
vector passes can be enumerated from its inner products with the codewords alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges

CODEBOOKS = 3
MIN_WIDTH = 64  # shorter vectors are zero-padded, which preserves their angles
FILTERS_PER_VECTOR = 4  # average per product code
FILTERS_PER_ROW = 500  # code size relative to the number of rows to separate
CALIBRATION_PAIRS = 1000


@dataclass(frozen=True)
class ProductCode:
    """A random product code. ``words[codebook, index]`` is a codeword, randomly rotated into the input space."""

    words: np.ndarray

    @classmethod
    def random(
        cls, width: int, codebook_size: int, seed: tuple[int, ...]
    ) -> ProductCode:
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
        bases = np.array_split(rotation, CODEBOOKS)
        codebooks = [
            _l2_normalize(rng.standard_normal((codebook_size, len(basis)))) @ basis
            for basis in bases
        ]
        return cls((np.stack(codebooks) / math.sqrt(CODEBOOKS)).astype(np.float32))

    def decode(
        self, vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every vector-direction pair with an inner product above ``height``.

        Candidates are extended one codebook at a time, and pruned once their best possible score is too low.
        """
        scores = vectors.astype(np.float32) @ self.words[
            :, :, : vectors.shape[1]
        ].transpose(0, 2, 1)
        max_scores = scores.max(axis=2)
        max_slack = max_scores.sum(axis=0) - height
        rows, ids, slack = (
            np.arange(len(vectors)),
            np.zeros(len(vectors), np.int64),
            max_slack,
        )
        for codebook in range(CODEBOOKS):
            candidate_rows, codewords = np.nonzero(
                scores[codebook] > (max_scores[codebook] - max_slack)[:, None]
            )
            num_candidates = np.bincount(candidate_rows, minlength=len(vectors))
            codewords = codewords[
                concat_ranges(
                    lengths_to_offsets(num_candidates)[rows], num_candidates[rows]
                )
            ]
            rows, ids, slack = (
                np.repeat(column, num_candidates[rows]) for column in (rows, ids, slack)
            )
            slack = slack - (
                max_scores[codebook, rows] - scores[codebook, rows, codewords]
            )
            rows, ids, slack = (
                rows[slack > 0],
                (ids * self.words.shape[1] + codewords)[slack > 0],
                slack[slack > 0],
            )
        return rows, ids


@dataclass(frozen=True)
class FilterFamily:
    """Independent product codes that share a cap height. The codes are regenerated from the seed on demand."""

    width: int
    book_words: int
    height: float
    size: int
    seed: int

    @classmethod
    def design(
        cls, dimensions: int, num_rows: int, cosine: float, recall: float, seed: int = 0
    ) -> FilterFamily:
        """Calibrate a family so that pairs with similarity ``cosine`` share a filter with probability ``recall``.

        More similar pairs have higher recall. Codes are sized so that each of ``num_rows`` unrelated vectors collides
        with about one other. Every code is randomly rotated, so recall depends only on a pair's angle and is
        estimated here from simulated pairs.
        """
        width = max(dimensions, MIN_WIDTH)
        codebook_size = max(
            64, math.ceil((FILTERS_PER_ROW * num_rows) ** (1 / CODEBOOKS))
        )
        rng = np.random.default_rng(seed)
        left, orthogonal = _l2_normalize(
            rng.standard_normal((2, CALIBRATION_PAIRS, width))
        )
        orthogonal = _l2_normalize(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal

        first_code, height = ProductCode.random(
            width, codebook_size, (seed, 1)
        ), 8 / math.sqrt(width)
        while (
            num_matches := len(first_code.decode(left, height)[0])
        ) < FILTERS_PER_VECTOR * CALIBRATION_PAIRS:
            height *= (
                0.995
                if num_matches > CALIBRATION_PAIRS
                else 0.98 if num_matches else 0.93
            )
        has_collision = np.zeros(CALIBRATION_PAIRS, bool)
        for num_codes in count(1):
            code = ProductCode.random(width, codebook_size, (seed, num_codes))
            keys = [
                ids * CALIBRATION_PAIRS + rows
                for rows, ids in (code.decode(x, height) for x in (left, right))
            ]
            has_collision[
                np.intersect1d(*keys, assume_unique=True) % CALIBRATION_PAIRS
            ] = True
            if has_collision.mean() >= recall:
                return cls(width, codebook_size, height, num_codes, seed)

    def codes(self, code_slice: slice = slice(None)) -> list[ProductCode]:
        code_ids = range(1, self.size + 1)[code_slice]
        return [
            ProductCode.random(self.width, self.book_words, (self.seed, code_id))
            for code_id in code_ids
        ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def directions(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, rescaling first to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    return _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))
