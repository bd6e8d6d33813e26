"""Detect license text in documents, even when it has been reflowed, edited or truncated.

All templates are indexed in one word-level generalized suffix automaton. Each task streams its texts through it to find
the longest template substring ending at each word. Long matches that occur in the same order in the text and in a
template are then chained into a span, which is reported if it covers enough of the template. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.arrays import lengths_to_offsets, owners
from tillroll.llm.batches import Columns, annotate
from tillroll.llm.license_templates import TEMPLATES, Template
from tillroll.llm.suffix_automaton import SuffixAutomaton
from tillroll.llm.words import ALPHANUMERIC, Words

_RESULT_SCHEMA = """n_words bigint, license_spans array<struct<
    label: string, phrase: string, first_word: bigint, end_word: bigint, first_char: bigint, end_char: bigint,
    template_first_word: int, template_end_word: int, coverage: double>>"""


class _Span(NamedTuple):
    """The word range ``[first, end)`` of a text, in which ``covered`` words match part of a template."""

    first: int
    end: int
    template: int
    template_first: int
    template_end: int
    covered: int

    def followed_by(self, match: _Span, max_gap: int) -> _Span | None:
        added_words = min(
            match.covered, match.end - self.end, match.template_end - self.template_end
        )
        if (
            added_words <= 0
            or max(match.first - self.end, match.template_first - self.template_end)
            > max_gap
        ):
            return None
        return self._replace(
            end=match.end,
            template_end=match.template_end,
            covered=self.covered + added_words,
        )


def _chain_matches(matches: Sequence[_Span], max_gap: int) -> list[_Span]:
    """Return the best chain ending at each match. ``matches`` must belong to one template and be sorted by end."""
    chains: list[_Span] = []
    for match in matches:
        best = match
        for previous in reversed(chains):
            if match.first - previous.end > max_gap:
                break
            if (
                extended := previous.followed_by(match, max_gap)
            ) and extended.covered > best.covered:
                best = extended
        chains.append(best)
    return chains


class _Scanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self.templates = templates
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        words = Words.of(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        if not templates or not words.counts().all():
            raise ValueError("a scan needs templates, each with at least one word")
        self.sizes = words.counts().tolist()
        self.vocabulary, tokens = np.unique(words.hashes(), return_inverse=True)
        self.automaton = SuffixAutomaton(
            [tokens[start:end].tolist() for start, end in pairwise(words.offsets)]
        )
        self.phrase_endings = tokens[words.offsets[1:] - 1][
            [template.phrase for template in templates]
        ]
        self.phrases_at = [
            self._phrases_ending(state, depth)
            for state, depth in enumerate(self.automaton.depth)
        ]

    def _phrases_ending(self, state: int, depth: int) -> list[int]:
        occurrences = self.automaton.places(state, depth, 1)
        return [
            i
            for i, _, length in occurrences
            if self.templates[i].phrase and length == self.sizes[i]
        ]

    def __call__(self, texts: pa.Array) -> Columns:
        words = Words.of(texts, ALPHANUMERIC)
        tokens = (
            pc.index_in(words.hashes(), pa.array(self.vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        matches_by_text = defaultdict(list)
        for text_idx, start, end in self._stretches(tokens, words.offsets):
            for match in self._matches(tokens[start:end].tolist(), start):
                matches_by_text[text_idx].append(match)
        spans = [[] for _ in range(len(texts))]
        continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
        for text_idx, matches in matches_by_text.items():
            spans[text_idx] = [
                self._described(span, words, text_idx, continuation_bytes)
                for span in self._spans(matches)
            ]
        return {"n_words": words.counts(), "license_spans": spans}

    def _stretches(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the runs of in-vocabulary tokens that may contain a match. Other tokens only reset the automaton."""
        in_vocab = np.flatnonzero(tokens >= 0)
        text_indices = owners(offsets)[in_vocab]
        bounds = np.append(
            np.flatnonzero(np.diff(in_vocab + text_indices, prepend=-2) > 1),
            len(in_vocab),
        )
        cumulative_endings = lengths_to_offsets(
            np.isin(tokens[in_vocab], self.phrase_endings)
        )[bounds]
        is_candidate = (np.diff(bounds) >= self.min_match) | (
            np.diff(cumulative_endings) > 0
        )
        first = bounds[:-1][is_candidate]
        last = bounds[1:][is_candidate] - 1
        return zip(
            text_indices[first].tolist(),
            in_vocab[first].tolist(),
            (in_vocab[last] + 1).tolist(),
        )

    def _matches(self, tokens: list[int], start: int) -> Iterator[_Span]:
        """Yield every full phrase match and every right-maximal notice match of at least ``min_match`` words."""
        statistics = [*self.automaton.matching_statistics(tokens), (0, 0)]
        for end, ((state, length), (_, next_length)) in enumerate(
            pairwise(statistics), start + 1
        ):
            for template_idx in self.phrases_at[state]:
                if (size := self.sizes[template_idx]) <= length:
                    yield _Span(end - size, end, template_idx, 0, size, size)
            if length >= max(self.min_match, next_length):
                for template_idx, template_end, size in self.automaton.places(
                    state, length, self.min_match
                ):
                    if not self.templates[template_idx].phrase:
                        yield _Span(
                            end - size,
                            end,
                            template_idx,
                            template_end - size,
                            template_end,
                            size,
                        )

    def _spans(self, matches: Sequence[_Span]) -> list[_Span]:
        """Return the phrase and notice spans of one text, keeping only the best match where notices overlap."""
        spans, by_notice = [], defaultdict(list)
        for match in matches:
            (
                spans
                if self.templates[match.template].phrase
                else by_notice[match.template]
            ).append(match)
        chains = [
            chain
            for group in by_notice.values()
            for chain in _chain_matches(group, self.max_gap)
        ]
        used_positions = set()
        for chain in sorted(
            chains, key=lambda chain: (-chain.covered, -self._coverage(chain), chain)
        ):
            if self._coverage(chain) >= self.min_coverage and used_positions.isdisjoint(
                range(chain.first, chain.end)
            ):
                used_positions.update(range(chain.first, chain.end))
                spans.append(chain)
        return sorted(spans)

    def _coverage(self, span: _Span) -> float:
        return span.covered / self.sizes[span.template]

    def _described(
        self, span: _Span, words: Words, text_idx: int, continuation_bytes: np.ndarray
    ) -> dict:
        byte_offsets = np.array(
            [
                words.text_starts[text_idx],
                words.starts[span.first],
                words.ends[span.end - 1],
            ]
        )
        base_char, first_char, end_char = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        ).tolist()
        template = self.templates[span.template]
        base_word = int(words.offsets[text_idx])
        return {
            "label": template.label,
            "phrase": template.text if template.phrase else None,
            "first_word": span.first - base_word,
            "end_word": span.end - base_word,
            "first_char": first_char - base_char,
            "end_char": end_char - base_char,
            "template_first_word": span.template_first,
            "template_end_word": span.template_end,
            "coverage": self._coverage(span),
        }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and ``license_spans``, the license passages in ``text`` ordered by start position, to ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase is reported
    wherever its words appear consecutively, even inside a notice. A notice is reported where matches of at least
    ``min_match`` words, at most ``max_gap`` words apart, cover ``min_coverage`` of it. Overlapping notices are resolved
    by most matched words, then highest coverage, then earliest position. Each span has a label, a phrase (null for a
    notice), zero-based half-open word and character ranges, the matched range in the template, and its coverage.

    Each row is scanned independently and in full, so duplicate rows are preserved. A null or empty text has no words
    and no spans. Existing ``n_words`` and ``license_spans`` columns are overwritten.
    """
    return annotate(
        docs, _Scanner(templates, min_match, max_gap, min_coverage), _RESULT_SCHEMA
    )
