"""Generalised suffix automaton: a compact index of all substrings of several token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings that share a set of end positions.

    For each state, ``depth`` is the length of its longest substring, ``link`` is its suffix link, and ``ends`` lists
    its end positions as (sequence index, exclusive end offset).
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.depth = [-1], [0]
        prefixes = []
        for sequence_idx, sequence in enumerate(sequences):
            state = ROOT
            for length, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_idx, length)))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, position in prefixes:
            while state != ROOT:
                self.ends[state].append(position)
                state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.depth[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def places(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (sequence, end, length) wherever at least the last ``min_length`` tokens of a match occur."""
        seen = set()
        while state != ROOT and length >= min_length:
            yield from (
                (*position, length)
                for position in self.ends[state]
                if position not in seen
            )
            seen.update(self.ends[state])
            state = self.link[state]
            length = self.depth[state]

    def _new_state(self, depth: int, transitions: dict[int, int], link: int) -> int:
        self.depth.append(depth)
        self.moves.append(transitions)
        self.link.append(link)
        return len(self.depth) - 1

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._successor(last, token)
        state = self._new_state(self.depth[last] + 1, {}, ROOT)
        ancestor = last
        while ancestor >= 0 and token not in self.moves[ancestor]:
            self.moves[ancestor][token] = state
            ancestor = self.link[ancestor]
        if ancestor >= 0:
            self.link[state] = self._successor(ancestor, token)
        return state

    def _successor(self, state: int, token: int) -> int:
        """Return the state one ``token`` deeper than ``state``, cloning the transition's target if it is too deep."""
        target = self.moves[state][token]
        if self.depth[target] == self.depth[state] + 1:
            return target
        self.link[target] = clone = self._new_state(
            self.depth[state] + 1, dict(self.moves[target]), self.link[target]
        )
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone
