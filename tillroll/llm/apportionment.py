"""Weighted allocation of a total: capped fractional shares, and integer seats by the Sainte-Laguë method."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(caps[i], total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """Allocate each seat to the highest quotient ``votes / (2 * allocated + 1)``, breaking ties by lowest index.

    Increasing ``seats`` never reduces a party's allocation. Guaranteed seats are allocated up front, so the running
    time depends only on the number of parties.
    """
    if not seats:
        return [0] * len(votes)
    min_seats_per_vote = max(seats - len(votes), 0) / sum(votes)
    allocated = [max(int(vote * min_seats_per_vote) - 1, 0) for vote in votes]
    quotients = [
        (-vote / (2 * allocated[party] + 1), party) for party, vote in enumerate(votes)
    ]
    heapq.heapify(quotients)
    for _ in range(seats - sum(allocated)):
        party = quotients[0][1]
        allocated[party] += 1
        heapq.heapreplace(
            quotients, (-votes[party] / (2 * allocated[party] + 1), party)
        )
    return allocated
