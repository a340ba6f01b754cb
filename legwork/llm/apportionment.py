"""Weighted proportional allocation with a cap on each share."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[Fraction]:
    """Allocate exact shares by weight, redistributing any excess over a cap proportionally.

    The shares sum to less than `total` only if every party with a positive weight is at its cap.
    """
    shares = [Fraction(0)] * len(weights)
    positive_weights = {
        party: Fraction(weight) for party, weight in enumerate(weights) if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for party in sorted(
        positive_weights,
        key=lambda party: Fraction(caps[party]) / positive_weights[party],
    ):
        shares[party] = min(
            Fraction(caps[party]),
            remaining * positive_weights[party] / remaining_weight,
        )
        remaining = remaining - shares[party]
        remaining_weight = remaining_weight - positive_weights[party]
    return shares


def allocate_sainte_lague(
    seats: int, votes: Sequence[float], caps: Sequence[int]
) -> list[int]:
    """Allocate seats by the Sainte-Laguë method, subject to per-party caps.

    Each seat goes to the party below its cap with the highest `votes / (2 * allocated seats + 1)`.
    Ties go to the lowest index. Guaranteed seats are allocated up front, so the running time
    depends on the number of parties and not on the number of seats.
    """
    # Rounding adds at most half a seat per party, so these never exceed the final result.
    guaranteed_shares = allocate_capped_shares(max(seats - len(votes), 0), votes, caps)
    allocated = [math.floor(share) for share in guaranteed_shares]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = [
        make_heap_entry(p)
        for p in range(len(votes))
        if votes[p] > 0 and allocated[p] < caps[p]
    ]
    heapq.heapify(heap)
    for _ in range(seats - sum(allocated)):
        if not heap:
            break
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated
