"""Allocate a budget across sources, first as exact fractions and then as whole blocks."""

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list:
    """Allocate ``budget`` by weight, redistributing any excess over a cap proportionally."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight > 0)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]), budget * weights[source] / remaining_weight
        )
        budget -= shares[source]
        remaining_weight -= weights[source]
    return shares


def sainte_lague(
    seats: int, votes: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Allocate each seat to the highest quotient ``votes / (2 * allocated + 1)``, up to the caps.

    Ties go to the lower party index. Increasing ``seats`` never reduces a party's allocation.
    """
    # Rounding the shares of a slightly smaller total awards all quotients above a cutoff at once.
    seats_per_vote = max(0, seats - len(votes)) / Fraction(sum(votes) or 1)
    allocated = [
        min(cap, int(vote * seats_per_vote + Fraction(1, 2)))
        for vote, cap in zip(votes, caps)
    ]

    def heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * allocated[party] + 1), party

    heap = sorted(heap_entry(party) for party, vote in enumerate(votes) if vote > 0)
    seats -= sum(allocated)
    while seats and heap:
        _, party = heapq.heappop(heap)
        if allocated[party] < caps[party]:
            allocated[party] += 1
            seats -= 1
            heapq.heappush(heap, heap_entry(party))
    return allocated
