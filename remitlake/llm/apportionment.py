"""Quota allocation for data mixtures, computed from one value per source."""

import heapq
from collections.abc import Sequence
from itertools import pairwise


def allocate_capped_shares(
    budget: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Split a budget by weight, redistributing any excess over a cap to the other shares by weight."""
    shares = [0.0] * len(weights)
    active_indices = [index for index, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights)
    for index in sorted(active_indices, key=lambda index: caps[index] / weights[index]):
        shares[index] = float(
            min(
                caps[index],
                budget * weights[index] / max(remaining_weight, weights[index]),
            )
        )
        budget -= shares[index]
        remaining_weight -= weights[index]
    return shares


def allocate_sainte_lague(
    weights: Sequence[float], seats: int, limits: Sequence[int]
) -> list[int]:
    """Allocate `seats` units across sources with the Sainte-Laguë method.

    Each unit goes to the source with the highest quotient `weight / (2 * units allocated + 1)`.
    Ties go to the lowest index, and sources at their limit are skipped. Each source starts from a
    lower bound on its allocation, so the work does not grow with `seats`.
    """
    total_weight = sum(weights)
    base_seats = max(0, seats - len(weights))
    counts = [
        min(limit, int(weight / total_weight * base_seats)) if weight else 0
        for weight, limit in zip(weights, limits, strict=True)
    ]
    quotients = [
        (-weight / (2 * counts[source] + 1), source)
        for source, weight in enumerate(weights)
        if weight
    ]
    heapq.heapify(quotients)
    remaining = seats - sum(counts)
    while remaining and quotients:
        _, source = heapq.heappop(quotients)
        if counts[source] < limits[source]:
            counts[source] += 1
            remaining -= 1
            heapq.heappush(
                quotients, (-weights[source] / (2 * counts[source] + 1), source)
            )
    return counts


def compute_shard_quotas(
    weights: Sequence[float], seats: int, limits: Sequence[int], shards: int
) -> list[list[int]]:
    """Return each source's quota per shard, splitting the `seats` units evenly into shards in allocation order.

    A source's allocation never decreases as `seats` grows, so every shard is close to proportional
    and rounding errors cancel across shards instead of accumulating.
    """
    cumulative = [
        allocate_sainte_lague(weights, seats * shard // shards, limits)
        for shard in range(shards + 1)
    ]
    return [
        [end - start for start, end in pairwise(counts)]
        for counts in zip(*cumulative, strict=True)
    ]
