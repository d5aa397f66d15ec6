"""DartMinHash (Christiani, 2020): MinHash signatures for sparse weighted sets.

Each element's hash seeds a unit-rate Poisson process of points (the paper's "darts") in the
(weight, rank) quarter-plane. A dart hits a set if its weight is below that element's weight in the
set. Each dart hashes to one signature coordinate, which stores the minimum rank of the darts that
hit the set. The probability that two sets match in a coordinate equals their weighted Jaccard
similarity. The cost is O(elements + k log k) for k coordinates, instead of O(elements * k).
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np

_ELEMENT_BATCH_SIZE = 1 << 16
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))
_POISSON_THRESHOLDS = np.array(
    [int(probability * 2**64) for probability in _POISSON_CDF], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class WeightedSet(NamedTuple):
    """Distinct unsigned 64-bit hashes in ascending order, and their positive weights."""

    elements: np.ndarray
    weights: np.ndarray

    def jaccard(self, other: "WeightedSet") -> float:
        """Return the weighted Jaccard similarity, sum(min weights) / sum(max weights), or 0 if both sets are empty."""
        _, self_idx, other_idx = np.intersect1d(
            self.elements, other.elements, assume_unique=True, return_indices=True
        )
        intersection = np.minimum(
            self.weights[self_idx], other.weights[other_idx]
        ).sum()
        return float(
            intersection
            and intersection / (self.weights.sum() + other.weights.sum() - intersection)
        )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def compute_signatures(sets: Sequence[WeightedSet], num_hashes: int) -> np.ndarray:
    """Return the minimum dart rank per set and coordinate, or infinity for an empty set. A rank identifies its dart."""
    set_idx = np.repeat(
        np.arange(len(sets)), [len(weighted_set.elements) for weighted_set in sets]
    )
    elements, weights = (np.concatenate(column) for column in zip(*sets, strict=True))
    total_weights = np.bincount(set_idx, weights, len(sets))
    min_ranks = np.full((len(sets), num_hashes), np.inf)
    # This many darts fill every coordinate for most sets. Retry the rest with double the rank limit until filled.
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(set_idx):
        for start in range(0, len(set_idx), _ELEMENT_BATCH_SIZE):
            batch = slice(start, start + _ELEMENT_BATCH_SIZE)
            for idx, coordinate, rank in _generate_darts(
                elements[batch],
                weights[batch],
                num_darts / total_weights[set_idx[batch]],
                num_hashes,
            ):
                np.minimum.at(
                    min_ranks.reshape(-1),
                    set_idx[batch][idx] * num_hashes + coordinate,
                    rank,
                )
        unfilled = np.isinf(min_ranks).any(axis=1)[set_idx]
        set_idx = set_idx[unfilled]
        elements = elements[unfilled]
        weights = weights[unfilled]
        num_darts = 2 * num_darts
    return min_ranks


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray, num_hashes: int
) -> Iterator[tuple]:
    """Yield all darts below each element's weight and rank limit, as (element index, coordinate, rank) arrays.

    Both axes are split at 0, 1, 3, 7, ... into regions, and each region into unit-area cells. Cells
    are narrow at high ranks and short at high weights, so few sampled darts are rejected.
    """
    for weight_level in count():
        active_idx = np.flatnonzero(weights > 2**weight_level - 1)
        if not len(active_idx):
            return
        for rank_level in count():
            active_idx = active_idx[rank_limits[active_idx] > 2**rank_level - 1]
            if not len(active_idx):
                break
            cell_height = 2.0 ** (rank_level - weight_level)
            # Extent of each element within the region, measured in cells.
            x_limit = np.minimum(
                (weights[active_idx] - (2**weight_level - 1)) * cell_height,
                2**rank_level,
            )
            y_limit = np.minimum(
                (rank_limits[active_idx] - (2**rank_level - 1)) / cell_height,
                2**weight_level,
            )
            region_seeds = elements[active_idx] ^ mix_hash64(
                np.array([weight_level << 16 | rank_level], np.uint64) + _GOLDEN
            )
            idx, x, y, bits = _sample_region_darts(
                region_seeds,
                np.ceil(x_limit).astype(np.int64),
                np.ceil(y_limit).astype(np.int64),
            )
            hits = np.flatnonzero((x < x_limit[idx]) & (y < y_limit[idx]))
            yield active_idx[idx[hits]], bits[
                hits
            ] * num_hashes >> 32, 2**rank_level - 1 + y[hits] * cell_height


def _sample_region_darts(
    region_seeds: np.ndarray, num_columns: np.ndarray, num_rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sample a Poisson number of darts per cell in the leading columns and rows of each region.

    Return arrays of region index, x, y and 32 unused hash bits, with one entry per dart.
    """
    region_idx, cell_offset = _expand_counts(num_columns * num_rows)
    row, column = np.divmod(cell_offset, num_columns[region_idx])
    cell_hash = mix_hash64(
        region_seeds[region_idx]
        + row.view(np.uint64) * _FIRST
        + column.view(np.uint64) * _SECOND
    )
    cell_idx, dart_offset = _expand_counts(
        np.searchsorted(_POISSON_THRESHOLDS, cell_hash)
    )
    y_hash = mix_hash64(
        cell_hash[cell_idx] + (dart_offset + 1).view(np.uint64) * _GOLDEN
    )
    x_hash = mix_hash64(y_hash).view(np.int64)
    x = column[cell_idx] + (x_hash >> 32 & 0xFFFFFFFF) * 2.0**-32
    y = row[cell_idx] + (y_hash >> np.uint64(11)).view(np.int64) * 2.0**-53
    return region_idx[cell_idx], x, y, x_hash & 0xFFFFFFFF


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, and the zero-based offset of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
