"""DartMinHash signatures for weighted sets (Christiani, 2020).

Each element defines a region whose width is its weight and whose rank is unbounded. Hashing
generates pseudorandom points ("darts") in that region, identical for every set containing the
element, and assigns each to a signature coordinate. A signature stores the minimum rank per
coordinate, so two sets collide in a coordinate with probability equal to their weighted Jaccard
similarity. For k coordinates, only about the k log k lowest-ranked darts are generated, so a set
of total weight n takes O(n + k log k) time instead of O(n k).
"""

import math

import numpy as np

from riskloom.llm.arrays import draw, expand_counts

EMPTY_RANK = np.iinfo(np.uint64).max

# CDF of the Poisson distribution with mean 1, scaled for sampling with 16 random bits.
_POISSON_THRESHOLDS = np.cumsum(
    [(1 << 16) / math.e / math.factorial(k) for k in range(9)]
)


def expand_weighted_elements(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each element with integer weight w into w unit-weight elements.

    Returns the set ID and hash of each unit. For each element, two sets share as many units as the
    smaller of their weights, so the units' Jaccard similarity equals the sets' weighted Jaccard.
    """
    element_indices, unit_positions = expand_counts(weights)
    return set_ids[element_indices], draw(elements[element_indices], unit_positions)


def compute_minhash_signatures(
    set_ids: np.ndarray, unit_hashes: np.ndarray, num_sets: int, num_hashes: int
) -> np.ndarray:
    """Return one signature row per set, containing the minimum dart rank for each coordinate.

    The signature of an empty set is filled with ``EMPTY_RANK``.
    """
    poisson_lookup = np.searchsorted(_POISSON_THRESHOLDS, np.arange(1 << 16)).astype(
        np.int8
    )
    target_darts = num_hashes * (math.log(num_hashes) + 1)
    rank_steps = np.ceil(
        target_darts / np.bincount(set_ids, minlength=num_sets).clip(1)
    ).astype(np.int64)
    rank_offsets = np.zeros(num_sets, np.int64)
    min_ranks = np.full(num_sets * num_hashes, EMPTY_RANK)
    while len(unit_hashes):
        # A cell spans one unit of weight and one unit of rank, and contains one dart on average.
        unit_indices, ranks = expand_counts(rank_steps[set_ids])
        cell_set_ids = set_ids[unit_indices]
        ranks += rank_offsets[cell_set_ids]
        cell_hashes = draw(unit_hashes[unit_indices], ranks)
        cell_indices, dart_indices = expand_counts(
            poisson_lookup[(cell_hashes >> 48).view(np.int64)]
        )
        dart_hashes = draw(cell_hashes[cell_indices], dart_indices)
        coordinates = ((dart_hashes & 0xFFFFFF) * num_hashes >> 24).view(np.int64)
        dart_ranks = ranks[cell_indices].view(np.uint64) << 40 | dart_hashes >> 24
        np.minimum.at(
            min_ranks, cell_set_ids[cell_indices] * num_hashes + coordinates, dart_ranks
        )

        is_incomplete = (min_ranks.reshape(num_sets, num_hashes) == EMPTY_RANK).any(
            axis=1
        )[set_ids]
        set_ids = set_ids[is_incomplete]
        unit_hashes = unit_hashes[is_incomplete]
        rank_offsets = rank_offsets + rank_steps
        rank_steps = (rank_steps + 1) // 2
    return min_ranks.reshape(num_sets, num_hashes)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one position-dependent hash per LSH band of consecutive signature coordinates."""
    positional_hashes = draw(signatures, np.arange(signatures.shape[1]))
    return (
        positional_hashes.reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
