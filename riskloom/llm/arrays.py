"""NumPy helpers shared by the UDFs."""

import numpy as np

# 2^64 divided by the golden ratio: an odd increment that spreads consecutive integers far apart.
GOLDEN_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def draw(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the corresponding index of each seed's pseudorandom stream."""
    return mix64(seeds + (indices + 1).astype(np.uint64) * GOLDEN_STEP)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand group sizes into a group ID for each item."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group ID and position within its group."""
    group_ids = counts_to_group_ids(counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]
