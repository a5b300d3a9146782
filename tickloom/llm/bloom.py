"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count is quantised to a level on a logarithmic scale, and its key is inserted once for each level
up to that one. A lookup probes successive levels until the first miss. The level is never
underestimated, and the probability of an overestimate decays geometrically with its size. All bits
of a probe lie in one 64-bit block, so each probe costs a single memory access.
"""

import math

import numpy as np

from tickloom.llm.arrays import splitmix64_mix

_BITS_PER_PROBE = 5
_KEY_BATCH_SIZE = 2**16


def level_lower_bounds(base: float) -> np.ndarray:
    """Return each level's minimum count, starting at 0: steps of 1, then factors of ``base``."""
    if base < 1.01:
        raise ValueError("base must be 1.01 or more")
    lower_bounds = [0]
    while lower_bounds[-1] < 2**50:
        lower_bounds.append(
            max(lower_bounds[-1] + 1, math.ceil(lower_bounds[-1] * base))
        )
    return np.array(lower_bounds)


def level_midpoints(lower_bounds: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, in ascending order."""
    return (lower_bounds[:-1] + lower_bounds[1:] - 1) / 2


def _probe(
    keys: np.ndarray, level: int, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64_mix(keys.astype(np.uint64) | np.uint64(level << 32))
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * _BITS_PER_PROBE, 6):
        masks |= np.uint64(1) << ((hashes >> shift) & 63)
    return ((hashes >> 32) * num_blocks >> 32).view(np.int64), masks


def build_filter(
    keys: np.ndarray, counts: np.ndarray, lower_bounds: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter from the counts of distinct 32-bit keys and return its 64-bit blocks."""
    levels = np.searchsorted(lower_bounds, counts, side="right") - 1
    blocks = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            np.bitwise_or.at(
                blocks,
                *_probe(keys[start : start + _KEY_BATCH_SIZE], level, len(blocks))
            )
    return blocks


def estimate_counts(
    blocks: np.ndarray, keys: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Estimate each key's count as the midpoint of the last level before its first miss."""
    levels = np.zeros(len(keys), np.intp)
    active_indices = np.arange(len(keys))
    for level in range(1, len(lower_bounds) - 1):
        block_indices, masks = _probe(keys[active_indices], level, len(blocks))
        active_indices = active_indices[blocks[block_indices] & masks == masks]
        if len(active_indices) == 0:
            break
        levels[active_indices] = level
    return level_midpoints(lower_bounds)[levels]
