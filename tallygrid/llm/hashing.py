"""Deterministic, vectorized 64-bit hashing."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a uint64 hash for each row of the integer columns. Column order affects the hash."""
    state = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        state += column.astype(np.uint64, copy=False)
        state += _GAMMA
        state ^= state >> np.uint64(30)
        state *= _MIX_MULTIPLIER_1
        state ^= state >> np.uint64(27)
        state *= _MIX_MULTIPLIER_2
        state ^= state >> np.uint64(31)
    return state
