"""Solve the knapsack pricing subproblem for a single sequence using dynamic programming."""

import numpy as np


def find_best_configurations(
    supply: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each available length, find the highest-value configuration with that maximum length.

    ``supply`` and ``prices`` are indexed by length. Each configuration is returned as a zero-padded
    row of lengths and a matching row of counts. The best one solves the bounded knapsack problem;
    the others add no extra cost because the DP table is built in ascending length order.
    """
    lengths = np.flatnonzero(supply)
    # Binary decomposition: bundles of 1, 2, 4, ... pieces can form any available count. A length's
    # last bundle is a single piece, so the preceding DP row covers all that can be packed with it.
    bundles, start_rows = [(0, 0)], []
    for length, available in zip(lengths.tolist(), supply[lengths].tolist()):
        remaining = min(available, capacity // length) - 1
        size = 1
        while remaining > 0:
            bundles.append((length, min(size, remaining)))
            remaining, size = remaining - size, size * 2
        start_rows.append(len(bundles) - 1)
        if 2 * length < capacity:
            bundles.append((length, 1))

    # last_bundle[i, c]: the last bundle in the best packing of capacity c from the first i bundles.
    dp = np.zeros(capacity + 1)
    last_bundle = np.zeros(
        (len(bundles), capacity + 1), np.min_scalar_type(len(bundles))
    )
    for i, (length, count) in enumerate(bundles[1:], 1):
        last_bundle[i] = last_bundle[i - 1]
        # A piece at least this long is always added, so larger capacities are never queried.
        size, stop = length * count, capacity - length + 1
        with_bundle = dp[: stop - size] + prices[length] * count
        np.putmask(last_bundle[i, size:stop], with_bundle > dp[size:stop], i)
        np.maximum(dp[size:stop], with_bundle, out=dp[size:stop])

    bundle_lengths, bundle_counts = np.array(bundles).T
    row = np.array(start_rows)
    space = capacity - lengths
    steps = []
    while (idx := last_bundle[row, space].astype(np.int64)).any():
        steps.append(idx)
        row = np.maximum(idx - 1, 0)
        space = space - bundle_lengths[idx] * bundle_counts[idx]
    idx = np.array(steps, np.int64).reshape(-1, len(lengths)).T
    piece_lengths = np.column_stack([lengths, bundle_lengths[idx]])
    return piece_lengths, np.column_stack([np.ones_like(lengths), bundle_counts[idx]])
