"""Good-Turing discounts as in Katz (1987)."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5


@dataclass(frozen=True)
class Discounts:
    """Discount amounts: ``losses[r]`` is subtracted from count ``r`` to cover unseen n-grams."""

    losses: tuple[float, ...]

    @classmethod
    def estimate(cls, counts_of_counts: Mapping[int, int]) -> "Discounts":
        """Estimate discounts from the number of n-grams observed with each count.

        Small or very repetitive corpora can make Katz's ratio undefined or put it outside (0, 1).
        The affected counts fall back to an absolute discount of 0.5.
        """
        n = [counts_of_counts.get(r, 0) for r in range(MAX_DISCOUNTED_COUNT + 2)]
        correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1] if n[1] else 1.0
        losses = [0.0] * len(n)
        for r in range(1, MAX_DISCOUNTED_COUNT + 1):
            ratio = 0.0
            if n[r] and correction < 1:
                ratio = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (
                    1 - correction
                )
            losses[r] = r * (1 - ratio) if 0 < ratio < 1 else 0.5
        return cls(tuple(losses))

    def loss(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count."""
        return np.take(self.losses, counts, mode="clip")
