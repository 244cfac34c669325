"""Build a bin-packing plan from a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The Gilmore-Gomory configuration
linear program (LP) minimizes the total number of sequences while covering the demand for every
length. Its size depends only on the capacity, not on the number of documents.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np

from tallygrid.llm.packing.knapsack import find_best_configurations

# (length, count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# A price decays by this fraction as its demand is covered once. A configuration stays eligible
# while its value is within this fraction of the best.
_EPSILON = 0.02
# Long pieces are harder to place, so they start at a higher price per token: slightly higher on the
# first pass, and much higher if a second pass is needed.
_INITIAL_PRICE_EXPONENTS = (1.05, 1.3)
_LEARNING_RATE = 0.3
_MAX_PASSES, _PATIENCE = 16, 4
_GAP_TOLERANCE = 1e-4
_ZERO_TOLERANCE = 1e-6


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return integer configuration counts that pack exactly ``demand[n]`` pieces of length ``n``.

    The capacity is the last index of ``demand``. The LP solution is rounded down, then rounded up
    where the fractional part is at least 0.5 and enough pieces remain. The residual demand, at most
    one sequence's worth per length, is packed into free space by best fit. Anything that does not
    fit is solved and rounded again.
    """
    remaining = demand.astype(np.int64)
    plan = Counter()

    def allocate(config: Configuration, requested: int) -> int:
        count = min(
            requested, *(int(remaining[length]) // copies for length, copies in config)
        )
        for length, copies in config:
            remaining[length] -= count * copies
        plan[config] += count
        return count

    while remaining.any():
        solution = solve_relaxation(remaining)
        allocated = sum(
            allocate(c, math.floor(x + _ZERO_TOLERANCE)) for c, x in solution.items()
        )
        for config in sorted(
            solution, key=lambda c: -((solution[c] + _ZERO_TOLERANCE) % 1)
        ):
            if (solution[config] + _ZERO_TOLERANCE) % 1 >= 0.5 or not allocated:
                allocated += allocate(config, 1)
        _fill_best_fit(plan, remaining)
    return +plan


def solve_relaxation(demand: np.ndarray) -> Counter[Configuration]:
    """Approximately solve the LP relaxation using multiplicative weights.

    Each length has a price (its weight). A pass covers the demand once with the highest-value
    configurations. At the optimum all configurations in use have equal value, so lengths packed in
    low-value ones get a higher price and are placed earlier in the next pass. Returns the best
    fractional solution once it is close to :func:`lower_bound`, progress stalls or the pass limit
    is reached.
    """
    initial_prices = [
        np.linspace(0, 1, len(demand)) ** power for power in _INITIAL_PRICE_EXPONENTS
    ]
    target = lower_bound(demand) * (1 + _GAP_TOLERANCE) + 0.25
    history = []
    prices = None
    while len(history) < _MAX_PASSES:
        prices = (
            initial_prices.pop(0)
            if initial_prices
            else _update_prices(prices, history[-1], demand)
        )
        history.append(_cover_once(demand, prices))
        totals = [solution.total() for solution in history]
        if totals[-1] <= target or np.argmin(totals) < len(history) - _PATIENCE:
            break
    return min(history, key=Counter.total)


def lower_bound(demand: np.ndarray) -> int:
    """Compute a lower bound on the number of sequences required (Martello and Toth, 1990).

    For any ``k``, pieces shorter than ``k`` can be ignored. A piece that leaves fewer than ``k``
    tokens free then counts as a full sequence.
    """
    capacity = len(demand) - 1
    tokens = np.cumsum(demand * np.arange(capacity + 1))
    pieces = np.cumsum(demand)
    k = np.arange(1, (capacity + 1) // 2 + 1)
    occupied = (
        tokens[capacity - k]
        - tokens[k - 1]
        + capacity * (pieces[-1] - pieces[capacity - k])
    )
    return -(-int(occupied.max()) // capacity)


def _fill_best_fit(plan: Counter[Configuration], remaining: np.ndarray) -> None:
    """Pack remaining pieces into planned sequences in place, using best-fit decreasing."""
    capacity = len(remaining) - 1
    by_slack = defaultdict(list)
    for config in +plan:
        by_slack[capacity - sum(map(math.prod, config))].append(config)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        while remaining[length] and (
            slacks := [s for s in by_slack if s >= length and by_slack[s]]
        ):
            best_fit = by_slack[min(slacks)][-1]
            count = min(plan[best_fit], int(remaining[length]))
            if count == plan[best_fit]:
                by_slack[min(slacks)].pop()
            new_config = _as_configuration(*zip(*best_fit, (length, 1)))
            plan.update({best_fit: -count, new_config: count})
            by_slack[min(slacks) - length].append(new_config)
            remaining[length] -= count


def _update_prices(
    prices: np.ndarray, solution: Counter[Configuration], demand: np.ndarray
) -> np.ndarray:
    """Scale each price by a power of its cost-to-price ratio, with cost in sequences per piece."""
    cost_ratio = np.zeros(len(demand))
    for config, amount in solution.items():
        for length, count in config:
            cost_ratio[length] += (
                amount * count / demand[length] / _total_price(config, prices)
            )
    return prices * cost_ratio.clip(0.8, 1.25) ** _LEARNING_RATE


def _cover_once(
    demand: np.ndarray, initial_prices: np.ndarray
) -> Counter[Configuration]:
    """Run one Garg-Könemann-style covering pass, reusing each pricing result for many steps."""
    uncovered = demand.astype(float).tolist()
    prices = initial_prices.tolist()
    solution = Counter()
    while any(uncovered):
        price_array = np.array(prices)
        supply = np.where(uncovered, demand, 0)
        lengths, counts = find_best_configurations(supply, price_array, len(demand) - 1)
        values = (price_array[lengths] * counts).sum(axis=1)
        threshold = values.max() * (1 - _EPSILON)
        best = np.argsort(-values, kind="stable")[
            : np.count_nonzero(values >= threshold)
        ]
        for config_lengths, config_counts in zip(
            lengths[best].tolist(), counts[best].tolist()
        ):
            if not all(uncovered[length] for length in config_lengths if length):
                continue
            config = _as_configuration(config_lengths, config_counts)
            if _total_price(config, prices) < threshold:
                continue
            step = min(uncovered[length] / count for length, count in config)
            solution[config] += step
            for length, count in config:
                remaining = uncovered[length] - step * count
                uncovered[length] = remaining if remaining > _ZERO_TOLERANCE else 0.0
                prices[length] *= (1 - _EPSILON) ** (step * count / demand[length])
    return solution


def _as_configuration(lengths: Sequence[int], counts: Sequence[int]) -> Configuration:
    counts_by_length = Counter()
    for length, count in zip(lengths, counts):
        counts_by_length[length] += count
    return tuple(sorted((+counts_by_length).items(), reverse=True))


def _total_price(config: Configuration, prices: np.ndarray | list[float]) -> float:
    return sum(prices[length] * count for length, count in config)
