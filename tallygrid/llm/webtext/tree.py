"""A binary decision tree (CART) that is small enough to travel with every task."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``threshold`` go to ``low``, the others to ``high``."""

    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Split by Gini impurity, and merge splits whose two sides come to the same verdict."""
    count, positives = len(labels), int(labels.sum())
    majority = 2 * positives > count
    if not max_depth or positives in (0, count) or count < 2 * min_leaf:
        return majority
    order = features.argsort(axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    low_count = np.arange(1, count)[:, None]
    low_positives = labels[order].cumsum(axis=0)[:-1]
    high_count = count - low_count
    high_positives = positives - low_positives
    impurity = positives - low_positives**2 / low_count - high_positives**2 / high_count
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(low_count, high_count) < min_leaf)
    ] = np.inf
    feature, cut = divmod(int(impurity.T.argmin()), count - 1)
    if impurity[cut, feature] == np.inf:
        return majority
    threshold = float(values[cut : cut + 2, feature].mean())
    is_low = features[:, feature] <= threshold
    low = fit_tree(features[is_low], labels[is_low], max_depth - 1, min_leaf)
    high = fit_tree(features[~is_low], labels[~is_low], max_depth - 1, min_leaf)
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, row: Sequence[float]) -> bool:
    """The verdict on one row of features."""
    while isinstance(tree, Split):
        tree = tree.low if row[tree.feature] <= tree.threshold else tree.high
    return tree


def format_tree(tree: Tree, names: Sequence[str], indent: str = "") -> str:
    """The tree as nested conditions, for reading."""
    if not isinstance(tree, Split):
        return f"{indent}{tree}\n"
    low, high = (
        format_tree(side, names, indent + "  ") for side in (tree.low, tree.high)
    )
    return f"{indent}if {names[tree.feature]} <= {tree.threshold:.3g}\n{low}{indent}else\n{high}"
