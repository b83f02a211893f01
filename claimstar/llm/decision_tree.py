"""A binary decision tree classifier for small datasets that tasks can evaluate without the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows to ``low`` if ``feature`` is at most ``threshold``, otherwise to ``high``."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def predict_row(tree: Split | bool, row: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.low if row[tree.feature] <= tree.threshold else tree.high
    return tree


def fit_tree(
    rows: np.ndarray, labels: np.ndarray, depth: int, leaf_size: int
) -> Split | bool:
    """Fit a tree greedily by Gini impurity. Ties go to the first feature; tied or empty leaves predict False.

    To avoid overfitting to single outliers, a subtree is pruned unless its gain in correct rows exceeds its split count.
    """
    num_rows = len(labels)
    num_positives = int(labels.sum())
    majority_label = 2 * num_positives > num_rows
    if depth == 0 or num_positives in (0, num_rows):
        return majority_label

    sort_order = np.argsort(rows.T, axis=1, kind="stable")
    sorted_values = np.take_along_axis(rows.T, sort_order, axis=1)
    low_counts = np.arange(1, num_rows)
    low_positives = np.cumsum(labels[sort_order], axis=1)[:, :-1]
    high_counts = num_rows - low_counts
    high_positives = num_positives - low_positives
    impurity = low_positives * (1 - low_positives / low_counts) + high_positives * (
        1 - high_positives / high_counts
    )
    impurity[
        (sorted_values[:, 1:] == sorted_values[:, :-1])
        | (np.minimum(low_counts, high_counts) < leaf_size)
    ] = np.inf
    feature, split_idx = np.unravel_index(impurity.argmin(), impurity.shape)
    if np.isinf(impurity[feature, split_idx]):
        return majority_label

    threshold = float(sorted_values[feature, split_idx : split_idx + 2].mean())
    low_mask = rows[:, feature] <= threshold
    subtrees = [
        fit_tree(rows[mask], labels[mask], depth - 1, leaf_size)
        for mask in (low_mask, ~low_mask)
    ]
    tree = Split(int(feature), threshold, *subtrees)
    num_correct = sum(
        predict_row(tree, row) == label
        for row, label in zip(rows.tolist(), labels.tolist(), strict=True)
    )
    return (
        tree
        if num_correct - max(num_positives, num_rows - num_positives)
        > _count_splits(tree)
        else majority_label
    )


def fit_tree_by_category(
    rows: np.ndarray, labels: np.ndarray, feature: int, depth: int, leaf_size: int
) -> Split | bool:
    """Fit one subtree per value of a low-cardinality ``feature``, so rules never apply across categories."""
    categories = np.unique(rows[:, feature])
    if len(categories) < 2:
        return fit_tree(rows, labels, depth, leaf_size)
    low_mask = rows[:, feature] == categories[0]
    subtrees = (
        fit_tree_by_category(rows[mask], labels[mask], feature, depth, leaf_size)
        for mask in (low_mask, ~low_mask)
    )
    return Split(feature, float(categories[:2].mean()), *subtrees)


def _count_splits(tree: Split | bool) -> int:
    return (
        0
        if isinstance(tree, bool)
        else 1 + _count_splits(tree.low) + _count_splits(tree.high)
    )
