"""Sparse logistic regression for a sample that fits in memory."""

from collections.abc import Sequence

import numpy as np

# Row indices and values of a feature's non-zero entries.
SparseFeature = tuple[np.ndarray, np.ndarray]

_L2_PENALTY = 0.05
_MAX_SWEEPS = 40
_SWEEPS_PER_FULL_SWEEP = 8


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: Sequence[SparseFeature],
    l1_penalties: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the rows selected by ``train_mask``, using coordinate descent with a per-feature L1 penalty.

    An infinite penalty excludes a feature. Returns the weights and the predicted probabilities for all rows.
    """
    weights = np.zeros(len(features))
    margins = np.zeros(len(labels))
    labels = np.where(train_mask, labels, 0.0)
    train_mask = train_mask.astype(float)
    residuals = train_mask * (0.5 - labels)
    for sweep in range(_MAX_SWEEPS):
        # Most weights stay at zero, so only the active set is updated between periodic full sweeps.
        is_full_sweep = sweep % _SWEEPS_PER_FULL_SWEEP == 2
        for j in np.flatnonzero(
            np.isfinite(l1_penalties)
            if is_full_sweep
            else (weights != 0) | (l1_penalties == 0)
        ):
            rows, values = features[j]
            gradient = (residuals.take(rows) * values).sum() + _L2_PENALTY * weights[j]
            if not weights[j] and abs(gradient) <= l1_penalties[j]:
                continue
            probs = sigmoid(margins[rows])
            masked_values = train_mask[rows] * values
            hessian = (masked_values * values * probs * (1 - probs)).sum() + _L2_PENALTY
            newton_weight = weights[j] - gradient / hessian
            thresholded_weight = np.sign(newton_weight) * max(
                abs(newton_weight) - l1_penalties[j] / hessian, 0
            )
            if step := min(max(thresholded_weight - weights[j], -1), 1):
                weights[j] += step
                margins[rows] += step * values
                residuals[rows] = train_mask[rows] * (
                    sigmoid(margins[rows]) - labels[rows]
                )
    return weights, sigmoid(margins)
