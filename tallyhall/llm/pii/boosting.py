"""Gradient-boosted trees for binary classification, with Platt scaling to calibrate their margins.

The trees are oblivious: all nodes at a level share the same split, so the outcomes form the bits of the leaf index.
"""

from dataclasses import dataclass

import numpy as np

from tallyhall.llm.arrays import sigmoid

BINS = 32
LEAF_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's per-level split ``features``, thresholds (``cuts``) and leaf values."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss, using histogram-based split finding."""
        edges = np.quantile(rows, np.arange(BINS) / BINS, axis=0, method="lower").T
        edges = [np.unique(column) for column in edges]
        binned = [
            np.searchsorted(thresholds, column)
            for thresholds, column in zip(edges, rows.T)
        ]
        model = cls(
            np.zeros((trees, depth), int),
            np.zeros((trees, depth), rows.dtype),
            np.zeros((trees, 1 << depth)),
        )
        margins = np.zeros(len(rows))
        for tree in range(trees):
            probs = sigmoid(margins)
            residual, hessian = labels - probs, probs * (1 - probs)
            leaf = np.zeros(len(rows), int)
            for level in range(depth):
                gains = [
                    _compute_split_gains(leaf, 1 << level, *column, residual, hessian)
                    for column in zip(binned, map(len, edges))
                ]
                feature = int(np.argmax([gain.max() for gain in gains]))
                model.features[tree, level], model.cuts[tree, level] = (
                    feature,
                    edges[feature][gains[feature].argmax()],
                )
                leaf |= (rows[:, feature] > model.cuts[tree, level]).astype(
                    int
                ) << level
            residual_sum, hessian_sum = (
                np.bincount(leaf, values, 1 << depth) for values in (residual, hessian)
            )
            model.leaves[tree] = (
                learning_rate * residual_sum / (hessian_sum + LEAF_REGULARIZATION)
            )
            margins += model.leaves[tree, leaf]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class for each row."""
        bits = 1 << np.arange(self.features.shape[1])
        trees = zip(self.features, self.cuts, self.leaves)
        return sum(
            leaves[(rows[:, features] > thresholds) @ bits]
            for features, thresholds, leaves in trees
        )


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, steps: int = 200
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds, using held-out rows."""
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # The second derivative of the loss is at most 1/4, so steps scaled by that bound cannot overshoot.
    preconditioner = np.linalg.pinv(inputs.T @ inputs / 4)
    coefficients = np.array([1.0, 0.0])
    for _ in range(steps):
        coefficients += preconditioner @ (
            inputs.T @ (targets - sigmoid(inputs @ coefficients))
        )
    return float(coefficients[0]), float(coefficients[1])


def _compute_split_gains(
    leaf: np.ndarray,
    num_leaves: int,
    bins: np.ndarray,
    num_edges: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> np.ndarray:
    """Return the split gain for each threshold of one feature, summed over all current leaves."""
    cell = leaf * (num_edges + 1) + bins
    residual_sum, hessian_sum = (
        np.bincount(cell, x, num_leaves * (num_edges + 1))
        .reshape(num_leaves, -1)
        .cumsum(axis=1)
        for x in (residual, hessian)
    )
    left_gain = residual_sum**2 / (hessian_sum + LEAF_REGULARIZATION)
    right_gain = (residual_sum[:, -1:] - residual_sum) ** 2 / (
        hessian_sum[:, -1:] - hessian_sum + LEAF_REGULARIZATION
    )
    return (left_gain + right_gain).sum(axis=0)[:-1]
