"""Sigmoid, Platt scaling and sparse logistic regression, shared by the classifiers."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_platt(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the coefficients stay finite when the classes are separable.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Use a global upper bound on the Hessian, so no step can overshoot.
    inv_hessian_bound = np.linalg.pinv(inputs.T @ inputs / 4)
    coefs = np.zeros(2)
    for _ in range(1000):
        coefs += inv_hessian_bound @ (inputs.T @ (targets - sigmoid(inputs @ coefs)))
    return float(coefs[0]), float(coefs[1])


def fit_sparse_logistic(
    rows_by_feature: Sequence[np.ndarray],
    targets: np.ndarray,
    l1_penalty: float,
    n_epochs: int = 60,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias of an L1-regularised logistic regression by coordinate descent.

    ``targets`` are probabilities. Each binary feature is given as the indices of the rows where it is set.
    """
    weights = np.zeros(len(rows_by_feature))
    bias = np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5))
    logits = np.full(len(targets), bias)

    def newton_step(rows: np.ndarray | slice, weight: float, shrinkage: float) -> float:
        probs = sigmoid(logits[rows])
        curvature = (probs * (1 - probs)).sum() + 1e-6
        new_weight = weight + (targets[rows] - probs).sum() / curvature
        new_weight = np.sign(new_weight) * max(
            abs(new_weight) - shrinkage / curvature, 0
        )
        step = min(max(new_weight - weight, -1), 1)
        logits[rows] += step
        return step

    for _ in range(n_epochs):
        for feature, rows in enumerate(rows_by_feature):
            weights[feature] += newton_step(rows, weights[feature], l1_penalty)
        bias += newton_step(slice(None), bias, 0)
    return weights, float(bias)
