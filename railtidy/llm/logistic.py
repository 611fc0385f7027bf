"""Logistic regression on a sample that fits in memory."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by damped Newton's method. Both classes must be present."""
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-6)

    def loss(weights: np.ndarray) -> float:
        margins = (2 * labels - 1) * (design_matrix @ weights)
        return np.logaddexp(0, -margins).sum() + penalty @ weights**2 / 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) + penalty * weights
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if step @ gradient < 1e-8:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])
