"""Logistic regression on a bounded sample."""

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    importance: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit L2-regularized weights to targets in [0, 1] using a damped Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (importance * (probs - targets)) + ridge * weights
        variances = importance * probs * (1 - probs)
        hessian = features.T * variances @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights
