"""Weighted logistic regression on a small training set pre-aggregated in Spark."""

import numpy as np

_MAX_STEPS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularised coefficients for targets in [0, 1] using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - targets)) + ridge * coefficients
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(coefficients)), gradient)
        coefficients -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return coefficients
