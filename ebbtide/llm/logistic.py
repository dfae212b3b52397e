"""Logistic regression on small, bounded datasets for calibration and ranking."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using the damped Newton method.

    Returns the weights that minimize log loss plus ``penalty / 2`` times their squared norm.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits) - labels * logits
        return log_loss.sum() + penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while step @ gradient > 1e-9 and compute_loss(weights - step) >= current_loss:
            step /= 2
        if not step @ gradient > 1e-9:
            return weights
        weights = weights - step
