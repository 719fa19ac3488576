"""Logistic regression by Newton's method, for classifiers with a few features."""

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.5, rounds: int = 50) -> np.ndarray:
    """Weights, intercept first; ``penalty`` keeps them finite where classes are separable."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, *[penalty] * features.shape[1]])
    for _ in range(rounds):
        p = probability(features, weights)
        gradient = x.T @ (p - labels) + ridge @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, gradient)
        weights = weights - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 per row of features."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -35, 35)))
