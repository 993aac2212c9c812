"""Sparse logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse feature vector: distinct feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]


def logistic(margin: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, which is negative if there are no labels."""
    return math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL-Proximal hyperparameters.

    The per-feature learning rate is ``alpha / (beta + norm)``, where ``norm`` is the L2 norm of the
    feature's past gradients. A weight is exactly zero while its adjusted gradient sum is within
    ``l1`` of zero.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01
    epochs: int = 8
    seed: int = 0

    def fit(
        self, examples: Sequence[Example], labels: np.ndarray, n_features: int
    ) -> tuple[np.ndarray, float]:
        """Fit the weights and an unregularized intercept, with a seeded shuffle in each epoch."""
        grad_sums = np.zeros(n_features)
        grad_norms = np.zeros(n_features)
        intercept = prior_log_odds(labels)
        intercept_norm = 0.0
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for row in rng.permutation(len(examples)):
                indices, values = examples[row]
                old_sums = grad_sums[indices]
                old_norms = grad_norms[indices]
                weights = self._weights(old_sums, old_norms)
                error = logistic((weights * values).sum() + intercept) - labels[row]
                gradient = error * values
                grad_norms[indices] = new_norms = np.sqrt(old_norms**2 + gradient**2)
                grad_sums[indices] = (
                    old_sums + gradient - (new_norms - old_norms) / self.alpha * weights
                )
                intercept_norm = math.hypot(intercept_norm, error)
                intercept -= self.alpha / (self.beta + intercept_norm) * error
        return self._weights(grad_sums, grad_norms), float(intercept)

    def _weights(self, grad_sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)
