"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

from roomtide.llm.ftrl import logistic, prior_log_odds


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored as per-level split features and thresholds plus leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def values(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted leaf value for each row."""
        nodes = np.zeros(len(rows), np.int64)
        for level in self.levels:
            nodes = _get_child_nodes(rows, nodes, *level)
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose intercept and leaf values sum to the log-odds of label 1."""

    intercept: float
    trees: list[Tree]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        base_margins = np.full(len(rows), self.intercept)
        return logistic(sum((tree.values(rows) for tree in self.trees), base_margins))


@dataclass(frozen=True)
class BoostingLearner:
    """Boosting hyperparameters. Each tree takes a damped Newton step on the logistic loss."""

    n_trees: int = 40
    depth: int = 4
    rate: float = 0.3
    l2: float = 1.0
    min_gain: float = 0.1
    bins: int = 64

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit the ensemble. Features must be finite, and ties in gain go to the first split."""
        intercept, trees = prior_log_odds(labels), []
        if not len(rows):
            return BoostedTrees(intercept, trees)
        bin_edges = np.quantile(
            rows, np.linspace(0, 1, self.bins), axis=0, method="lower"
        ).T
        binned = np.stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, rows.T, strict=True)], 1
        )
        bin_indices = binned + self.bins * np.arange(len(bin_edges))
        margins = np.full(len(rows), intercept)
        for _ in range(self.n_trees):
            probs = logistic(margins)
            trees.append(
                self._grow(
                    rows, bin_indices, bin_edges, probs - labels, probs * (1 - probs)
                )
            )
            margins += trees[-1].values(rows)
        return BoostedTrees(intercept, trees)

    def _grow(
        self,
        rows: np.ndarray,
        bin_indices: np.ndarray,
        bin_edges: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> Tree:
        nodes, levels = np.zeros(len(rows), np.int64), []
        weights = [
            np.repeat(values, len(bin_edges)) for values in (gradients, hessians)
        ]
        for level in range(self.depth):
            hist_indices = (nodes[:, None] * bin_edges.size + bin_indices).ravel()
            histograms = [
                np.bincount(hist_indices, w, 2**level * bin_edges.size) for w in weights
            ]
            left = np.reshape(histograms, (2, 2**level, *bin_edges.shape)).cumsum(
                axis=-1
            )
            total = left[..., -1:]
            gains = (
                self._merit(*left) + self._merit(*(total - left)) - self._merit(*total)
            )
            gains = gains.reshape(2**level, -1)
            best = gains.argmax(axis=1)
            thresholds = np.where(
                gains.max(axis=1) > self.min_gain, bin_edges.ravel()[best], np.inf
            )
            levels.append((best // self.bins, thresholds))
            nodes = _get_child_nodes(rows, nodes, *levels[-1])
        grad_sum, hess_sum = (
            np.bincount(nodes, v, 2**self.depth) for v in (gradients, hessians)
        )
        return Tree(levels, -self.rate * grad_sum / (hess_sum + self.l2))

    def _merit(self, grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + self.l2)


def _get_child_nodes(
    rows: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes])
