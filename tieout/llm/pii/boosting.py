"""Lightweight gradient-boosted trees that score PII candidates in the same task that extracts them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tieout.llm.arrays import sigmoid

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` routes values above its threshold to ``2n + 1``, others to ``2n``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row of features."""
        tree_indices = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_indices)), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - num_leaves].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.35,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps, using level-wise histogram-based splits."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    model = BoostedTrees(
        np.zeros((trees, 1 << depth), np.intp), *np.zeros((2, trees, 1 << depth))
    )
    margins = np.zeros(len(samples))
    for tree in range(trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.intp)
        for num_nodes in (1 << level for level in range(depth)):
            features, split_bins = _find_best_splits(
                bins + nodes * _NUM_BINS, num_nodes, gradients, hessians, l2_penalty
            )
            model.features[tree, num_nodes : 2 * num_nodes] = features
            model.thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)
        )
        model.leaves[tree] = -learning_rate * grad_sum / (hess_sum + l2_penalty)
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges from its distinct values, subsampled evenly if there are too many."""
    values = np.unique(column)[:-1]
    if len(values) >= _NUM_BINS:
        values = values[np.linspace(0, len(values) - 1, _NUM_BINS - 1).astype(int)]
    return np.pad(values, (0, _NUM_BINS - len(values)), constant_values=np.inf)


def _find_best_splits(
    histogram_indices: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the left child's last bin."""
    left_grad, left_hess = (
        np.array(
            [
                np.bincount(indices, values, num_nodes * _NUM_BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(-1, num_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + l2_penalty) + right_grad**2 / (
        right_hess + l2_penalty
    )
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )
