"""Gradient-boosted trees for binary classification, with probability calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_BINS = 32
_L2_PENALTY = 1.0


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of full binary trees, one per row. The root is node 1; node ``n`` has children ``2n`` and ``2n + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        depth: int = 6,
        learning_rate: float = 0.4,
    ) -> Self:
        """Fit the ensemble by Newton boosting on the logistic loss, using histogram-based split finding."""
        n_samples, n_features = features.shape
        edges = np.quantile(
            features, np.linspace(0, 1, _BINS), axis=0, method="lower"
        ).T
        bins = np.column_stack(
            [
                np.searchsorted(edges[column], features[:, column])
                for column in range(n_features)
            ]
        )
        global_bins = bins + np.arange(n_features) * _BINS
        model = cls(
            np.zeros((trees, 2**depth), np.intp),
            np.zeros((trees, 2**depth)),
            np.zeros((trees, 2**depth)),
        )
        margin = np.zeros(n_samples)
        for tree in range(trees):
            probs = sigmoid(margin)
            residual, hessian = labels - probs, probs * (1 - probs)
            hist_weights = [
                np.repeat(values, n_features) for values in (residual, hessian)
            ]
            node = np.zeros(n_samples, np.intp)
            for n_nodes in 2 ** np.arange(depth):
                flat_idx = (node[:, None] * n_features * _BINS + global_bins).ravel()
                hists = [
                    np.bincount(flat_idx, values, n_nodes * n_features * _BINS)
                    for values in hist_weights
                ]
                column, split_bin = _best_splits(
                    *[
                        hist.reshape(n_nodes, n_features, _BINS).cumsum(axis=2)
                        for hist in hists
                    ]
                )
                model.feature[tree, n_nodes : 2 * n_nodes] = column
                model.threshold[tree, n_nodes : 2 * n_nodes] = np.where(
                    split_bin < _BINS - 1, edges[column, split_bin], np.inf
                )
                node = 2 * node + (
                    bins[np.arange(n_samples), column[node]] > split_bin[node]
                )
            steps = np.bincount(node, residual, 2**depth) / (
                np.bincount(node, hessian, 2**depth) + _L2_PENALTY
            )
            model.leaves[tree] = learning_rate * steps
            margin += model.leaves[tree, node]
        return model

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw score, the sum of its leaf values across all trees."""
        n_trees, first_leaf = self.leaves.shape
        row, tree = np.ogrid[: len(features), :n_trees]
        node = np.ones((len(features), n_trees), np.intp)
        for _ in range(first_leaf.bit_length() - 1):
            node = 2 * node + (
                features[row, self.feature[tree, node]] > self.threshold[tree, node]
            )
        return self.leaves[tree, node - first_leaf].sum(axis=1)


def platt_scaling(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins to probabilities."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design = np.column_stack([margin, np.ones(len(margin))])
    coef = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coef)
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(2)
        coef += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coef[0]), float(coef[1])


def threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 at which held-out predictions reach ``precision``, or infinity."""
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)):
        accepted = labels[probs >= threshold]
        if accepted.sum() >= precision * len(accepted):
            return float(threshold)
    return np.inf


def _best_splits(
    left_residual: np.ndarray, left_hessian: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and bin from cumulative histograms. The last bin means no split."""
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    score = left_residual**2 / (left_hessian + _L2_PENALTY) + right_residual**2 / (
        right_hessian + _L2_PENALTY
    )
    score[:, 0, -1] += 1e-6
    return np.divmod(score.reshape(len(score), -1).argmax(axis=1), _BINS)
