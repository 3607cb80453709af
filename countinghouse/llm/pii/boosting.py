"""Gradient-boosted trees over small integer features, evaluated as a Spark expression."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, sequence

from countinghouse.llm.learning import sigmoid
from countinghouse.llm.pii.expressions import let

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as one tree per array row.

    Node 1 is the root. Node n branches to ``2n + 1`` if its feature exceeds its threshold, and to
    ``2n`` otherwise.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        return self.leaves.shape[1].bit_length() - 1

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of ``feature_matrix``."""
        tree_idx = np.arange(len(self.leaves))
        row_idx = np.arange(len(feature_matrix))[:, None]
        node = np.ones((len(feature_matrix), len(tree_idx)), np.int64)
        for _ in range(self.depth):
            node += node + (
                feature_matrix[row_idx, self.features[tree_idx, node]]
                > self.thresholds[tree_idx, node]
            )
        return self.leaves[tree_idx, node - 2**self.depth].sum(axis=1)

    def margin(self, features: Column) -> Column:
        """Return the log-odds for an array column of features, as a Spark expression."""
        tree_params = zip(
            self.features.tolist(), self.thresholds.tolist(), self.leaves.tolist()
        )
        trees = from_json(
            lit(
                json.dumps(
                    [
                        {"feature": f, "threshold": t, "leaf": v}
                        for f, t, v in tree_params
                    ]
                )
            ),
            "array<struct<feature: array<int>, threshold: array<int>, leaf: array<double>>>",
        )

        def predict_tree(tree: Column, x: Column) -> Column:
            node = aggregate(
                sequence(lit(1), lit(self.depth)),
                lit(1),
                lambda n, _: 2 * n
                + (x[tree["feature"][n]] > tree["threshold"][n]).cast("int"),
            )
            return tree["leaf"][node - 2**self.depth]

        return let(
            features,
            lambda x: aggregate(
                trees, lit(0.0), lambda acc, t: acc + predict_tree(t, x)
            ),
        )


def fit_trees(
    feature_matrix: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, given distinct rows and their label counts."""
    features, thresholds = np.zeros((2, n_trees, 2**depth), np.int64)
    leaves = np.zeros((n_trees, 2**depth))
    margins = np.zeros(len(feature_matrix))
    for tree in range(n_trees):
        probability = sigmoid(margins)
        gradient = (positives + negatives) * probability - positives
        hessian = (positives + negatives) * probability * (1 - probability)
        node = np.zeros(len(feature_matrix), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            feature, threshold = _find_best_splits(
                feature_matrix, node, n_nodes, gradient, hessian
            )
            features[tree, n_nodes : 2 * n_nodes] = feature
            thresholds[tree, n_nodes : 2 * n_nodes] = threshold
            node += node + (
                feature_matrix[np.arange(len(feature_matrix)), feature[node]]
                > threshold[node]
            )
        grad_sums, hess_sums = (
            np.bincount(node, x, 2**depth) for x in (gradient, hessian)
        )
        leaves[tree] = -learning_rate * grad_sums / (hess_sums + _L2_PENALTY)
        margins += leaves[tree, node]
    return BoostedTrees(features, thresholds, leaves)


def _find_best_splits(
    feature_matrix: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    n_features = feature_matrix.shape[1]
    n_values = int(feature_matrix.max()) + 1
    bins = (
        (node[:, None] * n_features + np.arange(n_features)) * n_values + feature_matrix
    ).ravel()
    grad_sums, hess_sums = (
        np.bincount(bins, np.repeat(x, n_features), n_nodes * n_features * n_values)
        .reshape(n_nodes, n_features, n_values)
        .cumsum(axis=2)
        for x in (gradient, hessian)
    )
    gain = grad_sums**2 / (hess_sums + _L2_PENALTY)
    gain += (grad_sums[..., -1:] - grad_sums) ** 2 / (
        hess_sums[..., -1:] - hess_sums + _L2_PENALTY
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), n_values)
