"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is the L2 penalty that shrinks low-support leaves."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i+1`` and ``2i+2``.

    A sample goes right if its value for the node's feature exceeds the threshold. A node that
    does not split has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict class 1 probabilities, vectorizing each level over all samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit trees by Newton boosting on logistic loss. With no samples, every probability is 0.5."""
    num_internal_nodes = 2**config.depth - 1
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, num_internal_nodes), np.intp),
        thresholds=np.full((config.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((config.trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return forest
    edges = np.array([_compute_bin_edges(values, config.bins) for values in samples.T])
    binned = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    rng = np.random.default_rng(config.seed)
    margins = np.full(len(samples), forest.prior)
    for tree in range(config.trees):
        predicted = _sigmoid(margins)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        sampled_features = rng.permutation(len(edges))[
            : math.ceil(config.feature_share * len(edges))
        ]
        features, bins, leaves = _grow_tree(
            binned[sampled_features], gradients, hessians, config
        )
        forest.features[tree] = sampled_features[features]
        forest.thresholds[tree] = edges[sampled_features[features], bins]
        gradient_sums = np.bincount(leaves, gradients, num_internal_nodes + 1)
        hessian_sums = np.bincount(leaves, hessians, num_internal_nodes + 1)
        forest.leaves[tree] = (
            -config.learning_rate * gradient_sums / (hessian_sums + config.ridge)
        )
        margins += forest.leaves[tree, leaves]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values; the last is infinite."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    if len(distinct) > num_bins:
        quantiles = np.quantile(
            values, np.arange(1, num_bins + 1) / num_bins, method="lower"
        )
        return midpoints[np.searchsorted(distinct, quantiles)]
    return np.pad(midpoints, (0, num_bins - len(midpoints)), mode="edge")


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each internal node's split feature and last left bin, and each sample's leaf."""
    nodes = np.zeros(len(gradients), np.intp)
    levels = []
    for level in range(config.depth):
        flat_bins, size = nodes * config.bins + binned, 2**level * config.bins
        histogram_weights = (gradients, hessians, None)
        histograms = np.array(
            [
                [np.bincount(indices, weights, size) for indices in flat_bins]
                for weights in histogram_weights
            ]
        )
        node_histograms = histograms.reshape(3, len(binned), -1, config.bins).swapaxes(
            1, 2
        )
        features, bins = _find_best_splits(node_histograms, config)
        levels.append((features, bins))
        nodes = 2 * nodes + (
            binned[features[nodes], np.arange(len(nodes))] > bins[nodes]
        )
    return *map(np.concatenate, zip(*levels)), nodes


def _find_best_splits(
    histograms: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Find the best splits from gradient, hessian and count totals by node, feature and bin."""
    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.ridge)

    is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(
        is_valid, score_node(left) + score_node(right) - score_node(total), 0
    )
    gains = gains.reshape(len(gains), -1)
    features, bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, config.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
