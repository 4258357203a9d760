"""Gradient-boosted decision trees with logistic loss, fitted on histograms of a bounded sample (Friedman, 2001)."""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.fitting import sigmoid

_BINS = 16
_LEAF_PENALTY = 3.0


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees in heap order. A row goes right when its value for a split's feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, samples: np.ndarray) -> np.ndarray:
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        n_splits = self.features.shape[1]
        total = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), np.intp)
            for _ in range(n_splits.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + features[node]] > thresholds[node])
                )
            total += leaves[node - n_splits]
        return total


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.35,
) -> BoostedTrees:
    """Fit trees by Newton boosting, each on a random half of the features to avoid relying on any single one."""
    bin_edges = np.quantile(
        samples, np.arange(_BINS - 1) / (_BINS - 1), axis=0, method="lower"
    ).T
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        np.uint8,
    )
    rng = np.random.default_rng(0)
    logits = np.zeros(len(samples))
    trees = []
    for _ in range(n_trees):
        probabilities = sigmoid(logits)
        feature_subset = rng.permutation(len(bins))[: -(-len(bins) // 2)]
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        features, split_bins, leaf_ids = _grow_tree(
            bins[feature_subset], derivatives, depth
        )
        gradient, hessian = (
            np.bincount(leaf_ids, weights, 2**depth) for weights in derivatives
        )
        leaves = learning_rate * gradient / (hessian + _LEAF_PENALTY)
        logits += leaves[leaf_ids]
        trees.append(
            (
                feature_subset[features],
                bin_edges[feature_subset[features], split_bins],
                leaves,
            )
        )
    return BoostedTrees(*map(np.array, zip(*trees)))


def _grow_tree(
    bins: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray], depth: int
) -> tuple[list, list, np.ndarray]:
    """Grow one tree level by level. Return each split's feature and last left bin, and each row's leaf index."""
    features = []
    split_bins = []
    node = np.zeros(bins.shape[1], np.intp)
    for level in range(depth):
        hist_indices, hist_size = node * _BINS + bins, 2**level * _BINS
        histograms = np.array(
            [
                [np.bincount(idx, weights, hist_size) for idx in hist_indices]
                for weights in derivatives
            ]
        )
        cumulative = histograms.reshape(2, len(bins), -1, _BINS).cumsum(axis=-1)
        child_sums = cumulative[..., :-1], cumulative[..., -1:] - cumulative[..., :-1]
        gain = sum(
            gradient**2 / (hessian + _LEAF_PENALTY) for gradient, hessian in child_sums
        )
        feature, split_bin = np.divmod(
            gain.transpose(1, 0, 2).reshape(2**level, -1).argmax(axis=1), _BINS - 1
        )
        features.extend(feature)
        split_bins.extend(split_bin)
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > split_bin[node])
    return features, split_bins, node
