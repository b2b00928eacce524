"""Histogram-based gradient-boosted trees with log loss, for a small number of dense features."""

import numpy as np

from linetally.llm.calibration import sigmoid

NUM_TREES = 60
TREE_DEPTH = 3
LEARNING_RATE = 0.2
NUM_BINS = 64
MIN_SAMPLES_LEAF = 3
L2_REGULARIZATION = 1.0


class BoostedTrees:
    """Complete binary trees stored in heap order. Nodes with no useful split send all rows left."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        edges = np.array([_bin_edges(column) for column in features.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)]
        )
        self._prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        self._trees = []
        margins = np.full(len(labels), self._prior)
        for _ in range(NUM_TREES):
            probabilities = sigmoid(margins)
            gradients, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            split_features, split_bins, leaves = _grow_tree(bins, gradients, hessians)
            grad_sums, hess_sums = (
                np.bincount(leaves, x, 2**TREE_DEPTH) for x in (gradients, hessians)
            )
            leaf_values = LEARNING_RATE * grad_sums / (hess_sums + L2_REGULARIZATION)
            self._trees.append(
                (split_features, edges[split_features, split_bins], leaf_values)
            )
            margins += leaf_values[leaves]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        rows = np.arange(len(features))
        margins = np.full(len(features), self._prior)
        for split_features, thresholds, leaf_values in self._trees:
            nodes = np.zeros(len(features), np.int64)
            for _ in range(TREE_DEPTH):
                nodes = (
                    2 * nodes
                    + 1
                    + (features[rows, split_features[nodes]] > thresholds[nodes])
                )
            margins += leaf_values[nodes - len(split_features)]
        return margins


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    edge_idx = np.linspace(
        0, len(midpoints) - 1, min(len(midpoints), NUM_BINS - 1)
    ).astype(int)
    return np.pad(
        midpoints[edge_idx], (0, NUM_BINS - len(edge_idx)), constant_values=np.inf
    )


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit one tree and return each internal node's split feature and bin, and each row's leaf.

    The split bin is the highest bin routed to the left child.
    """
    rows = np.arange(len(gradients))
    nodes = np.zeros_like(rows)
    split_features = []
    split_bins = []
    for level in range(TREE_DEPTH):
        hist_idx, hist_size = nodes * NUM_BINS + bins, 2**level * NUM_BINS
        histograms = [
            [np.bincount(idx, x, hist_size) for idx in hist_idx]
            for x in (gradients, hessians, None)
        ]
        left = (
            np.reshape(histograms, (3, len(bins), -1, NUM_BINS))
            .swapaxes(1, 2)
            .cumsum(axis=3)
        )
        parent = left[..., -1:]
        right = parent - left
        gains = (
            _structure_score(left) + _structure_score(right) - _structure_score(parent)
        )
        gains[(np.minimum(left[2], right[2]) < MIN_SAMPLES_LEAF) | (gains <= 0)] = -1
        gains[:, 0, -1] = 0
        best_feature, best_bin = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), NUM_BINS
        )
        nodes = 2 * nodes + (bins[best_feature[nodes], rows] > best_bin[nodes])
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), nodes


def _structure_score(node_stats: np.ndarray) -> np.ndarray:
    return node_stats[0] ** 2 / (node_stats[1] + L2_REGULARIZATION)
