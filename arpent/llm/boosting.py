"""Gradient-boosted trees for binary classification, and isotonic calibration, on a bounded dense feature matrix."""

from typing import NamedTuple

import numpy as np

N_BINS = 32
# L2 penalty added to each leaf's Hessian sum, which shrinks leaves with few rows towards 0.
REGULARISATION = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, one per row, where node n has children 2n + 1 and 2n + 2.

    An example goes right if its feature exceeds the threshold. Its log-odds are `base` plus the sum of its leaf values.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of features."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(examples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            value = np.take_along_axis(examples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.thresholds[tree, node])
        return self.base + self.leaves[tree, node - n_splits].sum(axis=1)


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    chances: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def fit_boosted_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees by Newton boosting of the logistic loss (Friedman 2001), with histogram-based split finding."""
    bin_edges = np.array([_compute_bin_edges(column) for column in examples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, examples.T)]
    )
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds, trees = np.full(len(labels), base), []
    for _ in range(n_trees):
        probability = 1 / (1 + np.exp(-log_odds))
        residual, hessian = labels - probability, probability * (1 - probability)
        node, features, thresholds = np.zeros(len(labels), np.intp), [], []
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                bins, node, 1 << level, residual, hessian
            )
            features.extend(feature)
            thresholds.extend(bin_edges[feature, split_bin])
            node = 2 * node + (
                bins[feature[node], np.arange(len(node))] > split_bin[node]
            )
        residual_sums, hessian_sums = (
            np.bincount(node, values, 1 << depth) for values in (residual, hessian)
        )
        leaves = learning_rate * residual_sums / (hessian_sums + REGULARISATION)
        log_odds += leaves[node]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(base, *map(np.array, zip(*trees)))


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
    """Fit an isotonic regression by pooling adjacent violators. Empty input gives a calibrator that predicts 0."""
    if not len(scores):
        return IsotonicCalibrator(np.zeros(1), np.zeros(1))
    unique_scores, group, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for high, n_positive, n_rows in zip(
        unique_scores, np.bincount(group, labels), counts
    ):
        low = high
        while pools and pools[-1][2] * n_rows >= n_positive * pools[-1][3]:
            low, _, prev_positive, prev_rows = pools.pop()
            n_positive = n_positive + prev_positive
            n_rows = n_rows + prev_rows
        pools.append((low, high, n_positive, n_rows))
    pools = np.array(pools)
    return IsotonicCalibrator(
        pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2)
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return thresholds between a feature's distinct values, padded with infinity, which sends every row left."""
    values = np.unique(column).astype(float)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), N_BINS - 1)).astype(int)
    ]
    return np.pad(edges, (0, N_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and split bin with the highest gain for each node in a level. Ties go to the first."""
    flat_indices = node * N_BINS + bins

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [np.bincount(indices, values, n_nodes * N_BINS) for indices in flat_indices]
        )
        return (
            histograms.reshape(len(bins), n_nodes, N_BINS).cumsum(axis=2).swapaxes(0, 1)
        )

    left_residual = cumulative_histograms(residual)
    left_hessian = cumulative_histograms(hessian)
    gain = left_residual**2 / (left_hessian + REGULARISATION)
    gain += (left_residual[..., -1:] - left_residual) ** 2 / (
        left_hessian[..., -1:] - left_hessian + REGULARISATION
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), N_BINS)
