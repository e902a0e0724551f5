"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Trees are complete and stored in level order: the children of node ``i`` are ``2i + 1`` and
``2i + 2``. A node that does not split has an infinite threshold and routes every row left. Scoring
therefore uses the same few index operations for every row, in both NumPy and Spark SQL.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one row per tree of split ``features``, ``thresholds`` and ``leaves``."""

    baseline: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return self.features.shape[1].bit_length()

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, vectorised over all rows and trees."""
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(self.depth):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.baseline + self.leaves[trees, nodes - n_internal].sum(axis=1)
        )

    def predict_column(self, row: Column) -> Column:
        """Return the positive-class probability for a double array, using only Spark built-ins."""
        features = _matrix_literal(self.features, "int")
        thresholds = _matrix_literal(self.thresholds, "double")
        leaves = _matrix_literal(self.leaves, "double")
        n_internal = self.features.shape[1]

        def score_tree(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_right = row[features[tree][node]] > thresholds[tree][node]
                return 2 * node + 1 + goes_right.cast("int")

            levels = F.sequence(F.lit(1), F.lit(self.depth))
            return leaves[tree][F.aggregate(levels, F.lit(0), descend) - n_internal]

        trees = F.sequence(F.lit(0), F.lit(len(self.leaves) - 1))
        margin = F.aggregate(
            trees, F.lit(self.baseline), lambda acc, tree: acc + score_tree(tree)
        )
        return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class BoostingTrainer:
    """Train boosted trees using Newton steps on the log loss and quantile-binned features."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    leaf_penalty: float = 1.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit a model to finite features and 0/1 labels. With no rows, it always predicts 0.5."""
        edges = np.array([self._bin_edges(values) for values in rows.T])
        binned = np.array([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
        baseline = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), baseline)
        fitted_trees = []
        for _ in range(self.trees):
            probs = _sigmoid(margins)
            features, split_bins, leaves, leaf_idx = self._grow(
                binned, labels - probs, probs * (1 - probs)
            )
            margins += leaves[leaf_idx]
            fitted_trees.append((features, edges[features, split_bins], leaves))
        return BoostedTrees(baseline, *map(np.array, zip(*fitted_trees)))

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return each bin's upper edge: the midpoint of adjacent distinct values, or infinity."""
        distinct, counts = np.unique(values, return_counts=True)
        splits = np.arange(max(len(distinct) - 1, 0))
        if len(splits) >= self.bins:
            ranks = np.arange(1, self.bins) * len(values) / self.bins
            splits = np.unique(
                np.minimum(np.searchsorted(np.cumsum(counts), ranks), splits[-1])
            )
        edges = np.full(self.bins, np.inf)
        edges[: len(splits)] = (distinct[splits] + distinct[splits + 1]) / 2
        return edges

    def _grow(
        self, binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Grow a tree and return its split features, split bins, leaf values and row leaf indices.

        A split bin is the highest bin routed to the left child.
        """
        rows = np.arange(len(residuals))
        features = []
        split_bins = []
        node = np.zeros(len(rows), np.int64)
        for level in range(self.depth):
            gains = self._gains(binned, node, 1 << level, residuals, hessians)
            feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
            split_bin[gains.max(axis=1) <= 1e-9] = self.bins - 1
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
            features.append(feature)
            split_bins.append(split_bin)
        residual_sum, hessian_sum = (
            np.bincount(node, stat, 1 << self.depth) for stat in (residuals, hessians)
        )
        leaves = self.learning_rate * residual_sum / (hessian_sum + self.leaf_penalty)
        return np.concatenate(features), np.concatenate(split_bins), leaves, node

    def _gains(
        self, binned: np.ndarray, node: np.ndarray, n_nodes: int, *stats: np.ndarray
    ) -> np.ndarray:
        """Compute split gains from histograms, with shape ``(n_nodes, n_features * bins)``."""
        shape = (n_nodes, len(binned), self.bins)
        histogram_idx = node * len(binned) + np.arange(len(binned))[:, None]
        bin_idx = (histogram_idx * self.bins + binned).ravel()
        left_residual, left_hessian = (
            np.bincount(bin_idx, np.tile(stat, len(binned)), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for stat in stats
        )
        residual_sum = left_residual[:, :, -1:]
        hessian_sum = left_hessian[:, :, -1:]
        gains = (
            left_residual**2 / (left_hessian + self.leaf_penalty)
            + (residual_sum - left_residual) ** 2
            / (hessian_sum - left_hessian + self.leaf_penalty)
            - residual_sum**2 / (hessian_sum + self.leaf_penalty)
        )
        return gains.reshape(n_nodes, -1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _matrix_literal(matrix: np.ndarray, data_type: str) -> Column:
    rows = (", ".join(f"'{value!r}'" for value in row) for row in matrix.tolist())
    nested = ", ".join(f"array({row})" for row in rows)
    return F.expr(f"cast(array({nested}) AS array<array<{data_type}>>)")
