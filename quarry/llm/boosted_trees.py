"""Gradient-boosted decision trees for yes-or-no questions, trained in numpy on a small labelled sample."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of equal depth, stored as complete binary trees level by level."""

    def __init__(self, n_trees: int = 60, depth: int = 4, rate: float = 0.3, min_weight: float = 2.0):
        self.n_trees, self.depth, self.rate, self.min_weight = n_trees, depth, rate, min_weight

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learns from rows ``x`` with answers ``y`` of 0 and 1."""
        n, width = x.shape
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1], method="lower")) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(self.edges, x.T)], 1)
        cells = binned + np.arange(width) * BINS
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        self.features, self.limits, self.leaves = [], [], []
        score = np.full(n, self.start)
        for _ in range(self.n_trees):
            chance = 1 / (1 + np.exp(-score))
            score += self._grow(binned, cells, chance - y, chance * (1 - chance))
        return self

    def _grow(self, binned: np.ndarray, cells: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Adds one tree and returns its answers for the training rows."""
        n, width = binned.shape
        node = np.zeros(n, np.int64)
        features, limits = [], []
        for level in range(self.depth):
            size = 1 << level
            at = (node[:, None] * (width * BINS) + cells).ravel()
            shape = (size, width, BINS)
            total = [
                np.bincount(at, np.repeat(v, width), size * width * BINS).reshape(shape) for v in (slope, weight)
            ]
            left = [t.cumsum(2) for t in total]
            right = [t[:, :, -1:] - t for t in left]
            gain = sum(s * s / (w + 1) for s, w in (left, right))
            gain[(left[1] < self.min_weight) | (right[1] < self.min_weight)] = -1
            best = gain.reshape(size, -1).argmax(1)
            feature, cut = best // BINS, best % BINS
            # A node that no split improves sends all its rows to the left.
            none = gain.reshape(size, -1).max(1) < 0
            feature[none], cut[none] = 0, BINS
            features.append(feature)
            limits.append([self.edges[f][c] if c < len(self.edges[f]) else np.inf for f, c in zip(feature, cut)])
            node = 2 * node + (binned[np.arange(n), feature[node]] > cut[node])
        sums = [np.bincount(node, v, 1 << self.depth) for v in (slope, weight)]
        leaves = -self.rate * sums[0] / (sums[1] + 1)
        self.features.append(np.concatenate(features))
        self.limits.append(np.concatenate(limits))
        self.leaves.append(leaves)
        return leaves[node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of a yes for each row."""
        score, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            score += leaves[node - len(features)]
        return score
