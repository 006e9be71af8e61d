"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are points that take few random splits to isolate."""

import math

import numpy as np


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` points."""
    return 2 * sum(1 / k for k in range(2, n_samples + 1))


class IsolationForest:
    """Ensemble of isolation trees, each fitted on up to ``max_samples`` points. Node ``n`` has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, n_trees: int, max_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self._tree_size = min(max_samples, len(points))
        self._height = math.ceil(math.log2(max(self._tree_size, 1)))
        shape = (n_trees, 2 ** (self._height + 1))
        self._features = np.zeros(shape, np.int64)
        self._cuts = np.full(shape, np.inf)
        self._paths = np.zeros(shape)
        for tree in range(n_trees):
            self._grow(tree, 1, rng.choice(points, self._tree_size, replace=False), rng)

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        low = points.min(0, initial=np.inf)
        high = points.max(0, initial=-np.inf)
        splittable_features = np.flatnonzero(low < high)
        if depth == self._height or not len(splittable_features):
            # All thresholds below a leaf are infinite, so traversal ends at the leaf's leftmost descendant.
            self._paths[tree, node << self._height - depth] = (
                depth + _average_path_length(len(points))
            )
            return
        feature = self._features[tree, node] = rng.choice(splittable_features)
        threshold = self._cuts[tree, node] = rng.uniform(low[feature], high[feature])
        right_mask = points[:, feature] > threshold
        self._grow(tree, 2 * node, points[~right_mask], rng)
        self._grow(tree, 2 * node + 1, points[right_mask], rng)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score about 0.5 or less, and shorter paths score higher."""
        if self._tree_size < 2:
            return np.full(len(points), 0.5)
        row_idx = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self._features, self._cuts, self._paths
        ):
            node = np.ones(len(points), np.int64)
            for _ in range(self._height):
                node = 2 * node + (points[row_idx, features[node]] > thresholds[node])
            total_path_length += path_lengths[node]
        return 2 ** (
            -total_path_length
            / len(self._paths)
            / _average_path_length(self._tree_size)
        )
