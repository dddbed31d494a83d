"""Isolation forests (Liu, Ting and Zhou, 2008), which detect anomalies as points isolated by few random splits."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


def average_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1.0, 0.0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per array row. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    An unsplit node has an infinite threshold in ``cuts``, which routes all points to its leftmost leaf.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaf_paths: np.ndarray
    usual_path: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        is_inlier: np.ndarray,
        trees: int,
        tree_points: int,
        seed: int,
    ) -> Self:
        """Fit each tree on an independent sample of up to ``tree_points`` rows of ``points``.

        Thresholds are drawn from the range of all points in a node, but a point counts as isolated once it is
        separated from the inliers. This prevents masking, where a cluster of similar anomalies scores as normal.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(tree_points, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        shape = trees, 1 << max_depth
        features = np.zeros(shape, np.int64)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        for tree in range(trees):
            stack = [(1, 0, rng.choice(len(points), sample_size, replace=False))]
            while stack:
                node, depth, rows = stack.pop()
                node_points = points[rows]
                n_inliers = np.count_nonzero(is_inlier[rows])
                candidate_features = np.flatnonzero(
                    (node_points != node_points[:1]).any(axis=0)
                )
                if depth == max_depth or not n_inliers or not len(candidate_features):
                    path_lengths[tree, (node << max_depth - depth) - shape[1]] = (
                        depth + average_path_length(n_inliers)
                    )
                    continue
                feature = features[tree, node] = candidate_features[
                    rng.integers(len(candidate_features))
                ]
                threshold = thresholds[tree, node] = rng.uniform(
                    node_points[:, feature].min(), node_points[:, feature].max()
                )
                right_mask = node_points[:, feature] > threshold
                stack += [
                    (2 * node, depth + 1, rows[~right_mask]),
                    (2 * node + 1, depth + 1, rows[right_mask]),
                ]
        return cls(
            features,
            thresholds,
            path_lengths,
            max(average_path_length(sample_size), 1.0),
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores of at most 1. Inliers score about 0.5 or less."""
        n_trees, n_leaves = self.cuts.shape
        tree_indices = np.arange(n_trees)
        nodes = np.ones((len(points), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(
                points, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.cuts[tree_indices, nodes])
        return 2.0 ** (
            -self.leaf_paths[tree_indices, nodes - n_leaves].mean(axis=1)
            / self.usual_path
        )
