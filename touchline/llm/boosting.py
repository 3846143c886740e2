"""Histogram gradient-boosted trees for a yes-or-no label, stored as flat arrays.

Trees are complete binary trees of a fixed depth, so a node's children follow from its number and
a whole forest is three arrays. Scoring walks all rows through all trees at once, level by level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """``features`` and ``limits`` by (tree, inner node), ``leaves`` by (tree, leaf)."""

    base: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of inputs."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(int(np.log2(self.leaves.shape[1])) if len(trees) else 0):
            value = np.take_along_axis(rows, self.features[trees, node], 1)
            node = 2 * node + 1 + (value > self.limits[trees, node])
        total = self.leaves[trees, node - self.features.shape[1]].sum(1) if len(trees) else np.zeros(len(rows))
        return 1 / (1 + np.exp(-(self.base + total)))


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1,
               bins: int = 64, least_weight: float = 2.0, penalty: float = 1.0) -> Forest:
    """Fit by Newton boosting on the logistic loss over ``bins`` quantile bins per input.

    Without rows the score is 0.5 everywhere; with one label only, close to that label.
    """
    width, inner = (rows.shape[1] if rows.ndim == 2 else 0), 2**depth - 1
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return Forest(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(rows, np.arange(1, bins) / bins, axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, j], rows[:, j], "left") for j in range(width)])
    cells = binned + np.arange(width) * bins
    total = np.full(len(rows), base)
    features, limits, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            start, count = 2**level - 1, 2**level
            where = ((node - start)[:, None] * (width * bins) + cells).ravel()
            shape = (count, width, bins)
            left_slope, left_weight = (np.bincount(where, np.repeat(v, width), count * width * bins).reshape(shape).cumsum(2)
                                       for v in (slope, weight))
            all_slope, all_weight = left_slope[..., -1:], left_weight[..., -1:]
            gain = (left_slope**2 / (left_weight + penalty) + (all_slope - left_slope)**2 / (all_weight - left_weight + penalty)
                    - all_slope**2 / (all_weight + penalty))
            gain[(left_weight < least_weight) | (all_weight - left_weight < least_weight)] = 0
            best = gain[..., :-1].reshape(count, -1).argmax(1)
            split = gain[..., :-1].reshape(count, -1)[np.arange(count), best] > 1e-9
            column, cut = np.divmod(best, bins - 1)
            feature[start:start + count] = column
            limit[start:start + count] = np.where(split, edges[cut, column], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        leaf = node - inner
        leaf_values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        total += leaf_values[leaf]
        features.append(feature)
        limits.append(limit)
        leaves.append(leaf_values)
    return Forest(base, np.array(features), np.array(limits), np.array(leaves))
