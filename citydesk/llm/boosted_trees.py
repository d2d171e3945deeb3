"""Gradient-boosted trees for two classes, in numpy.

Every level of a tree splits all its nodes on the same feature and threshold,
so a tree is a short list of comparisons and a table of leaf values, and many
rows are scored at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Tree(NamedTuple):
    features: list[int]
    thresholds: list[float]
    leaves: np.ndarray


def _leaf_of(tree_features: list[int], thresholds: list[float], rows: np.ndarray) -> np.ndarray:
    leaf = np.zeros(len(rows), dtype=np.int64)
    for feature, threshold in zip(tree_features, thresholds, strict=True):
        leaf = 2 * leaf + (rows[:, feature] > threshold)
    return leaf


def log_odds(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Log-odds of class 1 for each row."""
    total = np.zeros(len(rows))
    for tree in trees:
        total += tree.leaves[_leaf_of(tree.features, tree.thresholds, rows)]
    return total


def fit(rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, rate: float = 0.3, smooth: float = 5.0) -> list[Tree]:
    """Fit trees to labels 0 and 1 by second-order boosting of the logistic loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T, strict=True)])
    score, trees = np.zeros(len(rows)), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)
        leaf = np.zeros(len(rows), dtype=np.int64)
        features, thresholds = [], []
        for level in range(depth):
            best = (-1.0, 0, 0)
            for feature, bins in enumerate(binned):
                if not len(edges[feature]):
                    continue
                place, shape = leaf * BINS + bins, (2**level, BINS)
                g = np.bincount(place, slope, 2**level * BINS).reshape(shape).cumsum(axis=1)
                h = np.bincount(place, curve, 2**level * BINS).reshape(shape).cumsum(axis=1)
                left = g**2 / (h + smooth)
                right = (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smooth)
                gain = (left + right).sum(axis=0)[: len(edges[feature])]
                if gain.max() > best[0]:
                    best = (float(gain.max()), feature, int(gain.argmax()))
            _, feature, cut = best
            features.append(feature)
            thresholds.append(float(edges[feature][cut]))
            leaf = 2 * leaf + (binned[feature] > cut)
        g, h = np.bincount(leaf, slope, 2**depth), np.bincount(leaf, curve, 2**depth)
        trees.append(Tree(features, thresholds, rate * g / (h + smooth)))
        score += trees[-1].leaves[leaf]
    return trees
