"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Values are sorted into at most 64 bins by quantiles of the training rows. Each tree is
grown level by level from per-bin sums of gradients and stored as a complete binary
tree: node ``i`` has children ``2i + 1`` and ``2i + 2``. A batch of rows then walks all
trees together with array lookups, without a Python loop over rows or nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; rows above it go right
    value: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        margin = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            margin += value[node - inner]
        return 1.0 / (1.0 + np.exp(-margin))


def fit(rows: np.ndarray, target: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, penalty: float = 1.0) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss. With no rows the score is 0.5; with one
    class only, it is close to that class for every input."""
    inner, leaves = 2**depth - 1, 2**depth
    n, width = rows.shape
    prior = (target.sum() + 0.5) / (n + 1.0)
    base = float(np.log(prior / (1.0 - prior)))
    if n == 0 or target.min() == target.max():
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))

    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T)], axis=1)
    features = np.zeros((trees, inner), np.int64)
    thresholds = np.full((trees, inner), np.inf)
    values = np.zeros((trees, leaves))
    margin = np.full(n, base)
    for tree in range(trees):
        p = 1.0 / (1.0 + np.exp(-margin))
        gradient, curvature = target - p, p * (1.0 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = _best_splits(binned, node - first, count, gradient, curvature, penalty)
            for k, (feature, cut) in enumerate(best):
                if cut >= 0:
                    features[tree, first + k], thresholds[tree, first + k] = feature, cuts[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(n), features[tree][node]] > thresholds[tree][node])
        leaf = node - inner
        up = np.bincount(leaf, gradient, leaves)
        values[tree] = rate * up / (np.bincount(leaf, curvature, leaves) + penalty)
        margin += values[tree][leaf]
    return BoostedTrees(base, features, thresholds, values)


def _best_splits(binned, node, count, gradient, curvature, penalty) -> list[tuple[int, int]]:
    """For each node of a level, the feature and bin with the largest gain; bin -1 where
    no split gains anything."""
    gains = np.empty((binned.shape[1], count, BINS))
    for feature, column in enumerate(binned.T):
        slot = node * BINS + column
        g = np.bincount(slot, gradient, count * BINS).reshape(count, BINS).cumsum(1)
        h = np.bincount(slot, curvature, count * BINS).reshape(count, BINS).cumsum(1)
        g_all, h_all = g[:, -1:], h[:, -1:]
        gain = g**2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
        gains[feature] = np.where((h > 0.5) & (h_all - h > 0.5), gain, 0.0)
    flat = gains.transpose(1, 0, 2).reshape(count, -1)
    best = flat.argmax(1)
    return [(int(b) // BINS, int(b) % BINS if flat[k, b] > 1e-6 else -1) for k, b in enumerate(best)]
