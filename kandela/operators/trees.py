"""Forests and boosted trees over the rows of one symbol, grown with NumPy inside a task.

Features are cut into at most 32 bins of the training rows. All trees of a forest grow
together, level by level, from counts per node, feature and bin; boosted trees grow one
after another on first and second derivatives of the log-loss.

Nodes are stored by level, tree after tree. The children of the k-th split node are nodes
``trees + 2k`` and ``trees + 2k + 1``, so no links are stored.
"""

from __future__ import annotations

import io
import math

import numpy as np

BINS = 32
LEAF = BINS  # the cut of a node that has no children
# Rows of all trees that grow at the same time; bounds the memory of their counts.
ROWS_AT_ONCE = 60_000


def _bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(cuts, column) for cuts, column in zip(edges, np.nan_to_num(x).T)], axis=1).astype(np.uint8)


def fit(x: np.ndarray, target: np.ndarray, settings: dict, seed: int) -> dict[str, np.ndarray]:
    """Trees that give the probability of target 1. Settings with ``maxIter`` ask for
    boosted trees, others for a forest."""
    shares = np.arange(BINS - 1) / (BINS - 1)
    edges = np.quantile(np.nan_to_num(x), shares, axis=0, method="inverted_cdf").T
    grow = _boost if "maxIter" in settings else _forest
    return {"edges": edges, **grow(_bins(x, edges), target.astype(int), np.random.default_rng(seed), **settings)}


def predict(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Probability of target 1 for every row."""
    bins, rows = _bins(x, model["edges"]), np.arange(len(x))
    feature, cut, trees = model["feature"], model["cut"], int(model["trees"])
    split = cut < LEAF
    child = np.where(split, trees + 2 * (np.cumsum(split) - 1), np.arange(len(cut)))
    value = np.zeros(len(cut))
    value[~split] = model["value"]
    node = np.repeat(np.arange(trees)[:, None], len(x), axis=1)
    while split[node].any():
        node = child[node] + (bins[rows, feature[node]] > cut[node])
    if "start" in model:
        return 1 / (1 + np.exp(-(model["start"] + value[node].sum(axis=0))))
    return value[node].mean(axis=0)


def to_bytes(model: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez_compressed(out, **model)
    return out.getvalue()


def from_bytes(stored: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(stored)) as arrays:
        return dict(arrays)


def _by_level(parts: list[list[tuple]]) -> list[np.ndarray]:
    """Feature, cut and value of all nodes, from the levels of several groups of trees."""
    levels = [part[depth] for depth in range(max(map(len, parts))) for part in parts if depth < len(part)]
    feature, cut, value = (np.concatenate(arrays) for arrays in zip(*levels))
    return [feature.astype(np.uint8), cut.astype(np.uint8), value[cut == LEAF].astype(np.float32)]


def _forest(
    bins: np.ndarray, target: np.ndarray, rng: np.random.Generator, numTrees: int, maxDepth: int, minInstancesPerNode: int = 1,
    minRowsToSplit: int = 2, bootstrap: bool = True, randomCuts: bool = False, balanced: bool = True,
) -> dict[str, np.ndarray]:
    """A forest that tries the square root of all features at each node."""
    n, d = bins.shape
    classes = np.bincount(target, minlength=2)
    weights = n / (2 * np.maximum(classes, 1)) if balanced else np.ones(2)
    importance = np.zeros(d)
    at_once = max(1, ROWS_AT_ONCE // n)
    parts = []
    for first in range(0, numTrees, at_once):
        trees = min(at_once, numTrees - first)
        rows = (rng.integers(0, n, (trees, n)) if bootstrap else np.tile(np.arange(n), (trees, 1))).ravel()
        node, width, levels = np.repeat(np.arange(trees), n), trees, []
        for depth in range(maxDepth + 1):
            counts = np.bincount(2 * node + target[rows], minlength=2 * width).reshape(width, 2)
            weighted = counts * weights
            feature, cut = np.zeros(width, int), np.full(width, LEAF)
            levels.append((feature, cut, weighted[:, 1] / weighted.sum(axis=1)))
            least = max(minRowsToSplit, 2 * minInstancesPerNode)
            open_nodes = np.flatnonzero((counts.min(axis=1) > 0) & (counts.sum(axis=1) >= least))
            if depth == maxDepth or not len(open_nodes):
                break
            place = np.full(width, -1)
            place[open_nodes] = np.arange(len(open_nodes))
            kept = place[node] >= 0
            rows, node = rows[kept], place[node[kept]]
            found, cuts, gain = _best_splits(bins, target, rng, rows, node, counts[open_nodes], weights, minInstancesPerNode, randomCuts)
            split = gain > 1e-5  # less is rounding
            if not split.any():
                break
            feature[open_nodes[split]], cut[open_nodes[split]] = found[split], cuts[split]
            importance += np.bincount(found[split], gain[split], minlength=d)
            kept = split[node]
            rows, node = rows[kept], node[kept]
            node = 2 * (np.cumsum(split) - 1)[node] + (bins[rows, found[node]] > cuts[node])
            width = 2 * int(split.sum())
        parts.append(levels)
    feature, cut, value = _by_level(parts)
    total = importance.sum()
    importance = importance / total if total else np.full(d, 1 / d)
    return {"trees": np.array(numTrees), "feature": feature, "cut": cut, "value": value, "importance": importance}


def _best_splits(bins, target, rng, rows, node, counts, weights, least, random_cuts):
    """Feature, cut and gain of each node's best split by weighted Gini impurity."""
    k, d = len(counts), bins.shape[1]
    tried = math.ceil(math.sqrt(d))
    features = np.argpartition(rng.random((k, d)), tried - 1, axis=1)[:, :tried] if tried < d else np.tile(np.arange(d), (k, 1))
    base = BINS * (node + k * target[rows])
    # Rows of each class up to each bin, as (class, feature, node, bin).
    flat, row = bins.ravel(), d * rows
    counted = [np.bincount(base + flat.take(row + tries.take(node)), minlength=2 * k * BINS) for tries in np.ascontiguousarray(features.T)]
    below = np.array(counted, dtype=np.float32).reshape(tried, 2, k, BINS).cumsum(axis=3)
    zeros, ones = below[:, 0], below[:, 1]
    cuts = np.broadcast_to(np.arange(BINS - 1), (tried, k, BINS - 1))
    if random_cuts:
        # One cut for each feature, between the lowest and the highest value in the node.
        size = zeros + ones
        low, high = (size == 0).sum(axis=2), (size < size[:, :, -1:]).sum(axis=2)
        cuts = np.minimum(low + (rng.random((tried, k)) * (high - low)).astype(int), BINS - 2)[:, :, None]
        zeros, ones = (np.take_along_axis(part, cuts, axis=2) for part in (zeros, ones))
    else:
        zeros, ones = zeros[:, :, :-1], ones[:, :, :-1]
    all_zeros, all_ones = (counts[:, c].astype(np.float32)[:, None] for c in (0, 1))
    w0, w1 = weights.astype(np.float32)

    def impurity(zeros, ones):
        return zeros * ones / (w0 * zeros + w1 * ones + np.float32(1e-9))

    gain = impurity(all_zeros, all_ones) - impurity(zeros, ones) - impurity(all_zeros - zeros, all_ones - ones)
    if least > 1:
        size = zeros + ones
        gain[(size < least) | (all_zeros + all_ones - size < least)] = 0
    best, every = gain.argmax(axis=2), np.arange(k)
    most = np.take_along_axis(gain, best[:, :, None], axis=2)[:, :, 0]
    j = most.argmax(axis=0)
    best = best[j, every]
    return features[every, j], cuts[j, every, best], w0 * w1 * most[j, every].astype(float)


def _boost(
    bins: np.ndarray, target: np.ndarray, rng: np.random.Generator, maxIter: int, maxDepth: int, stepSize: float,
    subsamplingRate: float = 1.0, featureRate: float = 1.0, leafPenalty: float = 0.0,
) -> dict[str, np.ndarray]:
    """Boosted trees with Newton steps; rows and features are drawn anew for each tree."""
    n, d = bins.shape
    share = np.clip(target.mean(), 1e-6, 1 - 1e-6)
    start = math.log(share / (1 - share))
    score, penalty, importance = np.full(n, start), leafPenalty + 1e-9, np.zeros(d)
    n_rows, n_features = math.ceil(subsamplingRate * n), math.ceil(featureRate * d)
    parts = []
    for _ in range(maxIter):
        p = 1 / (1 + np.exp(-score))
        slope, bend = target - p, p * (1 - p)
        rows = np.sort(rng.permutation(n)[:n_rows])
        features = np.sort(rng.permutation(d)[:n_features])
        places = bins[np.ix_(rows, features)] + BINS * np.arange(n_features)
        slopes, bends = np.repeat(slope[rows], n_features), np.repeat(bend[rows], n_features)
        node, levels = np.zeros(n, int), []
        for depth in range(maxDepth):
            width = 2**depth
            at = (places + (BINS * n_features * node[rows])[:, None]).ravel()
            shape = (width, n_features, BINS)
            g, h = (np.bincount(at, part, minlength=math.prod(shape)).reshape(shape).cumsum(axis=2) for part in (slopes, bends))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (np.maximum(all_h - h, 0) + penalty) - all_g**2 / (all_h + penalty)
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            most = gain[np.arange(width), best]
            # A node without a useful split sends all its rows to the left.
            feature, cut = features[best // (BINS - 1)], np.where(most > 1e-9, best % (BINS - 1), BINS - 1)
            importance += np.bincount(feature, np.maximum(most, 0), minlength=d)
            levels.append((feature, cut, np.zeros(width)))
            node = 2 * node + (bins[np.arange(n), feature[node]] > cut[node])
        leaves = 2**maxDepth
        g, h = (np.bincount(node[rows], part[rows], minlength=leaves) for part in (slope, bend))
        value = (stepSize * g / (h + penalty)).astype(np.float32)
        levels.append((np.zeros(leaves, int), np.full(leaves, LEAF), value))
        score += value[node]
        parts.append(levels)
    feature, cut, value = _by_level(parts)
    importance = importance / importance.sum() if importance.sum() else np.full(d, 1 / d)
    return {"trees": np.array(maxIter), "start": np.array(start), "feature": feature, "cut": cut, "value": value, "importance": importance}
