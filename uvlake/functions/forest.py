"""Regression forests for many small groups, each fitted inside one Spark task.

Spark ML fits one forest at a time with all executors, which suits one large model and
not thousands of small ones. Here the rows of a group are its distinct features with
the mean label and a weight, a few thousand at most per year of hourly history.
Arrays only: a tree lists its nodes level by level, node i having 2i + 1 and 2i + 2
below it.
"""

from __future__ import annotations

import numpy as np

NO_SPLIT = -1


def _best_splits(bins: np.ndarray, node: np.ndarray, nodes: int, weight: np.ndarray, total: np.ndarray, width: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level the feature and bin that lower the squared error most."""
    best = np.zeros(nodes)
    feature, cut = np.full(nodes, NO_SPLIT), np.zeros(nodes, dtype=int)
    for f in range(bins.shape[1]):
        cell = node * width + bins[:, f]
        w, y = (np.bincount(cell, values, nodes * width).reshape(nodes, width).cumsum(axis=1)
                for values in (weight, total))
        all_w, all_y = w[:, -1:], y[:, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = y ** 2 / w + (all_y - y) ** 2 / (all_w - w) - all_y ** 2 / all_w
        gain[(w <= 0) | (w >= all_w)] = 0
        at = gain.argmax(axis=1)
        found = gain[np.arange(nodes), at]
        # Gains below this are rounding.
        better = found > np.maximum(best, 1e-9 * np.abs(all_y[:, 0]))
        best[better], feature[better], cut[better] = found[better], f, at[better]
    return feature, cut


def fit_forest(features: np.ndarray, label: np.ndarray, weight: np.ndarray, trees: int, depth: int, max_bins: int,
               seed: int) -> dict[str, np.ndarray]:
    """Fit ``trees`` trees, each on a bootstrap sample of the weighted rows.

    Returns ``feature``, ``cut`` and ``value``, one entry per node and tree; values up
    to the cut go to the lower branch. The order of the rows counts, so sort them.
    """
    rng = np.random.default_rng(seed)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, max_bins + 1)[1:-1], method="lower"))
             for column in features.T]
    bins = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, features.T)], axis=1)
    size = 2 ** (depth + 1) - 1
    feature = np.full((trees, size), NO_SPLIT, dtype=np.int32)
    cut, value = np.zeros((trees, size)), np.zeros((trees, size))
    for tree in range(trees):
        drawn = rng.poisson(weight).astype(float)
        if not drawn.any():
            drawn = weight
        rows = np.flatnonzero(drawn)
        node = np.zeros(len(rows), dtype=int)
        for level in range(depth + 1):
            first, nodes = 2 ** level - 1, 2 ** level
            w, y = drawn[rows], drawn[rows] * label[rows]
            reached = np.bincount(node, w, nodes)
            value[tree, first:first + nodes] = np.bincount(node, y, nodes) / np.maximum(reached, 1e-300)
            if level == depth or not len(rows):
                break
            split, at = _best_splits(bins[rows], node, nodes, w, y, max_bins)
            feature[tree, first:first + nodes] = split
            for f, edge in enumerate(edges):
                mine = np.flatnonzero(split == f)
                cut[tree, first + mine] = edge[at[mine]]
            goes_on = split[node] != NO_SPLIT
            rows, node = rows[goes_on], node[goes_on]
            node = 2 * node + (bins[rows, split[node]] > at[node])
    return {"feature": feature.ravel(), "cut": cut.ravel(), "value": value.ravel()}


def predict_forest(forest: dict[str, np.ndarray], features: np.ndarray, trees: int) -> np.ndarray:
    """The mean of all trees' values for each row of ``features``."""
    feature, cut, value = (np.asarray(forest[name]).reshape(trees, -1) for name in ("feature", "cut", "value"))
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for tree in range(trees):
        node = np.zeros(len(features), dtype=int)
        while True:
            split = feature[tree, node]
            inner = split != NO_SPLIT
            if not inner.any():
                break
            above = features[rows, np.maximum(split, 0)] > cut[tree, node]
            node = np.where(inner, 2 * node + 1 + above, node)
        total += value[tree, node]
    return total / trees
