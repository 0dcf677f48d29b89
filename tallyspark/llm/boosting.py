"""Gradient-boosted trees for a yes/no label over binned features, held in flat arrays.

All trees have the same depth, so node k's children are nodes 2k+1 and 2k+2 and scoring is a few
array look-ups per level for all rows at once.  Split search sums gradients per feature bin.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, TREES, BINS = 4, 120, 64
RATE, SHRINK, LEAST_ROWS = 0.1, 2.0, 5.0


@dataclass
class Trees:
    """features and limits per (tree, inner node), values per (tree, leaf)."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """The summed leaf values of each row of ``x`` (rows by features)."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.features.shape[1]
        for features, limits, values in zip(self.features, self.limits, self.values):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += values[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def _best_splits(binned: np.ndarray, node: np.ndarray, nodes: int, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, the feature and last left bin that lower the loss most."""
    gains = np.zeros((binned.shape[1], nodes, BINS))
    for feature in range(binned.shape[1]):
        slot = node * BINS + binned[:, feature]
        g = np.bincount(slot, gradient, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        h = np.bincount(slot, weight, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        n = np.bincount(slot, minlength=nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
        gain = g ** 2 / (h + SHRINK) + rest_g ** 2 / (rest_h + SHRINK) - g[:, -1:] ** 2 / (h[:, -1:] + SHRINK)
        gains[feature] = np.where((n >= LEAST_ROWS) & (n[:, -1:] - n >= LEAST_ROWS), gain, 0)
    best = gains.transpose(1, 0, 2).reshape(nodes, -1).argmax(axis=1)
    return best // BINS, np.where(gains.max(axis=(0, 2)) > 1e-9, best % BINS, BINS - 1)


def fit(x: np.ndarray, label: np.ndarray) -> Trees:
    """Fit trees to a 0/1 label; without rows or with one label only, the result is a constant."""
    share = (label.sum() + 0.5) / (len(label) + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** DEPTH - 1
    if len(np.unique(label)) < 2:
        return Trees(start, np.zeros((0, inner), dtype=np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    limits_of = np.full((x.shape[1], BINS), np.inf)
    for feature, e in enumerate(edges):
        limits_of[feature, :len(e)] = e
    score, rows = np.full(len(x), start), np.arange(len(x))
    features, limits, values = np.zeros((TREES, inner), dtype=np.int64), np.zeros((TREES, inner)), np.zeros((TREES, inner + 1))
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = label - chance, chance * (1 - chance)
        node = np.zeros(len(x), dtype=np.int64)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            feature, bin_ = _best_splits(binned, node, count, gradient, weight)
            features[tree, first:first + count], limits[tree, first:first + count] = feature, limits_of[feature, bin_]
            node = 2 * node + (binned[rows, feature[node]] > bin_[node])
        values[tree] = RATE * np.bincount(node, gradient, inner + 1) / (np.bincount(node, weight, inner + 1) + SHRINK)
        score += values[tree][node]
    return Trees(start, features, limits, values)
