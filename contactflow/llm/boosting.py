"""Gradient-boosted trees for small numeric tables, trained in memory and applied inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """Full binary trees of equal depth: a row goes right where its feature is above the cut."""

    start: float
    feature: np.ndarray  # tree x inner node
    cut: np.ndarray
    leaf: np.ndarray  # tree x leaf

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            score += leaf[node - len(feature)] if len(rows) else 0
        return 1 / (1 + np.exp(-score))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> Trees:
    """Fit logistic loss by Newton steps on features cut at quantiles; labels are 0 or 1."""
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)], axis=1)
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    score = np.full(len(rows), np.log(mean / (1 - mean)))
    inner = 2 ** depth - 1
    made = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for here in range(inner):
            mine = np.flatnonzero(node == here)
            best = 1e-9
            for f, c in enumerate(cuts):
                g = np.cumsum(np.bincount(binned[mine, f], slope[mine], len(c) + 1))
                h = np.cumsum(np.bincount(binned[mine, f], bend[mine], len(c) + 1))
                gain = (g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1))[:-1]
                if len(gain) and gain.max() > best:
                    best, feature[here], cut[here] = gain.max(), f, c[gain.argmax()]
            node[mine] = 2 * here + 1 + (rows[mine, feature[here]] > cut[here])
        leaf_of = node - inner
        leaf = rate * np.bincount(leaf_of, slope, inner + 1) / (np.bincount(leaf_of, bend, inner + 1) + 1)
        score += leaf[leaf_of]
        made.append((feature, cut, leaf))
    return Trees(float(np.log(mean / (1 - mean))), *(np.array(x) for x in zip(*made)))
