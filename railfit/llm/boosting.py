"""Gradient-boosted trees for small labelled samples.

Trees of a fixed depth are fitted to the log-loss gradient over binned features.
A fitted model is a few arrays, small enough to travel with each task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: ``feature`` and ``cut`` per inner node, ``leaf`` values."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of ``x``."""
        score = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 3,
                      rate: float = 0.2, bins: int = 32, ridge: float = 1.0) -> BoostedTrees:
    """Fit to rows ``x`` with labels ``y`` in {0, 1}, both held in memory."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
    inner = 2 ** depth - 1
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    score = np.full(len(y), base)
    trees = []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            g, h = grad[here], hess[here]
            best, at = 1e-9, None
            for f, edges in enumerate(cuts):
                if len(edges) == 0 or len(here) < 2:
                    continue
                gl = np.cumsum(np.bincount(binned[here, f], g, len(edges) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[here, f], h, len(edges) + 1))[:-1]
                gain = (gl ** 2 / (hl + ridge) + (g.sum() - gl) ** 2 / (h.sum() - hl + ridge)
                        - g.sum() ** 2 / (h.sum() + ridge))
                if gain.max() > best:
                    best, at = gain.max(), (f, int(gain.argmax()))
            if at:
                feature[k], cut[k] = at[0], cuts[at[0]][at[1]]
            node[here] = 2 * k + 1 + (x[here, feature[k]] > cut[k])
        leaf_of = node - inner
        leaf = rate * np.bincount(leaf_of, grad, inner + 1) / (np.bincount(leaf_of, hess, inner + 1) + ridge)
        score += leaf[leaf_of]
        trees.append((feature, cut, leaf))
    return BoostedTrees(base, *(np.stack(part) for part in zip(*trees)))
