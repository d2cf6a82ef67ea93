"""Small gradient-boosted trees for yes-or-no questions, as numpy arrays.

For models that are fitted to a bounded sample on one machine and then sent to
tasks that score whole batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth; node n has children 2n + 1 and 2n + 2.

    `feature` and `limit` hold a row of inner nodes per tree, `value` a row of
    leaves. A row goes right where its feature exceeds the limit.
    """

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, yes: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
            steadiness: float = 1.0) -> BoostedTrees:
        """Fit to `rows` (one column per feature) and their answers by logistic loss."""
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], 1)
        inner = 2**depth - 1
        feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
        value, score = np.zeros((trees, inner + 1)), np.zeros(len(rows))
        for t in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, bend, node = yes - chance, chance * (1 - chance), np.zeros(len(rows), np.int64)
            for n in range(inner):
                own = np.flatnonzero(node == n)
                best, parts = 1e-6, (slope[own].sum(), bend[own].sum())
                for f, c in enumerate(cuts):
                    left = [np.cumsum(np.bincount(binned[own, f], x[own], len(c) + 1))[:-1] for x in (slope, bend)]
                    gain = (left[0]**2 / (left[1] + steadiness) - parts[0]**2 / (parts[1] + steadiness)
                            + (parts[0] - left[0])**2 / (parts[1] - left[1] + steadiness))
                    if len(c) and gain.max() > best:
                        best, feature[t, n], limit[t, n] = gain.max(), f, c[gain.argmax()]
                node[own] = 2 * n + 1 + (rows[own, feature[t, n]] > limit[t, n])
            leaf = node - inner
            value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + steadiness)
            score += value[t][leaf]
        return cls(feature, limit, value)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of yes for each row."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):  # all rows are at the same depth
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return total
