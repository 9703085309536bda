"""Gradient-boosted decision trees for small numeric tables.

Used inside Spark tasks to score candidates as they are found, after a fit on a bounded
table of examples.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Logistic boosting with trees of depth two over binned features."""

    rounds: int = 40
    rate: float = 0.3
    least: int = 5
    base: float = 0.0
    trees: list[tuple] = field(default_factory=list)

    def _split(self, x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> tuple[int, float] | None:
        """The feature and cut that lower the loss most."""
        best, found = 1e-6, None
        whole = gradient.sum() ** 2 / (hessian.sum() + 1)
        for k in range(x.shape[1]):
            cuts = np.unique(np.quantile(x[:, k], np.linspace(0, 1, 33)))[:-1]
            if not len(cuts):
                continue
            place = np.searchsorted(cuts, x[:, k], "left")  # rows at or below cut i have place <= i
            g, h, n = (np.cumsum(np.bincount(place, w, len(cuts) + 1))[:-1] for w in (gradient, hessian, None))
            gain = g**2 / (h + 1) + (gradient.sum() - g) ** 2 / (hessian.sum() - h + 1) - whole
            gain[(n < self.least) | (len(x) - n < self.least)] = 0
            if gain.max() > best:
                best, found = gain.max(), (k, float(cuts[gain.argmax()]))
        return found

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base, self.trees = float(np.log(share / (1 - share))), []
        margin = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            gradient, hessian = y - p, p * (1 - p)
            top = self._split(x, gradient, hessian)
            if top is None:
                break
            sides = []
            for side in (x[:, top[0]] <= top[1], x[:, top[0]] > top[1]):
                cut = self._split(x[side], gradient[side], hessian[side]) or (0, np.inf)
                low = side & (x[:, cut[0]] <= cut[1])
                sides.append((cut, *(self.rate * gradient[part].sum() / (hessian[part].sum() + 1) for part in (low, side & ~low))))
            self.trees.append((top, *sides))
            margin += self._step(x, self.trees[-1])
        return self

    @staticmethod
    def _step(x: np.ndarray, tree: tuple) -> np.ndarray:
        (k, cut), *sides = tree
        below, above = (np.where(x[:, c[0]] <= c[1], low, high) for c, low, high in sides)
        return np.where(x[:, k] <= cut, below, above)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        return 1 / (1 + np.exp(-self.base - sum((self._step(x, t) for t in self.trees), np.zeros(len(x)))))
