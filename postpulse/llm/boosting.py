"""Small gradient-boosted trees for two classes."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of a fixed depth. Tree t sends a row left or right ``depth``
    times by (feature, cut) and adds the value of the leaf it ends in."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 12) -> None:
        self.trees, self.depth, self.rate, self.cuts = trees, depth, rate, cuts
        self.splits: list[list[tuple[int, float]]] = []
        self.leaves: list[np.ndarray] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 2)[1:-1])) for column in x.T]
        tests = [(f, cut, x[:, f] > cut) for f, column in enumerate(edges) for cut in column]
        score = np.zeros(len(x))
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            splits, leaf = [], np.zeros(len(x), dtype=int)
            for level in range(self.depth):
                # One test per level, the one that tells most over all leaves.
                def gain(right: np.ndarray) -> float:
                    at = 2 * leaf + right
                    g, h = np.bincount(at, slope, 2 << level), np.bincount(at, curve, 2 << level)
                    return float((g**2 / (h + 1)).sum())

                f, cut, right = max(tests, key=lambda t: gain(t[2]))
                splits.append((f, float(cut)))
                leaf = 2 * leaf + right
            size = 1 << self.depth
            value = self.rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + 1)
            self.splits.append(splits)
            self.leaves.append(value)
            score += value[leaf]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1."""
        total = np.zeros(len(x))
        for splits, leaves in zip(self.splits, self.leaves):
            at = np.zeros(len(x), dtype=int)
            for f, cut in splits:
                at = 2 * at + (x[:, f] > cut)
            total += leaves[at]
        return total
