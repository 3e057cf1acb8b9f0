"""Gradient-boosted trees on small integer features, for use inside tasks."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Trees:
    """A sum of shallow trees over features of 0 to 31; the score is a log-odds.

    A tree of depth d is an array of splits ``(feature, limit)`` in level order and its leaf values.
    """

    depth: int = 3
    base: float = 0.0
    splits: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def _leaf(self, x: np.ndarray, splits: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(self.depth):
            feature, limit = splits[node].T
            node = 2 * node + 1 + (x[np.arange(len(x)), feature] > limit)
        return node - (2**self.depth - 1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        score = np.full(len(x), self.base)
        for splits, leaves in zip(self.splits, self.leaves):
            score += leaves[self._leaf(x, splits)]
        return 1 / (1 + np.exp(-score))


def _split(x: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[int, int]:
    """The feature and limit that lower the loss most."""
    best, found = 1e-9, (0, 31)
    total, mass = slope.sum(), weight.sum()
    for feature in range(x.shape[1]):
        s = np.bincount(x[:, feature], slope, 32).cumsum()[:-1]
        w = np.bincount(x[:, feature], weight, 32).cumsum()[:-1]
        gain = s**2 / (w + 1) + (total - s) ** 2 / (mass - w + 1) - total**2 / (mass + 1)
        if gain.max() > best:
            best, found = gain.max(), (feature, int(gain.argmax()))
    return found


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3, depth: int = 3) -> Trees:
    """Fit trees to features of 0 to 31 and labels 0 or 1 by second-order boosting of the logistic loss."""
    mean = (y.sum() + 1) / (len(y) + 2)
    model = Trees(depth, float(np.log(mean / (1 - mean))))
    for _ in range(rounds if len(y) else 0):
        p = model.probability(x)
        slope, weight = y - p, p * (1 - p)
        splits = np.tile([0, 31], (2**depth - 1, 1))
        node = np.zeros(len(x), dtype=np.int64)
        for n in range(len(splits)):
            here = node == n
            if here.any():
                splits[n] = _split(x[here], slope[here], weight[here])
                node[here] = 2 * n + 1 + (x[here, splits[n][0]] > splits[n][1])
        leaf = node - len(splits)
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, weight, 2**depth) + 1)
        model.splits.append(splits)
        model.leaves.append(leaves)
    return model
