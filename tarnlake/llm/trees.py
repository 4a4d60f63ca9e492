"""Gradient-boosted trees for binary labels, trained and scored with numpy.

Trees are complete binary trees of one depth, flattened level by level into
node arrays, so a batch of rows walks all trees with a few array lookups.
Chosen features can be forced to only raise (+1) or only lower (-1) the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``threshold`` have a row per tree and a column per inner node."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        margin = np.full(len(rows), self.base)
        inner = self.feature.shape[1]
        everyone = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[everyone, feature[node]] > threshold[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))


def train(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 80, depth: int = 3,
          rate: float = 0.2, bins: int = 64, smoothing: float = 1.0, least_rows: int = 5) -> Forest:
    """Fit by Newton boosting over quantile bins.

    A split that breaks a feature's direction is refused, and the midpoint of
    the two children's values bounds everything below them, so the constraint
    holds for whole trees and their sum. With one class only, or no rows, the
    forest returns the (smoothed) share of label 1.
    """
    count, width = rows.shape
    share = (labels.sum() + 0.5) / (count + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if count == 0 or labels.min() == labels.max():
        return Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(edges[j], rows[:, j], "left") for j in range(width)], 1)
    cells = binned + np.arange(width) * bins
    margin = np.full(count, base)
    built = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(count, np.int64)
        for k in range(inner):
            here = node == k
            low[2 * k + 1:2 * k + 3], high[2 * k + 1:2 * k + 3] = low[k], high[k]
            if here.sum() >= 2 * least_rows:
                split = _best_split(cells[here], slope[here], curve[here], width, bins, monotone,
                                    low[k], high[k], smoothing, least_rows)
                if split:
                    feature[k], cut, left, right = split
                    threshold[k] = edges[feature[k]][cut]
                    middle = (left + right) / 2
                    if monotone[feature[k]] > 0:
                        high[2 * k + 1] = low[2 * k + 2] = middle
                    elif monotone[feature[k]] < 0:
                        low[2 * k + 1] = high[2 * k + 2] = middle
            node[here] = 2 * k + 1 + (rows[here, feature[k]] > threshold[k])
        at = node - inner
        value = np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + smoothing)
        leaf = rate * np.clip(value, low[inner:], high[inner:])
        margin += leaf[at]
        built.append((feature, threshold, leaf))
    return Forest(*(np.stack(part) for part in zip(*built, strict=True)), base)


def _best_split(cells, slope, curve, width, bins, monotone, low, high, smoothing, least_rows):
    """Feature, cut and child values with the largest gain, or None."""
    flat = cells.ravel()
    sums = [np.bincount(flat, np.repeat(w, width), width * bins).reshape(width, bins)
            for w in (slope, curve, np.ones(len(slope)))]
    left = [np.cumsum(s, 1)[:, :-1] for s in sums]
    right = [s.sum(1, keepdims=True) - part for s, part in zip(sums, left, strict=True)]
    value = [np.clip(g / (h + smoothing), low, high) for g, h, _ in (left, right)]
    gain = sum(g * v - (h + smoothing) * v * v / 2 for (g, h, _), v in zip((left, right), value, strict=True))
    whole = np.clip(slope.sum() / (curve.sum() + smoothing), low, high)
    gain = gain - (slope.sum() * whole - (curve.sum() + smoothing) * whole * whole / 2)
    allowed = (left[2] >= least_rows) & (right[2] >= least_rows)
    allowed &= (value[1] - value[0]) * monotone[:, None] >= 0
    gain = np.where(allowed, gain, -np.inf)
    best = int(np.argmax(gain))
    feature, cut = divmod(best, bins - 1)
    if not gain[feature, cut] > 1e-9:
        return None
    return feature, cut, value[0][feature, cut], value[1][feature, cut]
