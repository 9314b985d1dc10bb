"""Gradient-boosted trees for a bounded training table, with monotonic constraints.

Fitted trees are flattened into NumPy arrays (one row per tree, nodes in
breadth-first order), so tasks score whole blocks of rows without Python
loops over rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass
class Trees:
    """``feature`` and ``threshold`` hold the inner nodes, ``value`` the leaves; a row goes right when above the threshold."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(rows), self.start)
        depth = (self.feature.shape[1] + 1).bit_length() - 1
        at = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: Sequence[int] | None = None,
    n_trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    ridge: float = 2.0,
    weights: np.ndarray | None = None,
) -> Trees:
    """Boosted trees for labels 0 and 1 by second-order log-loss steps over binned features.

    ``monotone``: per feature 1 (the score may only rise with it), -1 (only
    fall) or 0. Bounds on leaf values are handed down the tree, so the
    constraint holds for the whole ensemble. With one class only, every row
    gets nearly that class's probability.
    """
    n, width = rows.shape
    signs = np.zeros(width, int) if monotone is None else np.asarray(monotone)
    weight = np.ones(n) if weights is None else weights
    cuts = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, _BINS)[1:-1])) if n else np.zeros(0) for k in range(width)]
    binned = np.column_stack([np.searchsorted(c, rows[:, k]) for k, c in enumerate(cuts)]) if n else np.zeros((0, width), int)
    share = (weight @ labels + 0.5) / (weight.sum() + 1.0)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((n_trees, inner), np.int64)
    threshold = np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, leaves))
    total = np.full(n, start)
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = weight * (labels - p), weight * p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])
        for level in range(depth):
            here, offset = 2**level, 2**level - 1
            best = np.zeros(here)
            pick_feature, pick_bin = np.zeros(here, np.int64), np.full(here, _BINS)
            mid = np.zeros(here)
            for k in range(width):
                cell = node * _BINS + binned[:, k]
                g = np.bincount(cell, slope, here * _BINS).reshape(here, _BINS).cumsum(1)
                h = np.bincount(cell, bend, here * _BINS).reshape(here, _BINS).cumsum(1)
                gr, hr = g[:, -1:] - g, h[:, -1:] - h
                left = np.clip(g / (h + ridge), low[:, None], high[:, None])
                right = np.clip(gr / (hr + ridge), low[:, None], high[:, None])
                whole = np.clip(g[:, -1] / (h[:, -1] + ridge), low, high)

                def gain(g, h, v):
                    return g * v - 0.5 * (h + ridge) * v * v

                gains = gain(g, h, left) + gain(gr, hr, right) - gain(g[:, -1], h[:, -1], whole)[:, None]
                gains[(h < 1e-3) | (hr < 1e-3) | (signs[k] * (right - left) < 0)] = 0
                top = gains.argmax(1)
                gained = gains[np.arange(here), top]
                won = gained > best + 1e-9
                best[won], pick_feature[won], pick_bin[won] = gained[won], k, top[won]
                mid[won] = ((left + right) / 2)[np.arange(here), top][won]
            split = pick_bin < _BINS
            feature[tree, offset : offset + here] = pick_feature
            threshold[tree, offset : offset + here] = [
                cuts[k][b] if s and b < len(cuts[k]) else np.inf
                for k, b, s in zip(pick_feature, pick_bin, split, strict=True)
            ]
            node = 2 * node + (binned[np.arange(n), pick_feature[node]] > pick_bin[node])
            sign = np.where(split, signs[pick_feature], 0)
            low = np.column_stack([np.where(sign < 0, mid, low), np.where(sign > 0, mid, low)]).ravel()
            high = np.column_stack([np.where(sign > 0, mid, high), np.where(sign < 0, mid, high)]).ravel()
        g, h = np.bincount(node, slope, leaves), np.bincount(node, bend, leaves)
        value[tree] = rate * np.clip(g / (h + ridge), low, high)
        total += value[tree][node]
    return Trees(start, feature, threshold, value)
