"""Gradient-boosted trees for two classes, trained and applied with numpy.

Trees have a fixed depth and lie in flat arrays: the children of node i are
2i + 1 and 2i + 2.  Scoring steps all rows through all trees at once.  A feature
may be held monotonic: the score then never falls (+1) or never rises (-1) as
the feature grows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """``features``, ``limits`` and ``values`` have a row per tree and a column per node."""

    bias: float
    depth: int
    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """The log odds of class 1 for each row of ``x``."""
        total = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for features, limits, values in zip(self.features, self.limits, self.values, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += values[node]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -50, 50)))


def fit(x: np.ndarray, y: np.ndarray, monotonic: dict[int, int] | None = None, trees: int = 50, depth: int = 3, rate: float = 0.25, bins: int = 64, least: float = 2.0, l2: float = 1.0) -> Forest:
    """Fit a forest to rows ``x`` with classes ``y`` (0 or 1).

    With no rows or one class only, the forest is its bias: every row gets the share
    of class 1 in ``y`` (one half if there are none), smoothed by one row of each class.
    ``least`` is the smallest hessian sum of a child, so tiny groups make no leaf.
    """
    nodes = 2 ** (depth + 1) - 1
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Forest(bias, depth, *(np.zeros((0, nodes), kind) for kind in (np.int64, float, float)))
    signs = np.zeros(x.shape[1])
    for feature, sign in (monotonic or {}).items():
        signs[feature] = sign
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
    score, made = np.full(len(y), bias), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        features, limits, values = np.zeros(nodes, np.int64), np.full(nodes, np.inf), np.zeros(nodes)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        node = np.zeros(len(y), np.int64)
        values[0] = slope.sum() / (bend.sum() + l2)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            split = [None] * width
            for feature, column in enumerate(binned):
                cell = (node - first) * bins + column
                g, h = (np.cumsum(np.bincount(cell, w, width * bins).reshape(width, bins), 1) for w in (slope, bend))
                gr, hr = g[:, -1:] - g, h[:, -1:] - h
                lo, hi = low[first : first + width, None], high[first : first + width, None]
                left, right = np.clip(g / (h + l2), lo, hi), np.clip(gr / (hr + l2), lo, hi)
                whole = values[first : first + width, None]
                gain = sum(2 * v * a - v * v * (b + l2) for v, a, b in ((left, g, h), (right, gr, hr))) - (2 * whole * g[:, -1:] - whole**2 * (h[:, -1:] + l2))
                gain[(h < least) | (hr < least) | (signs[feature] * (right - left) < 0)] = 0
                gain = gain[:, : len(edges[feature])]
                if gain.shape[1]:
                    at = gain.argmax(1)
                    for k in np.flatnonzero(gain[np.arange(width), at] > best + 1e-9):
                        best[k] = gain[k, at[k]]
                        split[k] = (feature, edges[feature][at[k]], left[k, at[k]], right[k, at[k]])
            for k, found in enumerate(split):
                parent = first + k
                a, b = 2 * parent + 1, 2 * parent + 2
                low[[a, b]], high[[a, b]] = low[parent], high[parent]
                if found is None:
                    values[[a, b]] = values[parent]
                    continue
                features[parent], limits[parent], values[a], values[b] = found
                middle = (values[a] + values[b]) / 2
                if signs[found[0]] > 0:
                    high[a] = low[b] = middle
                elif signs[found[0]] < 0:
                    low[a] = high[b] = middle
            node = 2 * node + 1 + (x[np.arange(len(y)), features[node]] > limits[node])
        values *= rate
        score += values[node]
        made.append((features, limits, values))
    return Forest(bias, depth, *(np.stack(part) for part in zip(*made, strict=True)))
