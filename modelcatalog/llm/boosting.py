"""Gradient-boosted trees for yes-or-no questions over small whole numbers.

Training rows are a bounded sample in the driver's memory; the trees are a few
kilobytes that tasks apply to any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth, each adding to the log-odds of "yes"."""

    depth: int = 4
    rate: float = 0.3
    start: float = 0.0
    #: Per tree: the feature and the largest value that goes left for each inner node, and the leaves.
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, rows: np.ndarray, yes: np.ndarray, trees: int = 40, smooth: float = 1.0) -> "BoostedTrees":
        """Learn from ``rows`` (values 0 to 31) by logistic loss, one Newton step a leaf."""
        share = np.clip(yes.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        odds = np.full(len(rows), self.start)
        every, binary = np.arange(len(rows)), np.flatnonzero(rows.max(axis=0) <= 1)
        flags, wide = rows[:, binary].astype(float), np.flatnonzero(rows.max(axis=0) > 1)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-odds))
            slope, curve = yes - p, p * (1 - p)
            at = np.zeros(len(rows), np.int64)
            features, cuts = [], []
            for level in range(self.depth):
                nodes = 1 << level
                gain, cut = np.full((rows.shape[1], nodes), -1.0), np.zeros((rows.shape[1], nodes), np.int64)
                # Sums over the rows that have a flag, for all flags at once.
                split = np.zeros((2 * nodes, len(rows)))
                split[at, every], split[at + nodes, every] = slope, curve
                right, total = split @ flags, split.sum(axis=1)[:, None]
                (g, h), (all_g, all_h) = np.split(right, 2), np.split(total, 2)
                gain[binary] = (g ** 2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth)).T
                for f in wide:
                    bins = at * 32 + rows[:, f]
                    g, h = (np.bincount(bins, w, nodes * 32).reshape(nodes, 32).cumsum(axis=1) for w in (slope, curve))
                    worth = g ** 2 / (h + smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smooth)
                    cut[f] = worth.argmax(axis=1)
                    gain[f] = worth.max(axis=1)
                best = gain.argmax(axis=0)
                features.append(best)
                cuts.append(cut[best, np.arange(nodes)])
                at = 2 * at + (rows[every, best[at]] > cuts[-1][at])
            g, h = (np.bincount(at, w, 1 << self.depth) for w in (slope, curve))
            leaves = self.rate * g / (h + smooth)
            self.trees.append((np.concatenate(features), np.concatenate(cuts), leaves))
            odds += leaves[at]
        return self

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, cuts, leaves in self.trees:
            at = np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                node = at + (1 << level) - 1
                at = 2 * at + (rows[every, features[node]] > cuts[node])
            out += leaves[at]
        return out
