"""A geometric near-neighbour access tree (GNAT) over points with integer components.

Each node takes a few split points far from each other and deals the other points to their
nearest one. It stores how near and how far the points of every child lie from every split
point. One distance to a split point then rules out all children whose range it cannot reach.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: Relative allowance for rounding square roots; ranges are widened by it, never narrowed.
ROUNDING = 1e-12


class Tree:
    """Nearest points by squared Euclidean distance; ties go to the lower index.

    Squared distances are compared as integers. Only ruling out subtrees uses roots, and
    only where a subtree is farther than the best point by more than rounding can explain,
    so points at equal distance are always compared.
    """

    def __init__(self, points: np.ndarray, which: np.ndarray | None = None) -> None:
        self.points = points
        which = np.arange(len(points)) if which is None else which
        own = points[which]
        first, found = 0, []
        gap = np.full(len(which), np.iinfo(np.int64).max)
        while len(found) < min(FANOUT, len(which)):
            found.append(first)
            gap = np.minimum(gap, _squared(own, own[first]))
            gap[found] = -1
            first = int(gap.argmax())
        self.splits = which[found]
        apart = np.stack([_squared(own, own[s]) for s in found])
        child = apart.argmin(axis=0)
        child[found] = np.arange(len(found))
        inner = np.ones(len(which), bool)
        inner[found] = False
        roots = np.sqrt(apart.astype(np.float64))
        size = len(found)
        # A split point has its distance taken before its own child is searched.
        self.low, self.high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for c in range(size):
            members = child == c
            for s in range(size):
                if (held := roots[s][members & inner] if s == c else roots[s][members]).size:
                    self.low[s, c], self.high[s, c] = held.min() * (1 - ROUNDING), held.max() * (1 + ROUNDING)
        self.children = [Tree(points, which[(child == c) & inner]) if ((child == c) & inner).any() else None for c in range(size)]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the index of its nearest point and the squared distance to it."""
        index = np.full(len(queries), len(self.points))
        least = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), index, least)
        return index, least

    def _search(self, queries: np.ndarray, rows: np.ndarray, index: np.ndarray, least: np.ndarray) -> None:
        open_ = np.ones((len(self.splits), len(rows)), bool)
        for s, point in enumerate(self.splits.tolist()):
            here = np.flatnonzero(open_[s])
            at = rows[here]
            found = _squared(queries[at], self.points[point])
            better = (found < least[at]) | (found == least[at]) & (point < index[at])
            index[at[better]], least[at[better]] = point, found[better]
            away, reach = np.sqrt(found.astype(np.float64)), np.sqrt(least[at].astype(np.float64))
            slack = (away + reach) * ROUNDING
            inside = (away - reach - slack <= self.high[s][:, None]) & (away + reach + slack >= self.low[s][:, None])
            open_[:, here] &= inside
        for child, rest in zip(self.children, open_):
            if child is not None and rest.any():
                child._search(queries, rows[rest], index, least)


def _squared(points: np.ndarray, one: np.ndarray) -> np.ndarray:
    away = points - one
    return np.einsum("ij,ij->i", away, away)
