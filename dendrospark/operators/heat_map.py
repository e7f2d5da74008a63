"""The order of a merge tree's leaves that puts the closest points side by side.

Turning a merge's two children leaves the tree as it is. For every two leaves that can end a cluster's row, the shortest
way through the cluster follows from its children's: a shortest-path product of tables. Each pair of points is the two
ends of one cluster only, so all tables together are as large as the distance matrix.
"""

from __future__ import annotations

from math import fsum
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dendrospark.operators.kernels import leaf_starts


def shortest_product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The smallest ``first[i, m] + second[m, j]`` over m, for all i and j; loops over the shortest of the three sides."""
    rows, inner, columns = *first.shape, second.shape[1]
    if inner <= min(rows, columns):
        out = first[:, :1] + second[:1]
        for m in range(1, inner):
            np.minimum(out, first[:, m : m + 1] + second[m], out=out)
        return out
    if rows <= columns:
        return np.stack([(row[:, None] + second).min(0) for row in first])
    return np.stack([(first + column).min(1) for column in second.T], axis=1)


class LeafRows:
    """Shortest rows of the leaves under every merge of one tree.

    Leaves are numbered as the tree first lists them, so each cluster is a range. ``between[u, w]`` is the length of the
    shortest row from u to w through the smallest cluster that holds both.
    """

    def __init__(self, merges: pd.DataFrame, pairs: pd.DataFrame):
        merges = merges.sort_values("step")
        starts, sizes = leaf_starts(merges), dict(zip(merges["cluster_id"].tolist(), merges["size"].tolist()))
        leaves = [node for node in starts if node not in sizes]
        self.points = np.empty(len(leaves), np.int64)
        self.points[[starts[leaf] for leaf in leaves]] = leaves
        order = np.argsort(self.points)
        at = lambda end: order[np.searchsorted(self.points, pairs[end], sorter=order)]
        src, dst = at("src"), at("dst")
        self.dist = np.zeros((len(leaves), len(leaves)))
        self.dist[src, dst] = self.dist[dst, src] = pairs["dist"]
        self.between = np.zeros_like(self.dist)
        span = lambda node: slice(starts[node], starts[node] + sizes.get(node, 1))
        self.halves = {}  # range of a cluster -> ranges of its children
        for cluster, left, right in merges[["cluster_id", "left_id", "right_id"]].to_numpy().tolist():
            a, b = span(left), span(right)
            self._join(a, b)
            self.halves[span(cluster).start, span(cluster).stop] = a, b

    def _far_ends(self, part: slice) -> list[tuple[slice, slice]]:
        """Where a row through the range may start, with where it may then end."""
        if part.stop - part.start == 1:
            return [(part, part)]
        a, b = self.halves[part.start, part.stop]
        return [(a, b), (b, a)]

    def _join(self, a: slice, b: slice) -> None:
        crossing = np.empty((a.stop - a.start, b.stop - b.start))
        for near, far in self._far_ends(a):
            crossing[near.start - a.start : near.stop - a.start] = shortest_product(self.between[near, far], self.dist[far, b])
        for near, far in self._far_ends(b):
            self.between[a, near] = shortest_product(crossing[:, far.start - b.start : far.stop - b.start], self.between[far, near])
        self.between[b, a] = self.between[a, b].T

    def _other_side(self, part: slice, leaf: int) -> slice:
        return next(far for near, far in self._far_ends(part) if near.start <= leaf < near.stop)

    def best(self) -> list[int]:
        """Places of the leaves in one shortest row."""
        n = len(self.points)
        a, b = self.halves[0, n]
        u, w = np.unravel_index(np.argmin(self.between[a, b]), (a.stop - a.start, b.stop - b.start))
        row, waiting = [], [(slice(0, n), int(u) + a.start, int(w) + b.start)]
        while waiting:
            part, u, w = waiting.pop()
            if part.stop - part.start == 1:
                row.append(u)
                continue
            a, b = self.halves[part.start, part.stop]
            if u >= a.stop:
                a, b = b, a
            ends, begins = self._other_side(a, u), self._other_side(b, w)
            ways = self.between[u, ends][:, None] + self.dist[ends, begins] + self.between[begins, w]
            m, k = np.unravel_index(np.argmin(ways), ways.shape)
            waiting += [(b, int(k) + begins.start, w), (a, u, int(m) + ends.start)]
        return row


def closest_leaf_order(pairs: DataFrame, merges: DataFrame) -> DataFrame:
    """(matrix_id, leaf_order, total_dist): the allowed leaf order whose neighbours lie closest, and their summed distances.

    ``pairs`` gives a distance for every two points and ``merges`` one whole tree per matrix. A matrix is ordered in one
    task, which holds two square tables of its points and works in proportion to the cube of their number at most.
    """

    def order(key: tuple[Any, ...], distances: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
        if tree.empty:
            return pd.DataFrame({"matrix_id": [], "leaf_order": [], "total_dist": []})
        rows = LeafRows(tree, distances)
        best = rows.best()
        return pd.DataFrame({"matrix_id": key[0], "leaf_order": [rows.points[best]], "total_dist": fsum(rows.dist[best[:-1], best[1:]])})

    distances = pairs.select("matrix_id", "src", "dst", "dist").groupBy("matrix_id")
    trees = merges.select("matrix_id", "step", "cluster_id", "left_id", "right_id", "size").groupBy("matrix_id")
    return distances.cogroup(trees).applyInPandas(order, "matrix_id long, leaf_order array<long>, total_dist double")
