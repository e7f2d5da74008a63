"""In-task numerical kernels.

These functions run inside one Spark task on one bounded group (a partition
chunk of edges, one small matrix, or a contracted table whose size was checked
before it was handed over). They never see a whole unbounded table: the Spark
operators in this package decide what reaches them.

All edge orders are total: ``(key, src, dst)`` where ``key`` is the distance
for "closest first" and the negated distance for "farthest first".
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, MutableSequence, Sequence
from fractions import Fraction
from math import isqrt

import numpy as np
import pandas as pd


def _find(parent: MutableSequence[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def edge_order(src: np.ndarray, dst: np.ndarray, dist: np.ndarray, descending: bool) -> np.ndarray:
    """Indices that sort edges by (dist, src, dst), or (-dist, src, dst)."""
    key = -dist if descending else dist
    return np.lexsort((dst, src, key))


def spanning_forest_mask(
    src: np.ndarray, dst: np.ndarray, dist: np.ndarray, descending: bool = False,
    ends: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Boolean mask of the edges in the minimum (or maximum) spanning forest.

    Edges that close a cycle when taken in the total order are dropped. Under
    a strict total order the forest is unique, so running this on any subset of
    a graph keeps every edge of the whole graph's forest that lies in the
    subset (the filtering property used to shrink partitions before a shuffle).
    ``ends`` names the clusters that the edges join, if these are no longer their points.
    """
    keep = np.zeros(len(src), dtype=bool)
    if len(src):
        ids, ends_at = np.unique(np.concatenate(ends or [src, dst]), return_inverse=True)
        order = edge_order(src, dst, dist, descending)
        keep[order[joining_edges(ends_at[: len(src)][order], ends_at[len(src):][order], len(ids))[0]]] = True
    return keep


def joining_edges(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which edges join two clusters when edges merge clusters in the given order, and each vertex's cluster at the end.

    Vertices are 0..n-1, and a cluster is named by any number of its own. All clusters take their first edge that leads out
    at once (Borůvka's algorithm), which finds the edges that taking one at a time would, with a few arrays for memory.
    """
    cluster, edge, joins = np.arange(n), np.arange(len(a)), np.zeros(len(a), bool)
    while True:
        out = a != b
        a, b, edge = a[out], b[out], edge[out]
        if not len(edge):
            return np.flatnonzero(joins), cluster
        first, place = np.full(n, len(edge)), np.arange(len(edge))
        np.minimum.at(first, a, place)
        np.minimum.at(first, b, place)
        joined = np.flatnonzero(first < len(edge))
        first = first[joined]
        joins[edge[first]] = True
        up = np.arange(n)
        up[joined] = a[first] + b[first] - joined
        # Two clusters that took the same edge: the smaller one becomes the root.
        roots = joined[(up[up[joined]] == joined) & (joined < up[joined])]
        up[roots] = roots
        while True:
            higher = up[up]
            if np.array_equal(higher, up):
                break
            up = higher
        # Clusters are numbered anew, so that the arrays shrink with them.
        number = np.cumsum(up == np.arange(n)) - 1
        up, n = number[up], int(number[-1]) + 1
        a, b, cluster = up[a], up[b], up[cluster]


def grid_forest(values: np.ndarray, left: np.ndarray, right: np.ndarray | None, descending: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spanning-tree edges (src, dst, dist) of a whole grid of finite distances, without listing or sorting its pairs.

    ``values`` holds the distances of ``left`` ids (rows) to ``right`` ids (columns), or among the ``left`` ids when
    ``right`` is None. Prim's algorithm under the same total order as :func:`spanning_forest_mask`, so the edges are
    the same.
    """
    rows = len(left)
    ids = left if right is None else np.concatenate([left, right])
    n = len(ids)
    if n < 2 or not values.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    keys = -values if descending else values
    columns = np.ascontiguousarray(keys.T)
    place = np.empty(n, np.int64)
    place[np.argsort(ids, kind="stable")] = np.arange(n)
    best, pair, origin = np.full(n, np.inf), np.full(n, n * n), np.zeros(n, np.int64)
    free = np.ones(n, bool)
    at, src, dst, dist = 0, [], [], []
    while True:
        free[at], best[at] = False, np.inf
        if right is None:
            side, row = slice(0, n), keys[at]
        else:
            side, row = (slice(rows, n), keys[at]) if at < rows else (slice(0, rows), columns[at - rows])
        others = place[side]
        named = np.minimum(others, place[at]) * n + np.maximum(others, place[at])
        closer = free[side] & ((row < best[side]) | ((row == best[side]) & (named < pair[side])))
        best[side][closer], pair[side][closer], origin[side][closer] = row[closer], named[closer], at
        if len(src) == n - 1:
            break
        nearest = np.flatnonzero(best == best.min())
        at = int(nearest[pair[nearest].argmin()])
        src.append(origin[at])
        dst.append(at)
        dist.append(best[at])
    a, b = ids[src], ids[dst]
    return np.minimum(a, b), np.maximum(a, b), -np.array(dist) if descending else np.array(dist)


def kept_in_chunks(
    batches: Iterable[pd.DataFrame], keep: Callable[[pd.DataFrame], pd.DataFrame], chunk_rows: int = 1_000_000
) -> Iterator[pd.DataFrame]:
    """Apply a filter such as a spanning forest to a whole partition without holding all of it.

    Rows are filtered together with what earlier chunks left, once ``chunk_rows`` new ones (or as many as
    were left, if more) have arrived.
    """
    held, rows, limit = [], 0, chunk_rows
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= limit:
            held = [keep(pd.concat(held, ignore_index=True))]
            rows = len(held[0])
            limit = rows + max(rows, chunk_rows)
    if rows:
        yield keep(pd.concat(held, ignore_index=True))


def kruskal_merges(
    src: np.ndarray,
    dst: np.ndarray,
    dist: np.ndarray,
    id_base: int,
    descending: bool = False,
) -> dict[str, np.ndarray]:
    """Merge table of single-link merging (or farthest-first) over one edge list.

    Returns step, cluster_id, left_id, right_id, height, size and the merging
    edge (src, dst). Step s gets cluster id ``id_base + s``; the children are
    the ids of the two clusters joined, smaller first.
    """
    kept = np.flatnonzero(spanning_forest_mask(src, dst, dist, descending))
    kept = kept[edge_order(src[kept], dst[kept], dist[kept], descending)]
    src, dst, dist, m = src[kept], dst[kept], dist[kept], len(kept)
    ids, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    # Arrays hold numbers in 8 bytes each, lists in 40.
    numbers = lambda values: array("q", np.asarray(values, np.int64).tobytes())
    parent, node, size = numbers(np.arange(len(ids))), numbers(ids), numbers(np.ones(len(ids)))
    one, other, sizes = numbers(np.zeros(m)), numbers(np.zeros(m)), numbers(np.zeros(m))
    for i, (a, b) in enumerate(zip(numbers(ends[:m]), numbers(ends[m:]))):
        a, b = _find(parent, a), _find(parent, b)
        if size[a] > size[b]:
            a, b = b, a
        one[i], other[i] = node[a], node[b]
        parent[a] = b
        size[b] += size[a]
        sizes[i] = size[b]
        node[b] = id_base + i + 1
    one, other, sizes = (np.array(values, np.int64) for values in (one, other, sizes))
    step = np.arange(1, m + 1)
    return {
        "step": step, "cluster_id": id_base + step, "left_id": np.minimum(one, other), "right_id": np.maximum(one, other),
        "height": dist.astype(np.float64), "size": sizes, "src": src, "dst": dst,
    }


def leaf_starts(merges: pd.DataFrame) -> dict[int, int]:
    """For every node of one whole tree, how many leaves stand left of its first one; ``merges`` are in step order."""
    sizes = dict(zip(merges["cluster_id"].tolist(), merges["size"].tolist()))
    starts = {int(merges["cluster_id"].iloc[-1]): 0}
    for cluster, left, right in merges[["cluster_id", "left_id", "right_id"]].to_numpy()[::-1].tolist():
        starts[left] = starts[cluster]
        starts[right] = starts[cluster] + sizes.get(left, 1)
    return starts


def meeting_steps(merges: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """The row of ``merges`` that first puts each pair of points in one cluster, or -1 where none does.

    ``merges`` has (cluster, left, right) rows in step order. Leaves stand in a row, and every merge fills the gap between
    its two sides, so two points meet in the latest merge of the gaps between them.
    """
    nodes, places = np.unique(merges, return_inverse=True)
    places, rows = places.reshape(merges.shape), len(merges)
    first, last = list(range(len(nodes))), list(range(len(nodes)))
    beside, filled = [-1] * len(nodes), [rows] * len(nodes)
    for step, (cluster, left, right) in enumerate(places.tolist()):
        end, start = last[left], first[right]
        beside[end], filled[end] = start, step
        first[cluster], last[cluster] = first[left], last[right]
    order = []
    for top in np.setdiff1d(places[:, 0], places[:, 1:]).tolist():
        at = first[top]
        while at >= 0:
            order.append(at)
            at = beside[at]
    position = np.full(len(nodes), -1)
    position[order] = np.arange(len(order))
    # Row i of the table: the latest merge of the 2**i gaps from each one on. A gap between two trees is never filled.
    table = [np.array(filled)[order]]
    while 2 << (len(table) - 1) < len(order):
        width = 1 << (len(table) - 1)
        wider = table[-1].copy()
        np.maximum(table[-1][:-width], table[-1][width:], out=wider[:-width])
        table.append(wider)
    a, b = (position[np.searchsorted(nodes, end)] for end in (src, dst))
    low, high = np.minimum(a, b), np.maximum(a, b)
    level = np.frexp(high - low)[1] - 1
    met = np.empty(len(src), np.int64)
    for i in np.unique(level).tolist():
        at = level == i
        met[at] = np.maximum(table[i][low[at]], table[i][high[at] - (1 << i)])
    return np.where(met < rows, met, -1)


def _exact_scale(values: np.ndarray) -> tuple[list[int], int]:
    """Express doubles as integers over one power of two, exactly."""
    ratios = [float(v).as_integer_ratio() for v in values.tolist()]
    shift = max((d.bit_length() - 1 for _, d in ratios), default=0)
    return [n << (shift - (d.bit_length() - 1)) for n, d in ratios], shift


def _shortest(ints: Sequence[int], shift: int) -> tuple[list[int], int]:
    """The same numbers over the smallest power of two that keeps them whole."""
    used = 0
    for v in ints:
        used |= abs(v)
    spare = min(shift, (used & -used).bit_length() - 1) if used else shift
    return [v >> spare for v in ints], shift - spare


def nearest_root(square: Fraction) -> float:
    """The square root of a fraction of any size, to the precision of a double."""
    top, below = square.numerator, square.denominator
    shift = max(0, below.bit_length() - top.bit_length()) // 2 + 64
    return isqrt((top << 2 * shift) // below) / (1 << shift)


class Spreads:
    """How much every two clusters' spread grows if they merge, in whole numbers.

    A cluster's spread is the sum of its squared member distances over its size. ``cross`` holds the squared
    distances summed between clusters, ``inner`` those within each; both are numbers of ``2**-shift``.
    """

    def __init__(self, count: np.ndarray, cross: np.ndarray, inner: Sequence[int], shift: int):
        self.count, self.cross, self.shift = count.astype(object), cross, shift
        self.inner = np.array([int(v) for v in inner], dtype=object)
        # Doubles compare growths in units of the largest sum, whose square may lie outside their range.
        self.unit = 1 << max(int(cross.max()), int(self.inner.max())).bit_length()

    def _growth(self, a: int, b: int | slice) -> tuple:
        m, n = self.count[a], self.count[b]
        return m * n * self.cross[a, b] - n * n * self.inner[a] - m * m * self.inner[b], m * n * (m + n)

    def exact(self, a: int, b: int) -> Fraction:
        growth, share = self._growth(a, b)
        return Fraction(growth, share << self.shift)

    def row(self, a: int) -> np.ndarray:
        growth, share = self._growth(a, slice(None))
        return (growth / (share * self.unit)).astype(np.float64)

    def merge(self, kept: int, gone: int) -> None:
        self.inner[kept] += self.inner[gone] + self.cross[kept, gone]
        self.cross[kept] = self.cross[:, kept] = self.cross[kept] + self.cross[gone]
        self.count[kept] += self.count[gone]


def greedy_log(
    sizes: np.ndarray,
    i_idx: np.ndarray,
    j_idx: np.ndarray,
    values: Sequence[float] | Sequence[int],
    method: str,
    shift: int | None = None,
    inner: Sequence[int] | None = None,
) -> list[tuple]:
    """Merges of complete, average-link or Ward merging between weighted clusters 0..n-1.

    Clusters are indexed in name order (index order equals name order) and
    have ``sizes`` points. Every two clusters i, j need one entry: for
    complete-link merging the largest member pair distance, for average-link merging
    the sum of the member pair distances (the mean is that sum over
    ``sizes[i] * sizes[j]``), as a double or, with ``shift``, as a whole number
    of ``2**-shift``. Ward merging takes distances of single points, or with
    ``shift`` the sums of squared distances between clusters, and within each as
    ``inner``; its heights are the growth in spread, half the squared Ward
    distance. At every step the pair with the smallest
    (distance, smaller name, larger name) merges and keeps the smaller name.

    Uses the nearest-neighbour chain, which finds the same merges for these
    reducible criteria. Returns (height, lo, hi, merged size) in the greedy
    order, which for these criteria is ascending (height, lo, hi). Means are
    compared exactly: sums become integers over one power of two.
    """
    if method not in ("complete", "average", "ward"):
        raise ValueError(f"unknown method {method!r}")
    n = len(sizes)
    if n < 2:
        return []
    if len(values) != n * (n - 1) // 2:
        raise ValueError(f"{method} merging needs a distance for every two clusters")
    inf = np.inf
    count = np.asarray(sizes, dtype=np.int64).copy()
    approx = np.full((n, n), inf)
    if method == "complete":
        approx[i_idx, j_idx] = values
        approx[j_idx, i_idx] = values
    elif method == "ward":
        if shift is None:
            ints, shift = _exact_scale(values)
            values, shift = [v * v for v in ints], 2 * shift
        cross = np.zeros((n, n), dtype=object)
        cross[i_idx, j_idx] = cross[j_idx, i_idx] = np.array(values, dtype=object)
        spreads = Spreads(count, cross, [0] * n if inner is None else inner, shift)
        for a in range(n):
            approx[a] = spreads.row(a)
    else:
        ints, shift = _exact_scale(values) if shift is None else _shortest(values, shift)
        scale = 1 << shift
        # Whole sums below 2**53 are exact in float64; otherwise use Python ints.
        fits = shift == 0 and sum(abs(v) for v in ints) < 2 ** 53
        exact = np.zeros((n, n), dtype=np.float64 if fits else object)
        exact[i_idx, j_idx] = ints
        exact[j_idx, i_idx] = ints
        means = np.array([v / scale for v in ints]) / (count[i_idx] * count[j_idx])
        approx[i_idx, j_idx] = means
        approx[j_idx, i_idx] = means
    active = np.ones(n, dtype=bool)

    def exact_value(a: int, b: int):
        if method == "complete":
            return approx[a, b]
        if method == "ward":
            return spreads.exact(a, b)
        return Fraction(int(exact[a, b]), scale * int(count[a]) * int(count[b]))

    def nearest(a: int) -> int:
        row = approx[a]
        best = row.min()
        if method == "complete":
            return int(np.flatnonzero(row == best)[0])
        tol = abs(best) * 1e-9 + 1e-300
        cand = np.flatnonzero(row <= best + tol)
        if len(cand) == 1:
            return int(cand[0])
        vals = [(exact_value(a, int(c)), int(c)) for c in cand]
        return min(vals)[1]

    log = []
    chain: list[int] = []
    remaining = n
    np.fill_diagonal(approx, inf)
    while remaining > 1:
        if not chain:
            chain.append(int(np.flatnonzero(active)[0]))
        a = chain[-1]
        b = nearest(a)
        if len(chain) >= 2 and b == chain[-2]:
            chain.pop()
            chain.pop()
            lo, hi = (a, b) if a < b else (b, a)
            height = exact_value(lo, hi)
            if method == "complete":
                merged = np.maximum(approx[lo], approx[hi])
                count[lo] += count[hi]
            elif method == "ward":
                spreads.merge(lo, hi)
                merged = spreads.row(lo)
                count[lo] += count[hi]
            else:
                exact[lo] = exact[lo] + exact[hi]
                exact[:, lo] = exact[lo]
                count[lo] += count[hi]
                denom = count[lo] * count
                if exact.dtype == object:
                    merged = np.array([int(v) / (scale * int(c)) for v, c in zip(exact[lo], denom)])
                else:
                    merged = exact[lo] / denom
            log.append((height, lo, hi, int(count[lo])))
            merged[lo] = inf
            merged[~active] = inf
            merged[hi] = inf
            approx[lo] = merged
            approx[:, lo] = merged
            approx[hi] = inf
            approx[:, hi] = inf
            active[hi] = False
            remaining -= 1
        else:
            chain.append(b)
    log.sort(key=lambda e: (e[0], e[1], e[2]))
    return log


def greedy_merging(
    points: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    dist: np.ndarray,
    method: str,
    id_base: int,
) -> dict[str, np.ndarray]:
    """Complete, average-link or Ward merge table over a full pair table of one group.

    Clusters are named by their smallest point id; see :func:`greedy_log`.
    """
    pts = np.unique(points)
    n = len(pts)
    out = {k: [] for k in ("step", "cluster_id", "left_id", "right_id", "height", "size")}
    if n >= 2:
        if len(src) != n * (n - 1) // 2:
            raise ValueError(f"{method} merging needs a distance for every two points")
        log = greedy_log(np.ones(n, dtype=np.int64), np.searchsorted(pts, src), np.searchsorted(pts, dst),
                         np.asarray(dist, dtype=np.float64), method)
        node = pts.tolist()
        for step, (h, lo, hi, size) in enumerate(log, start=1):
            left, right = sorted((node[lo], node[hi]))
            node[lo] = id_base + step
            out["step"].append(step)
            out["cluster_id"].append(id_base + step)
            out["left_id"].append(left)
            out["right_id"].append(right)
            out["height"].append(nearest_root(2 * h) if method == "ward" else float(h))
            out["size"].append(size)
    return {k: np.asarray(v, dtype=np.float64 if k == "height" else np.int64) for k, v in out.items()}
