"""Plain agglomeration by definition: recompute every cluster distance at every step.

Slow (quartic) and only for small inputs; an independent check of the operators.
"""

from fractions import Fraction
from itertools import combinations, product
from math import sqrt


def squared_ward_distance(first, second, dist):
    """By the formula: mean squared distances between two clusters and within each."""
    def mean(xs, ys):
        squares = [Fraction(dist[min(x, y), max(x, y)]) ** 2 if x != y else 0 for x, y in product(xs, ys)]
        return Fraction(sum(squares)) / len(squares)

    a, b = len(first), len(second)
    return Fraction(2 * a * b, a + b) * (mean(first, second) - mean(first, first) / 2 - mean(second, second) / 2)


def brute_merges(points, pairs, method):
    """Merge list [(cluster_id, left_id, right_id, height, size)] by the textbook rules."""
    dist = {(min(a, b), max(a, b)): d for a, b, d in pairs}
    id_base = max(points)
    clusters = {p: ([p], p) for p in points}  # name -> (members, node id)
    out = []
    step = 0
    while len(clusters) > 1:
        best = None
        for a, b in combinations(sorted(clusters), 2):
            ma, mb = clusters[a][0], clusters[b][0]
            ds = [(dist[(min(x, y), max(x, y))], min(x, y), max(x, y)) for x in ma for y in mb
                  if (min(x, y), max(x, y)) in dist]
            if not ds:
                continue
            if method == "single":
                key = min(ds)
            elif method == "farthest":
                key = min((-d, s, t) for d, s, t in ds)
            elif method == "complete":
                key = (max(d for d, _, _ in ds), a, b)
            elif method == "ward":
                key = (squared_ward_distance(ma, mb, dist), a, b)
            else:
                key = (sum(Fraction(d) for d, _, _ in ds) / (len(ma) * len(mb)), a, b)
            if best is None or key < best[0]:
                best = (key, a, b)
        if best is None:
            break
        key, a, b = best
        step += 1
        height = float(-key[0]) if method == "farthest" else sqrt(key[0]) if method == "ward" else float(key[0])
        members = clusters[a][0] + clusters[b][0]
        lo, hi = sorted((clusters[a][1], clusters[b][1]))
        out.append((id_base + step, lo, hi, height, len(members)))
        del clusters[b]
        clusters[a] = (members, id_base + step)
    return out
