"""Dense clusters, heat-map orders and cluster support, against plain definitions on small random tables."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from brute import brute_merges
from dendrospark.operators.density import density_clusters
from dendrospark.operators.heat_map import closest_leaf_order
from dendrospark.operators.merging import greedy_merges
from dendrospark.operators.support import cluster_support


def blobs(rng: random.Random, n: int, centres: int, step: int) -> dict:
    """Whole-number distances of points around a few centres on a line, with many ties."""
    places = [rng.randrange(centres) * 40 + rng.randint(0, 12) // step * step for _ in range(n)]
    return {(a, b): float(abs(places[a - 1] - places[b - 1])) for a, b in combinations(range(1, n + 1), 2)}


def components(points, reach, h):
    left, found = set(points), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            p = todo.pop()
            group.add(p)
            near = {q for q in left if reach[min(p, q), max(p, q)] < h}
            left -= near
            todo += near
        found.append(frozenset(group))
    return [g for g in found if len(g) >= 5]


def dense_by_definition(dist):
    """{point: (cluster, size)} by lowering the height through every reach."""
    points = sorted({p for pair in dist for p in pair})
    core = {p: sorted(d for pair, d in dist.items() if p in pair)[3] for p in points}
    reach = {(a, b): max(d, core[a], core[b]) for (a, b), d in dist.items()}
    floor = min((r for r in reach.values() if r > 0), default=1)
    inverse = lambda h: 1 / Fraction(max(h, floor))

    def life(start, born):
        """Best (stability, clusters) inside a cluster, itself included unless it is the first."""
        now, stability = start, Fraction(0)
        for h in sorted(set(reach.values()), reverse=True):
            groups = components(now, reach, h)
            if groups == [now]:
                continue
            if len(groups) == 1:
                stability += len(now - groups[0]) * (inverse(h) - (born or 0))
                now = groups[0]
                continue
            stability += len(now) * (inverse(h) - (born or 0))
            inner = [life(g, inverse(h)) for g in groups]
            total, chosen = sum(s for s, _ in inner), [c for _, cs in inner for c in cs]
            return (total, chosen) if born is None or total > stability else (stability, [start])
        raise AssertionError("a group of five must fall apart at the smallest reach")

    found = dict.fromkeys(points, (None, None))
    for cluster in life(frozenset(points), None)[1]:
        found |= dict.fromkeys(cluster, (min(cluster), len(cluster)))
    return found


def table(spark, matrices):
    rows = [(m, a, b, d) for m, dist in matrices.items() for (a, b), d in dist.items()]
    return spark.createDataFrame(rows, "matrix_id long, src long, dst long, dist double")


def test_dense_clusters_equal_the_definition(spark):
    rng = random.Random(5)
    matrices = {m: blobs(rng, rng.randint(5, 32), rng.randint(1, 4), rng.choice([1, 1, 3])) for m in range(24)}
    matrices[24] = {pair: float(rng.randint(1, 30)) for pair in combinations(range(1, 25), 2)}
    matrices[25] = {pair: 0.0 for pair in combinations(range(1, 8), 2)}
    matrices[26] = {pair: d - 3 for pair, d in blobs(rng, 24, 3, 1).items()}
    expected = {(m, p): found for m, dist in matrices.items() for p, found in dense_by_definition(dist).items()}
    small = {27: {pair: 1.0 for pair in combinations(range(1, 5), 2)}}
    expected |= {(27, p): (None, None) for p in range(1, 5)}
    got = density_clusters(table(spark, matrices | small), ["matrix_id"]).collect()
    assert len(got) == len(expected)
    assert {(r.matrix_id, r.point_id): (r.cluster_id, r["size"]) for r in got} == expected
    assert len({(m, c) for (m, _), (c, _) in expected.items() if c}) > 20


def shortest_by_trying(merges, dist):
    """The smallest neighbour sum over all ways to turn the merges, and the leaves under each merge."""
    rows, under = {}, []
    for r in merges:
        left, right = rows.pop(r.left_id, [[r.left_id]]), rows.pop(r.right_id, [[r.right_id]])
        rows[r.cluster_id] = [x + y for a in left for b in right for x, y in ((a, b), (b, a))]
        under.append(set(rows[r.cluster_id][0]))
    (orders,) = rows.values()
    return min(length(order, dist) for order in orders), under


def length(order, dist):
    return sum(dist[min(a, b), max(a, b)] for a, b in zip(order, order[1:]))


def test_heat_map_order_is_the_shortest_the_tree_allows(spark):
    rng = random.Random(8)
    matrices = {n: {pair: float(rng.randint(0, 20)) for pair in combinations(range(3, n + 3), 2)} for n in range(2, 11)}
    pairs = table(spark, matrices)
    merges = greedy_merges(pairs, "average", ["matrix_id"]).orderBy("step").collect()
    got = closest_leaf_order(pairs, greedy_merges(pairs, "average", ["matrix_id"])).collect()
    assert {r.matrix_id for r in got} == set(matrices)
    for r in got:
        best, under = shortest_by_trying([m for m in merges if m.matrix_id == r.matrix_id], matrices[r.matrix_id])
        assert r.total_dist == best == length(r.leaf_order, matrices[r.matrix_id])
        assert sorted(r.leaf_order) == list(range(3, r.matrix_id + 3))
        for leaves in under:
            places = [r.leaf_order.index(p) for p in leaves]
            assert max(places) - min(places) + 1 == len(leaves)


def members_of(points, vectors, width, left_out=None):
    value = lambda p, i: vectors[p][i] or 0.0 if i < len(vectors[p]) else 0.0
    dist = [(a, b, sum(abs(value(a, i) - value(b, i)) for i in range(width) if i != left_out)) for a, b in combinations(points, 2)]
    held, found = {p: frozenset([p]) for p in points}, []
    for cluster, left, right, height, _ in brute_merges(points, dist, "complete"):
        held[cluster] = held[left] | held[right]
        found.append((cluster, left, right, height, held[cluster]))
    return found


@pytest.mark.parametrize("local_points", [3_000, 1])
def test_support_counts_trees_with_the_same_cluster(spark, local_points):
    rng = random.Random(2)
    draw = lambda size: [rng.choice([None, *map(float, range(6))]) for _ in range(size)]
    collections = {c: {10 * c + i: draw(rng.randint(2, 5)) for i in range(n)} for c, n in enumerate((9, 6, 2, 1), 1)}
    collections[5] = {51: [], 52: [], 53: []}
    rows = [(c, p, v) for c, vectors in collections.items() for p, v in vectors.items()]
    rows += [rows[0], (1, 99, None)]
    got = cluster_support(spark.createDataFrame(rows, "collection_id long, point_id long, features array<double>"), local_points).collect()
    expected = {}
    for c, vectors in collections.items():
        points, width = sorted(vectors), max(map(len, vectors.values()))
        others = [{m[-1] for m in members_of(points, vectors, width, i)} for i in range(width)]
        for step, (cluster, left, right, height, held) in enumerate(members_of(points, vectors, width) if len(points) > 1 else [], 1):
            support = sum(held in other for other in others) / width if width else None
            expected[c, step] = (cluster, left, right, height, len(held), support)
    assert {(r.collection_id, r.step): (r.cluster_id, r.left_id, r.right_id, r.height, r["size"], r.support) for r in got} == expected
    assert len(got) == len(expected)
