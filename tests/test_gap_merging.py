"""Average-link merging of graphs with missing pairs, against the definition on small random graphs."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from dendrospark.operators.gap_merging import NearClusters, average_merges_with_gaps


def merges_by_definition(pairs: dict) -> list:
    """(smaller name, larger name, exact mean, size): every distance computed anew at every step."""
    farthest = max(map(Fraction, pairs.values()), default=0)
    clusters, log = {p: {p} for pair in pairs for p in pair}, []
    while True:
        found = []
        for a, b in combinations(sorted(clusters), 2):
            between = [(min(x, y), max(x, y)) for x in clusters[a] for y in clusters[b]]
            if any(pair in pairs for pair in between):
                found.append((sum(Fraction(pairs.get(pair, farthest)) for pair in between) / len(between), a, b))
        if not found:
            return log
        mean, a, b = min(found)
        clusters[a] |= clusters.pop(b)
        log.append((a, b, mean, len(clusters[a])))


def graph(seed: int, points: int, share: float, values: list, offset: int = 0) -> dict:
    rng = random.Random(seed)
    ends = combinations(range(offset, offset + points), 2)
    return {pair: float(rng.choice(values)) for pair in ends if rng.random() < share}


def test_queues_merge_in_the_defined_order():
    for seed in range(300):
        rng = random.Random(seed)
        points = rng.randint(2, 11)
        pairs = {(rng.randrange(b), b): 0 for b in range(1, points)} | graph(seed, points, 0.2, [0])
        pairs = {pair: rng.choice([1, 2, 3, 4, 4] if seed % 2 else [3, 4]) for pair in pairs}
        top = max(pairs.values())
        got = NearClusters([1] * points, [(a, b, top - d) for (a, b), d in pairs.items()]).merges()
        assert [(a, b, top - nearness, size) for nearness, a, b, size in got] == merges_by_definition(pairs)


@pytest.mark.parametrize("local_pairs", [1_000_000, 4])
def test_trees_of_sparse_graphs(spark, local_pairs):
    """Several components, decimal ties, ids that no double holds, and pairs at the farthest distance only."""
    far = 2**60
    pairs = graph(1, 14, 0.3, [0.1, 0.2, 0.3, 0.7]) | graph(2, 9, 0.4, [0.1, 0.7, 1234.1], far) | graph(3, 6, 0.6, [1234.1], 50)
    want, node, base = [], {}, max(p for pair in pairs for p in pair)
    for step, (a, b, mean, size) in enumerate(merges_by_definition(pairs), 1):
        left, right = sorted((node.get(a, a), node.get(b, b)))
        node[a] = base + step
        want.append((step, base + step, left, right, float(mean), size))
    table = spark.createDataFrame([(a, b, d) for (a, b), d in pairs.items()], "src long, dst long, dist double")
    got = average_merges_with_gaps(table, local_pairs).orderBy("step").collect()
    assert [tuple(r) for r in got] == want


def test_no_pairs_no_merges(spark):
    assert average_merges_with_gaps(spark.createDataFrame([], "src long, dst long, dist double")).count() == 0
