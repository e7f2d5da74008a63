"""Operators against the by-definition agglomeration on random matrices with many ties."""

import random

import pytest

from dendrospark.operators.merging import greedy_merges, spanning_merges

from brute import brute_merges


def _matrix(seed, n, values, drop=0.0):
    rnd = random.Random(seed)
    ids = rnd.sample(range(1, 3 * n), n)
    rows = [(min(a, b), max(a, b), float(rnd.choice(values))) for a, b in
            ((ids[i], ids[j]) for i in range(n) for j in range(i + 1, n)) if rnd.random() >= drop]
    return ids, rows


def _got(df):
    return [(r.cluster_id, r.left_id, r.right_id, round(r.height, 9), r.size) for r in df.orderBy("step").collect()]


def _want(rows):
    return [(c, lo, hi, round(h, 9), s) for c, lo, hi, h, s in rows]


@pytest.mark.parametrize("seed", range(4))
def test_full_matrices(spark, seed):
    ids, rows = _matrix(seed, 9, [1, 2, 3, 4.5])
    pairs = spark.createDataFrame(rows, "src long, dst long, dist double")
    assert _got(spanning_merges(pairs)) == _want(brute_merges(ids, rows, "single"))
    assert _got(spanning_merges(pairs, descending=True)) == _want(brute_merges(ids, rows, "farthest"))
    assert _got(greedy_merges(pairs, "complete")) == _want(brute_merges(ids, rows, "complete"))
    assert _got(greedy_merges(pairs, "average")) == _want(brute_merges(ids, rows, "average"))


@pytest.mark.parametrize("seed", range(3))
def test_sparse_graphs(spark, seed):
    ids, rows = _matrix(100 + seed, 12, [1, 2, 2, 3], drop=0.7)
    pairs = spark.createDataFrame(rows, "src long, dst long, dist double")
    points = sorted({p for r in rows for p in r[:2]})
    assert _got(spanning_merges(pairs)) == _want(brute_merges(points, rows, "single"))
    assert _got(spanning_merges(pairs, descending=True)) == _want(brute_merges(points, rows, "farthest"))


def test_grouped_and_distributed(spark):
    ids, rows = _matrix(7, 10, [1, 2, 3])
    pairs = spark.createDataFrame([(g, s, d, w) for g in (1, 2) for s, d, w in rows],
                                  "g long, src long, dst long, dist double")
    want = _want(brute_merges(ids, rows, "single"))
    got = spanning_merges(pairs, ["g"], local_limit=4)
    for g in (1, 2):
        assert _got(got.where(f"g = {g}")) == want
    want_avg = _want(brute_merges(ids, rows, "average"))
    got_avg = greedy_merges(pairs, "average", ["g"], local_points=4)
    for g in (1, 2):
        assert _got(got_avg.where(f"g = {g}")) == want_avg


@pytest.mark.parametrize("method", ["single", "farthest", "complete", "average"])
def test_large_groups_give_the_same_trees(spark, method):
    """Tied decimal distances and ids that no double holds: tiny in-task limits change nothing."""
    want, rows = {}, []
    for g in range(12):
        ids, found = _matrix(40 + g, 8, [0.1, 0.2, 0.3, 0.7, 1e-3, 1234.1])
        found = [(2**60 + s, 2**60 + d, w) for s, d, w in found]
        want[g] = [(c, lo, hi, h, n) for c, lo, hi, h, n in brute_merges([2**60 + i for i in ids], found, method)]
        rows += [(g, *r) for r in found]
    pairs = spark.createDataFrame(rows, "g long, src long, dst long, dist double")
    for limit in (3, 4_000):
        if method in ("single", "farthest"):
            merges = spanning_merges(pairs, ["g"], descending=(method == "farthest"), local_limit=limit)
        else:
            merges = greedy_merges(pairs, method, ["g"], local_points=limit)
        got = {g: [] for g in want}
        for r in merges.orderBy("g", "step").collect():
            got[r.g].append((r.cluster_id, r.left_id, r.right_id, r.height, r.size))
        assert got == want


@pytest.mark.parametrize("limit", [3, 4_000])
def test_ward_trees_follow_the_formula(spark, limit):
    """Ties, negative and all-zero distances, distances that no plane holds, and any size of number."""
    kinds = [[1, 2, 3], [0.1, 0.2, 0.3, 0.7, 1234.1], [-2, 0, 2, 5], [0], [1, 1, 1, 50], [0.1, 3e4, 7.25]]
    want, rows = {}, []
    for g, values in enumerate(kinds):
        ids, found = _matrix(70 + g, 9, values)
        want[g] = brute_merges(ids, found, "ward")
        rows += [(g, *r) for r in found]
    pairs = spark.createDataFrame(rows, "g long, src long, dst long, dist double")
    got = {g: [] for g in want}
    for r in greedy_merges(pairs, "ward", ["g"], local_points=limit).orderBy("g", "step").collect():
        got[r.g].append((r.cluster_id, r.left_id, r.right_id, pytest.approx(r.height, rel=1e-12), r.size))
    assert got == want


def test_ward_distances_may_be_huge_or_tiny(spark):
    """Squares of these distances leave the range of doubles."""
    rows = [(1, 2, 1e-200), (1, 3, 1e200), (2, 3, 1e200), (1, 4, 1e200), (2, 4, 1e200), (3, 4, 3e-200)]
    tree = greedy_merges(spark.createDataFrame(rows, "src long, dst long, dist double"), "ward").orderBy("step").collect()
    assert [(r.left_id, r.right_id) for r in tree] == [(1, 2), (3, 4), (5, 6)]
    assert [r.height for r in tree] == [pytest.approx(h, rel=1e-12, abs=0) for h in (1e-200, 3e-200, 2 ** 0.5 * 1e200)]
