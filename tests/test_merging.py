"""Merge trees on hand-checked matrices, through the Spark operators."""

import numpy as np
import pytest

from dendrospark.operators import dendrogram, merging
from dendrospark.operators.kernels import grid_forest, spanning_forest_mask
from dendrospark.operators.merging import agglomerate, greedy_merges, resolve_method, spanning_forest_edges, spanning_merges, thinned

from samples import NINE_EXPECTED, NINE_POINTS, SEVEN_EXPECTED, SEVEN_POINTS


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long, dist double")


def _tree(df):
    return [(r.cluster_id, r.left_id, r.right_id, round(r.height, 6)) for r in df.orderBy("step").collect()]


def _expected(rows):
    return [(c, lo, hi, round(float(h), 6)) for c, lo, hi, h in rows]


@pytest.mark.parametrize("method", ["single", "farthest", "complete", "average"])
@pytest.mark.parametrize("rows,expected", [(NINE_POINTS, NINE_EXPECTED), (SEVEN_POINTS, SEVEN_EXPECTED)],
                         ids=["nine", "seven"])
def test_sample_trees(spark, method, rows, expected):
    pairs = _pairs(spark, rows)
    if method in ("single", "farthest"):
        got = spanning_merges(pairs, descending=(method == "farthest"))
    else:
        got = greedy_merges(pairs, method)
    assert _tree(got) == _expected(expected[method])


def test_distributed_paths_match(spark):
    pairs = _pairs(spark, NINE_POINTS)
    assert _tree(spanning_merges(pairs, local_limit=3)) == _expected(NINE_EXPECTED["single"])
    assert _tree(greedy_merges(pairs, "average", local_points=3)) == _expected(NINE_EXPECTED["average"])


def test_stop_at_k_and_sizes(spark):
    pairs = _pairs(spark, NINE_POINTS)
    merges = agglomerate(pairs, "min", k=3).orderBy("step").collect()
    assert len(merges) == 6
    assert merges[-1].cluster_id == 15 and merges[-1].size == 7


def test_edge_cases(spark):
    one = _pairs(spark, [(1, 2, 5.0)])
    assert _tree(spanning_merges(one)) == [(3, 1, 2, 5.0)]
    middle = _pairs(spark, [(1, 2, 5.0), (1, 3, 1.0), (2, 3, 4.0)])
    assert _tree(spanning_merges(middle)) == [(4, 1, 3, 1.0), (5, 2, 4, 4.0)]
    assert _tree(greedy_merges(middle, "complete")) == [(4, 1, 3, 1.0), (5, 2, 4, 5.0)]
    assert _tree(greedy_merges(middle, "average")) == [(4, 1, 3, 1.0), (5, 2, 4, 4.5)]
    ties = _pairs(spark, [(i, j, 1.0) for i in range(1, 5) for j in range(i + 1, 5)])
    for method in ("single", "complete", "average"):
        got = spanning_merges(ties) if method == "single" else greedy_merges(ties, method)
        assert [t[:3] for t in _tree(got)] == [(5, 1, 2), (6, 3, 5), (7, 4, 6)]
    apart = _pairs(spark, [(1, 2, 1.0), (3, 4, 2.0)])
    assert len(_tree(spanning_merges(apart))) == 2
    with pytest.raises(Exception):
        greedy_merges(apart, "complete").collect()


def test_deep_chain(spark):
    chain = _pairs(spark, [(i, i + 1, float(i)) for i in range(1, 300)])
    rows = spanning_merges(chain).orderBy("step").collect()
    assert len(rows) == 299 and rows[-1].cluster_id == 599 and rows[-1].size == 300
    assert all(r.left_id == (r.cluster_id - 1 if r.step > 1 else 1) for r in rows[:1])


def test_method_names():
    assert resolve_method(" AVG ") == "average"
    assert resolve_method("min") == "single"
    with pytest.raises(ValueError, match="farthest"):
        resolve_method("max")
    with pytest.raises(ValueError):
        resolve_method("ward")


def test_points_widen_id_base(spark):
    pairs = _pairs(spark, [(1, 2, 1.0)])
    points = spark.createDataFrame([(1,), (2,), (10,)], "point_id long")
    rows = spanning_merges(pairs, points=points).collect()
    assert [(r.cluster_id, r.left_id, r.right_id) for r in rows] == [(11, 1, 2)]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("rows,columns", [(1, 6), (9, 5), (20, 30), (2, 0), (25, 0)])
def test_grid_forest_equals_sorted_pairs(rows, columns, descending):
    rng = np.random.default_rng(rows)
    ids = rng.permutation(200)[: rows + columns].astype(np.int64)
    left, right = ids[:rows], ids[rows:] if columns else None
    values = rng.integers(0, 5, (rows, columns or rows)).astype(float)  # many ties
    if right is None:
        values = np.maximum(values, values.T)
    a, b = np.repeat(left, values.shape[1]), np.tile(left if right is None else right, rows)
    once = (a < b) | (right is not None)
    src, dst, dist = np.minimum(a, b)[once], np.maximum(a, b)[once], values.ravel()[once]
    kept = spanning_forest_mask(src, dst, dist, descending)
    assert sorted(zip(*grid_forest(values, left, right, descending))) == sorted(zip(src[kept], dst[kept], dist[kept]))


def test_many_small_forests_are_thinned_before_rounds(spark):
    pairs = [(i, j, float((i * 7 + j * 13) % 50)) for i in range(30) for j in range(i + 1, 30)]
    left = thinned(_pairs(spark, pairs), [], False, local_limit=100)
    assert left.count() == 29


def _path(spark, seed):
    """The pairs of a path through 60 points in any order; all of them are in the forest."""
    rng = np.random.default_rng(seed)
    ids = rng.permutation(1000)[:60].tolist()
    return _pairs(spark, [(min(p), max(p), float(d)) for p, d in zip(zip(ids, ids[1:]), rng.integers(1, 20, 59))])


@pytest.mark.parametrize("descending", [False, True])
def test_forest_rounds_end_when_the_pairs_between_clusters_fit_one_task(spark, monkeypatch, descending):
    pairs, rounds, resolve = _path(spark, 4), [], merging.resolve_roots
    monkeypatch.setattr(merging, "resolve_roots", lambda *given: rounds.append(1) or resolve(*given))
    forest = spanning_forest_edges(pairs, descending=descending, local_limit=40)
    assert sorted(forest.collect()) == sorted(pairs.collect())
    assert len(rounds) == 1


def test_split_forests_keep_rows_for_clusters_only(spark, monkeypatch):
    pairs, vertices, solve = _path(spark, 6), [], dendrogram._solve_small
    monkeypatch.setattr(dendrogram, "_solve_small", lambda edges, verts, keys: vertices.append(verts.count()) or solve(edges, verts, keys))
    tree = spanning_merges(pairs, local_limit=30).orderBy("step").collect()
    assert 0 < sum(vertices) < 60
    assert tree == spanning_merges(pairs).orderBy("step").collect()
