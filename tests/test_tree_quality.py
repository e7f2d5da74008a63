"""Judging trees: heights at which points meet, agreement with known groups, and leaf order, against plain definitions."""

import random
from itertools import combinations

import pytest
from dendrospark.plans import saved_trees

LINES = "matrix_id long, file_name string, line_no long, line string"


def clusters_after(points, merges):
    """After each merge (cluster_id, left_id, right_id, height): the step, its height, and every cluster's members."""
    members = {p: {p} for p in points}
    for step, (cluster, left, right, height) in enumerate(merges, 1):
        members[cluster] = members.pop(left) | members.pop(right)
        yield step, height, members


def random_lines(matrix_id, n, seed, sparse=False):
    rng = random.Random(seed)
    ids = [2**60 + i for i in range(n)]
    pairs = [(a, b, rng.randint(1, 9)) for a, b in combinations(ids, 2) if not sparse or rng.random() < 0.2]
    return [(matrix_id, "a", i, f"{a},{b},{d}") for i, (a, b, d) in enumerate(pairs)]


def test_leaf_order_of_saved_trees(spark, tmp_path):
    chain = [(1, "a", f"{60 + s},{s + 1},{60 + s - 1 if s > 1 else 1}") for s in range(1, 60)]  # leaves 1..60
    rows = chain + [(2, "a", "7,5,2"), (2, "a", "8,7,1"), (2, "a", "9,6,3")]  # leaf 4 never merged
    spark.createDataFrame(rows, "tree_id long, file_name string, line string").write.parquet(f"{tmp_path}/saved_dendrograms.parquet")
    order = {}
    for r in saved_trees.dendrogram_leaf_order(spark, str(tmp_path)).orderBy("tree_id", "position").collect():
        order.setdefault(r.tree_id, []).append((r.position, r.point_id))
    assert order[2] == list(enumerate([4, 1, 2, 5, 3, 6], 1))
    assert order[1] == list(enumerate([*range(60, 2, -1), 1, 2], 1))
