"""How often each cluster of a tree returns when one feature of the vectors is left out.

The trees are complete-link trees of Manhattan distances. Two trees of the same points are compared by the places of
their leaves in the first one, where each of its clusters is a range: another tree has the same cluster where a merge's
leaves fill that range.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrospark.operators.kernels import greedy_merging, leaf_starts
from dendrospark.operators.merging import greedy_merges
from dendrospark.operators.vectors import distinct_vectors, pair_grid_measures, vector_pairs
from dendrospark.session import cut_lineage

RETURNS = "collection_id long, step long, times long"


def returning(tree: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """For each merge of ``tree``, by step, whether ``other`` has a cluster of exactly the same points."""
    tree, other = tree.sort_values("step"), other.sort_values("step")
    starts = leaf_starts(tree)
    low, high, found = dict(starts), dict(starts), set()
    for cluster, left, right, size in other[["cluster_id", "left_id", "right_id", "size"]].to_numpy().tolist():
        low[cluster], high[cluster] = min(low[left], low[right]), max(high[left], high[right])
        if high[cluster] - low[cluster] + 1 == size:
            found.add((low[cluster], size))
    return np.array([(starts[cluster], size) in found for cluster, size in tree[["cluster_id", "size"]].to_numpy().tolist()])


def tree_of(points: np.ndarray, features: np.ndarray) -> pd.DataFrame:
    """The complete-link tree of a few vectors; ``points`` ascend."""
    lengths = np.full(len(points), features.shape[1])
    dist = pair_grid_measures(features, lengths, features, lengths, ["manhattan"])["manhattan"]
    a, b = np.triu_indices(len(points), 1)
    return pd.DataFrame(greedy_merging(points, points[a], points[b], dist[a, b], "complete", int(points[-1])))


def _returns_in_tasks(points: DataFrame, cells: int = 2_000_000) -> DataFrame:
    """Count returns where a collection's distances fit one task; a task leaves out a range of positions, one at a time."""
    share = F.greatest(F.lit(1), F.floor(F.lit(cells) / (F.col("points") * F.col("points")))).cast("int")
    parts = points.withColumn("share", share).withColumn("first", F.explode(F.expr("sequence(0, positions - 1, share)")))

    def count(key: tuple[Any, ...], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("point_id")
        ids, width, first = rows["point_id"].to_numpy(), int(rows["positions"].iloc[0]), int(key[1])
        features = np.zeros((len(ids), width))
        for i, vector in enumerate(rows["features"]):
            features[i, : len(vector)] = vector
        tree = tree_of(ids, features)
        left_out = range(first, min(first + int(rows["share"].iloc[0]), width))
        times = sum(returning(tree, tree_of(ids, np.delete(features, place, 1))).astype(np.int64) for place in left_out)
        return pd.DataFrame({"collection_id": key[0], "step": tree["step"], "times": times})

    return parts.groupBy("collection_id", "first").applyInPandas(count, RETURNS)


def _returns_of_large(points: DataFrame, trees: DataFrame) -> DataFrame:
    """Count returns in collections of any size: pairs and trees are built apart for every position that is left out."""
    by = ["collection_id", "left_out"]
    each = points.withColumn("left_out", F.explode(F.expr("sequence(0, positions - 1)")))
    without = F.transform("features", lambda x, i: F.when(i == F.col("left_out"), 0.0).otherwise(x))
    pairs = vector_pairs(each.withColumn("features", without), by, "point_id", "features", ["manhattan"])
    others = greedy_merges(pairs.withColumnRenamed("manhattan", "dist"), "complete", by)
    full = trees.join(each.select(*by).distinct(), "collection_id")

    def count(key: tuple[Any, ...], tree: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        tree = tree.sort_values("step")
        return pd.DataFrame({"collection_id": key[0], "step": tree["step"], "times": returning(tree, other).astype(np.int64)})

    return full.groupBy(*by).cogroup(others.groupBy(*by)).applyInPandas(count, RETURNS)


def cluster_support(vectors: DataFrame, local_points: int = 3_000) -> DataFrame:
    """Each collection's complete-link merges with ``support``: the share of positions without which the cluster returns.

    ``vectors`` has collection_id, point_id and features. Null elements and positions beyond a vector's end count as 0.
    Support is null where all vectors are empty. Collections of more than ``local_points`` points are spread over tasks.
    """
    values = F.transform(F.col("features").cast("array<double>"), lambda x: F.coalesce(x, F.lit(0.0)))
    points = cut_lineage(distinct_vectors(vectors).select("collection_id", "point_id", values.alias("features")))
    pairs = vector_pairs(points, ["collection_id"], "point_id", "features", ["manhattan"]).withColumnRenamed("manhattan", "dist")
    trees = cut_lineage(greedy_merges(pairs, "complete", ["collection_id"]))
    sizes = points.groupBy("collection_id").agg(F.count("*").alias("points"), F.max(F.size("features")).alias("positions"))
    sizes = cut_lineage(sizes.where("points > 1"))
    sized = points.join(sizes.where("positions > 0"), "collection_id")
    returns = _returns_in_tasks(sized.where(F.col("points") <= local_points))
    if not sizes.where(F.col("points") > local_points).isEmpty():
        returns = returns.unionByName(_returns_of_large(sized.where(F.col("points") > local_points), trees))
    times = returns.groupBy("collection_id", "step").agg(F.sum("times").alias("times"))
    found = trees.join(times, ["collection_id", "step"], "left").join(sizes, "collection_id")
    return found.select(*trees.columns, F.when(F.col("positions") > 0, F.col("times") / F.col("positions")).alias("support"))
