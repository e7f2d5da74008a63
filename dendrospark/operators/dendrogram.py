"""Merge table of a spanning forest too large for one task, by divide and conquer on ranks.

The forest's edges are ranked in merge order (distributed rank). An
instance is a set of ranked edges over weighted vertices, where every vertex
stands for a node of the final tree (a point, or the merge that formed it).
An instance with at most ``local_limit`` edges is solved in one task by
union-find. A larger one is split at its median rank:

* the low half keeps the instance's vertices;
* the high half runs over the connected components of the low half
  (distributed connected components). A component stands for its highest
  ranked low edge, which is the root of its subtree; its weight is the sum of
  its vertices' weights. Vertices without a low edge stay as they are.

Both halves are solved the same way, level by level, so the number of levels
is log2(edges / local_limit) and every task sees a bounded instance. Every
edge is solved in exactly one instance, and its two children and size come
out directly, since children are the nodes its endpoints' clusters stand for.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dendrospark.operators.components import connected_components
from dendrospark.operators.ranking import rank_within_groups
from dendrospark.session import cut_lineage


def _solve_schema(keys_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(keys_fields + [
        T.StructField("rank", T.LongType(), False),
        T.StructField("a_edge", T.BooleanType(), False), T.StructField("a_ref", T.LongType(), False),
        T.StructField("b_edge", T.BooleanType(), False), T.StructField("b_ref", T.LongType(), False),
        T.StructField("size", T.LongType(), False),
    ])


def _solve_small(edges: DataFrame, verts: DataFrame, keys: list[str]) -> DataFrame:
    """Union-find over each small instance; children are the nodes the clusters stand for."""
    # No column holds NULL: whole numbers with gaps would reach pandas as floats and lose digits.
    none = F.lit(0).cast("bigint")
    rows = edges.select(*keys, "inst", "src", "dst", "rank", F.lit(False).alias("is_vertex"),
                        F.lit(False).alias("is_edge"), none.alias("ref"), none.alias("w")).unionByName(
        verts.select(*keys, "inst", F.col("v").alias("src"), none.alias("dst"), none.alias("rank"),
                     F.lit(True).alias("is_vertex"), "is_edge", "ref", "w")
    )
    schema = _solve_schema([edges.schema[k] for k in keys])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        vx = pdf[pdf["is_vertex"]]
        ex = pdf[~pdf["is_vertex"]].sort_values("rank")
        # A vertex without a row is a plain point.
        info = {int(v): (bool(e), int(r), int(w)) for v, e, r, w in
                zip(vx["src"], vx["is_edge"], vx["ref"], vx["w"])}
        parent: dict[int, int] = {}
        node: dict[int, tuple[bool, int]] = {}
        weight: dict[int, int] = {}

        def find(x: int) -> int:
            if x not in parent:
                parent[x] = x
                e, r, w = info.get(x, (False, x, 1))
                node[x] = (e, r)
                weight[x] = w
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        out = {"rank": [], "a_edge": [], "a_ref": [], "b_edge": [], "b_ref": [], "size": []}
        for s, d, r in zip(ex["src"], ex["dst"], ex["rank"]):
            ra, rb = find(int(s)), find(int(d))
            (ae, ar), (be, br) = node[ra], node[rb]
            size = weight[ra] + weight[rb]
            parent[ra] = rb
            weight[rb] = size
            node[rb] = (True, int(r))
            out["rank"].append(int(r))
            out["a_edge"].append(ae)
            out["a_ref"].append(ar)
            out["b_edge"].append(be)
            out["b_ref"].append(br)
            out["size"].append(size)
        res = pd.DataFrame(out)
        for k in reversed(keys):
            res.insert(0, k, pdf[k].iloc[0])
        return res[schema.names]

    return rows.groupBy(*keys, "inst").applyInPandas(solve, schema)


def forest_dendrogram(
    forest: DataFrame,
    keys: Sequence[str],
    bases: DataFrame,
    descending: bool,
    local_limit: int,
    max_levels: int = 64,
) -> DataFrame:
    """Merge table (keys + step, cluster_id, left_id, right_id, height, size) of spanning forests.

    ``forest`` holds each group's forest edges (src, dst, dist), which never
    form a cycle; ``bases`` gives each group's ``id_base``.
    """
    keys = list(keys)
    order = [F.desc("dist") if descending else F.col("dist"), F.col("src"), F.col("dst")]
    ranked = cut_lineage(rank_within_groups(forest.select(*keys, "src", "dst", "dist"), keys, order, "rank"))
    edges = ranked.select(*keys, F.lit(1).cast("bigint").alias("inst"), "src", "dst", "rank")
    # Only vertices that stand for clusters have rows; at first all are points.
    verts = edges.where(F.lit(False)).select(
        *keys, "inst", F.col("src").alias("v"), F.lit(True).alias("is_edge"), F.col("rank").alias("ref"), F.col("rank").alias("w")
    )
    solved = []
    for _ in range(max_levels):
        edges, verts = cut_lineage(edges), cut_lineage(verts)
        stats = edges.groupBy(*keys, "inst").agg(
            F.count(F.lit(1)).alias("_m"), F.percentile_approx("rank", 0.5, 10_000).alias("_mid"),
            F.max("rank").alias("_max"),
        )
        stats = cut_lineage(stats)
        small = stats.where(F.col("_m") <= local_limit).select(*keys, "inst")
        big = stats.where(F.col("_m") > local_limit).select(
            *keys, "inst", F.least("_mid", F.col("_max") - 1).alias("_mid")
        )
        solved.append(cut_lineage(_solve_small(edges.join(small, [*keys, "inst"], "left_semi"),
                                               verts.join(small, [*keys, "inst"], "left_semi"), keys)))
        if big.isEmpty():
            break
        e_big = edges.join(big, [*keys, "inst"])
        low = cut_lineage(e_big.where(F.col("rank") <= F.col("_mid")).drop("_mid"))
        high = e_big.where(F.col("rank") > F.col("_mid")).drop("_mid")
        v_big = verts.join(big.select(*keys, "inst"), [*keys, "inst"], "left_semi")
        labels = connected_components(low.withColumn("_gi", F.col("inst")), [*keys, "_gi"]).select(
            *keys, F.col("_gi").alias("inst"), F.col("point_id").alias("v"), F.col("component_id").alias("c")
        )
        labels = cut_lineage(labels)
        top_rank = low.join(labels.withColumnRenamed("v", "src"), [*keys, "inst", "src"]).groupBy(
            *keys, "inst", "c").agg(F.max("rank").alias("ref"))
        weights = labels.join(v_big, [*keys, "inst", "v"], "left").groupBy(*keys, "inst", "c").agg(
            F.sum(F.coalesce("w", F.lit(1))).alias("w"))
        untouched = v_big.join(labels, [*keys, "inst", "v"], "left_anti")
        high_verts = weights.join(top_rank, [*keys, "inst", "c"]).select(
            *keys, "inst", F.col("c").alias("v"), F.lit(True).alias("is_edge"), "ref", "w"
        ).unionByName(untouched).withColumn("inst", F.col("inst") * 2 + 1)
        for end in ("src", "dst"):
            high = high.join(labels.withColumnRenamed("v", end), [*keys, "inst", end], "left").withColumn(
                end, F.coalesce("c", end)).drop("c")
        high_edges = high.select(*keys, (F.col("inst") * 2 + 1).alias("inst"), "src", "dst", "rank")
        low_edges = low.select(*keys, (F.col("inst") * 2).alias("inst"), "src", "dst", "rank")
        low_verts = v_big.join(labels, [*keys, "inst", "v"], "left_semi").withColumn("inst", F.col("inst") * 2)
        edges = low_edges.unionByName(high_edges)
        verts = low_verts.unionByName(high_verts.select(*low_verts.columns))
    else:
        raise RuntimeError("forest split did not finish")
    merged = solved[0]
    for part in solved[1:]:
        merged = merged.unionByName(part)
    full = merged.join(ranked.select(*keys, "rank", "dist"), [*keys, "rank"]).join(bases, keys)
    a = F.when(F.col("a_edge"), F.col("id_base") + F.col("a_ref")).otherwise(F.col("a_ref"))
    b = F.when(F.col("b_edge"), F.col("id_base") + F.col("b_ref")).otherwise(F.col("b_ref"))
    return full.select(
        *keys, F.col("rank").alias("step"), (F.col("id_base") + F.col("rank")).alias("cluster_id"),
        F.least(a, b).alias("left_id"), F.greatest(a, b).alias("right_id"), F.col("dist").alias("height"), "size",
    )
