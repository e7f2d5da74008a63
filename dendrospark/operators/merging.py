"""Agglomerative clustering of pair tables: single, farthest-first, complete, average.

Result contract (shared by every method):

* step s counts from 1, ``cluster_id = id_base + s``; ``id_base`` is the
  largest point id of the group unless given;
* ``left_id < right_id`` are the ids of the two clusters joined (a point id
  for a singleton, else the cluster id that formed it);
* ``height`` is the merging distance and ``size`` the points in the new cluster.

Single-link merging and farthest-first take pairs in (dist, src, dst) order, or
(-dist, src, dst), and merge whenever a pair joins two clusters: Kruskal's
algorithm. The merges are the spanning forest's edges, so the plan is

1. shrink every partition to its own spanning forest (``mapInPandas``; by the
   filtering property no edge of the global forest is lost, and a partition
   keeps fewer edges than it has points);
2. size check per group: groups whose remaining edges fit ``local_limit`` are
   numbered by one ``applyInPandas`` task each; edges of larger groups are first
   filtered again in fewer, fuller tasks, as long as that drops most of them;
3. groups that are still larger run distributed Borůvka rounds (each cluster picks its
   cheapest outgoing pair with a min-of-struct aggregate, clusters merge by
   pointer jumping) until the pairs between clusters fit one task, then go through step 2.

Complete-link, average-link and Ward merging merge by the (distance, smaller name, larger
name) order, a cluster's name being its smallest point id. Groups within
``local_points`` points run in one task each (nearest-neighbour chain, exact
means). Larger groups run mutual-nearest-neighbour rounds as DataFrame joins
and finish locally once the contracted table fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dendrospark.operators import kernels
from dendrospark.operators.components import resolve_roots
from dendrospark.session import cut_lineage

MERGE_FIELDS = [
    T.StructField("step", T.LongType(), False),
    T.StructField("cluster_id", T.LongType(), False),
    T.StructField("left_id", T.LongType(), False),
    T.StructField("right_id", T.LongType(), False),
    T.StructField("height", T.DoubleType(), False),
    T.StructField("size", T.LongType(), False),
]
MERGE_COLS = [f.name for f in MERGE_FIELDS]

SINGLE_METHODS = {"single": False, "farthest": True}
GREEDY_METHODS = ("complete", "average", "ward")

# Method names accepted from users: canonical names and their aliases.
METHOD_ALIASES = {
    "single": "single",
    "min": "single",
    "complete": "complete",
    "average": "average",
    "avg": "average",
    "farthest": "farthest",
}


def resolve_method(method: str) -> str:
    """Canonical method name; ``max`` is refused because it is ambiguous."""
    key = (method or "").strip().lower()
    if key == "max":
        raise ValueError("method 'max' is ambiguous: use 'farthest' (maximum spanning forest) or 'complete'")
    if key not in METHOD_ALIASES:
        raise ValueError(f"unknown method {method!r}; use single, complete, average or farthest")
    return METHOD_ALIASES[key]


def _group_fields(df: DataFrame, group_cols: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in group_cols]


def _with_group_key(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    if group_cols:
        return df, list(group_cols), False
    return df.withColumn("_g", F.lit(0).cast("bigint")), ["_g"], True


def id_bases(pairs: DataFrame, group_cols: Sequence[str], points: DataFrame | None = None) -> DataFrame:
    """Largest point id per group, over the pairs' ends and an optional points table."""
    ids = pairs.select(*group_cols, F.greatest("src", "dst").alias("_id"))
    if points is not None:
        ids = ids.unionByName(points.select(*group_cols, F.col("point_id").alias("_id")))
    return ids.groupBy(*group_cols).agg(F.max("_id").alias("id_base"))


def forest_filter(
    edges: DataFrame, group_cols: Sequence[str], descending: bool, ends: tuple[str, str] = ("src", "dst")
) -> DataFrame:
    """Keep, per partition and group, only that chunk's spanning-forest edges; ``ends`` names the columns they join."""
    keys = list(group_cols)

    def keep(pdf: pd.DataFrame) -> pd.DataFrame:
        joined = [pdf[end].to_numpy() for end in ends]
        if keys:
            # The groups' forests are one forest over points that carry their group, however many groups there are.
            group = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
            ids, places = np.unique(np.concatenate(joined), return_inverse=True)
            joined = [group * len(ids) + side for side in (places[: len(pdf)], places[len(pdf):])]
        return pdf[kernels.spanning_forest_mask(pdf["src"].to_numpy(), pdf["dst"].to_numpy(), pdf["dist"].to_numpy(), descending, tuple(joined))]

    return edges.mapInPandas(lambda batches: kernels.kept_in_chunks(batches, keep), edges.schema)


def thinned(
    edges: DataFrame, group_cols: Sequence[str], descending: bool, local_limit: int, task_rows: int = 1_000_000,
    ends: tuple[str, str] = ("src", "dst"),
) -> DataFrame:
    """Filter again, in tasks of about ``task_rows`` edges, as long as there are more than ``local_limit`` and most of them go.

    Many partitions over few points each keep a forest of nearly all points; together these are far more than one forest.
    """
    rows = edges.count()
    while rows > local_limit:
        edges = cut_lineage(forest_filter(edges.repartition(-(-rows // task_rows)), group_cols, descending, ends))
        before, rows = rows, edges.count()
        if rows > before / 2:
            break
    return edges


def _kruskal_groups(edges: DataFrame, keys: list[str], bases: DataFrame, descending: bool) -> DataFrame:
    """One task per group: number the merges of its (already small) edge list."""
    schema = T.StructType(_group_fields(edges, keys) + MERGE_FIELDS)
    data = edges.join(bases, keys)

    def number(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=schema.names)
        r = kernels.kruskal_merges(
            pdf["src"].to_numpy(np.int64), pdf["dst"].to_numpy(np.int64), pdf["dist"].to_numpy(np.float64),
            int(pdf["id_base"].iloc[0]), descending,
        )
        out = pd.DataFrame({c: r[c] for c in MERGE_COLS})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[schema.names]

    return data.groupBy(*keys).applyInPandas(number, schema)


def _forest_in_task(edges: DataFrame, keys: list[str], descending: bool, ends: tuple[str, str] = ("src", "dst")) -> DataFrame:
    """One task per group: the spanning-forest edges of its (already small) edge list."""
    schema = T.StructType(_group_fields(edges, keys) + [
        T.StructField("src", T.LongType(), False), T.StructField("dst", T.LongType(), False),
        T.StructField("dist", T.DoubleType(), False),
    ])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        mask = kernels.spanning_forest_mask(
            pdf["src"].to_numpy(np.int64), pdf["dst"].to_numpy(np.int64), pdf["dist"].to_numpy(np.float64), descending,
            (pdf[ends[0]].to_numpy(np.int64), pdf[ends[1]].to_numpy(np.int64)),
        )
        return pdf.loc[mask, schema.names]

    return edges.groupBy(*keys).applyInPandas(final, schema)


def boruvka_forest(
    edges: DataFrame, group_cols: Sequence[str], descending: bool, local_limit: int = 4_000_000, max_rounds: int = 64
) -> DataFrame:
    """Spanning-forest edges of every group by distributed Borůvka rounds.

    Each round every cluster picks its first outgoing pair in the total order
    (a min-of-struct aggregate, combined on the map side), every picked pair
    is a forest edge, and clusters joined by picked pairs merge: a cluster
    points to the cluster across its pick, mutual picks keep the smaller id
    as root, and pointer jumping resolves the roots. The number of clusters
    at least halves per round. Pairs carry the clusters they join, so those
    inside one cluster go for good, and a group whose remaining pairs fit
    ``local_limit`` is finished in one task.
    """
    keys, ends = list(group_cols), ("a", "b")
    key = (-F.col("dist")) if descending else F.col("dist")
    cur = cut_lineage(edges.select(*keys, "src", "dst", "dist", F.col("src").alias("a"), F.col("dst").alias("b")))
    found = []
    for _ in range(max_rounds):
        large = cut_lineage(cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") > local_limit).select(*keys))
        found.append(_forest_in_task(cur.join(large, keys, "left_anti"), keys, descending, ends))
        if large.isEmpty():
            break
        cur = cur.join(large, keys, "left_semi")
        pick = F.struct(key.alias("_k"), "src", "dst", "dist")
        cand = cur.select(*keys, F.col("a").alias("c"), pick.alias("p"), F.col("b").alias("o")).unionByName(
            cur.select(*keys, F.col("b").alias("c"), pick.alias("p"), F.col("a").alias("o"))
        )
        best = cand.groupBy(*keys, "c").agg(F.min(F.struct("p", "o")).alias("b")).select(
            *keys, "c", "b.p.src", "b.p.dst", "b.p.dist", "b.o"
        )
        best = cut_lineage(best)
        found.append(best.select(*keys, "src", "dst", "dist").distinct())
        other = best.select(*keys, F.col("c").alias("o"), F.col("o").alias("o_pick"))
        hooks = best.join(other, [*keys, "o"], "left").select(
            *keys,
            F.col("c").alias("node"),
            F.when((F.col("o_pick") == F.col("c")) & (F.col("c") < F.col("o")), F.col("c"))
            .otherwise(F.col("o")).alias("parent"),
        )
        roots = resolve_roots(hooks, keys)
        for end in ends:
            now = roots.select(*keys, F.col("node").alias(end), F.col("root").alias("_r"))
            cur = cur.join(now, [*keys, end]).drop(end).withColumnRenamed("_r", end)
        cur = cut_lineage(forest_filter(cur.where(F.col("a") != F.col("b")), keys, descending, ends))
        if roots.where("hops = 0").count() <= local_limit // 2:
            # A full task now keeps at most half of its pairs.
            cur = thinned(cur, keys, descending, local_limit, local_limit, ends)
    else:
        raise RuntimeError("the spanning forest did not settle")
    return cut_lineage(reduce(DataFrame.unionByName, found))


def spanning_merges(
    pairs: DataFrame,
    group_cols: Sequence[str] = (),
    descending: bool = False,
    points: DataFrame | None = None,
    id_base: DataFrame | None = None,
    local_limit: int = 4_000_000,
) -> DataFrame:
    """Single-link (or farthest-first) merges of canonical pairs, per group.

    ``pairs`` has the group columns, ``src < dst`` and ``dist``, one row per
    pair. ``points`` (group columns and ``point_id``) only widens
    ``id_base``: points without pairs never merge. ``id_base`` may be given
    as a table of group columns and ``id_base``.
    """
    pairs, keys, synthetic = _with_group_key(pairs, group_cols)
    if points is not None and synthetic:
        points = points.withColumn("_g", F.lit(0).cast("bigint"))
    filtered = cut_lineage(forest_filter(pairs.select(*keys, "src", "dst", "dist"), keys, descending))
    if id_base is None:
        # Every point with a pair has one in the forest too.
        bases = id_bases(filtered, keys, points)
    else:
        bases = id_base if not synthetic else id_base.withColumn("_g", F.lit(0).cast("bigint"))
    bases = bases.select(*keys, F.col("id_base").cast("bigint").alias("id_base"))

    over_limit = lambda edges: cut_lineage(edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") > local_limit).select(*keys))
    large = over_limit(filtered)
    if not large.isEmpty():
        fewer = thinned(filtered.join(large, keys, "left_semi"), keys, descending, local_limit)
        filtered = filtered.join(large, keys, "left_anti").unionByName(fewer)
        large = over_limit(fewer)
    small_edges = filtered.join(large, keys, "left_anti")
    result = _kruskal_groups(small_edges, keys, bases, descending)
    if not large.isEmpty():
        big_edges = filtered.join(large, keys, "left_semi")
        forest = boruvka_forest(big_edges, keys, descending, local_limit)
        fsizes = forest.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
        too_big = fsizes.where(F.col("_m") > local_limit)
        if not too_big.isEmpty():
            from dendrospark.operators.dendrogram import forest_dendrogram

            big = forest.join(too_big.select(*keys), keys, "left_semi")
            rest = forest.join(too_big.select(*keys), keys, "left_anti")
            result = result.unionByName(_kruskal_groups(rest, keys, bases, descending)).unionByName(
                forest_dendrogram(big, keys, bases, descending, local_limit)
            )
        else:
            result = result.unionByName(_kruskal_groups(forest, keys, bases, descending))
    return result.drop("_g") if synthetic else result


def spanning_forest_edges(
    pairs: DataFrame, group_cols: Sequence[str] = (), descending: bool = False, local_limit: int = 4_000_000
) -> DataFrame:
    """The spanning-forest pairs (src, dst, dist) that cause a merge, per group."""
    pairs, keys, synthetic = _with_group_key(pairs, group_cols)
    filtered = cut_lineage(forest_filter(pairs.select(*keys, "src", "dst", "dist"), keys, descending))
    sizes = filtered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    large = cut_lineage(sizes.where(F.col("_m") > local_limit).select(*keys))
    small = filtered.join(large, keys, "left_anti")
    result = _forest_in_task(small, keys, descending)
    if not large.isEmpty():
        result = result.unionByName(boruvka_forest(filtered.join(large, keys, "left_semi"), keys, descending, local_limit))
    return result.drop("_g") if synthetic else result


def greedy_merges(
    pairs: DataFrame,
    method: str,
    group_cols: Sequence[str] = (),
    local_points: int = 3_000,
) -> DataFrame:
    """Complete-link, average-link or Ward merges of full canonical pair tables, per group.

    Every two points of a group must have a pair. Groups of at most
    ``local_points`` points are solved in one task each; larger groups are
    contracted by distributed mutual-nearest-neighbour rounds first. ``ward`` always makes the merge
    that adds least to the spread, the squared distances inside clusters; any distances will do.
    """
    method = method if method in GREEDY_METHODS else resolve_method(method)
    if method not in GREEDY_METHODS:
        raise ValueError(f"greedy_merges handles complete-link, average-link and Ward merging, not {method!r}")
    pairs, keys, synthetic = _with_group_key(pairs, group_cols)
    pairs = cut_lineage(pairs.select(*keys, "src", "dst", "dist"))
    pts = pairs.select(*keys, F.explode(F.array("src", "dst")).alias("p")).groupBy(*keys).agg(
        F.countDistinct("p").alias("_n"), F.max("p").alias("id_base"), F.count(F.lit(1)).alias("_e")
    )
    pts = cut_lineage(pts)
    incomplete = pts.where(F.col("_e") / 2 != F.col("_n") * (F.col("_n") - 1) / 2)
    if not incomplete.isEmpty():
        raise ValueError(f"{method} merging needs a distance for every two points of a group")
    large = pts.where(F.col("_n") > local_points).select(*keys)
    small_pairs = pairs.join(large, keys, "left_anti").join(pts.select(*keys, "id_base"), keys)
    schema = T.StructType(_group_fields(pairs, keys) + MERGE_FIELDS)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        src = pdf["src"].to_numpy(np.int64)
        dst = pdf["dst"].to_numpy(np.int64)
        r = kernels.greedy_merging(
            np.concatenate([src, dst]), src, dst, pdf["dist"].to_numpy(np.float64), method, int(pdf["id_base"].iloc[0])
        )
        out = pd.DataFrame({c: r[c] for c in MERGE_COLS})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[schema.names]

    result = small_pairs.groupBy(*keys).applyInPandas(solve, schema)
    if not large.isEmpty():
        from dendrospark.operators.rounds import mutual_nearest_merges

        big = pairs.join(large, keys, "left_semi")
        result = result.unionByName(
            mutual_nearest_merges(big, keys, method, pts.select(*keys, "id_base"), local_points)
        )
    return result.drop("_g") if synthetic else result


def agglomerate(
    pairs: DataFrame,
    method: str = "single",
    k: int = 1,
    group_cols: Sequence[str] = (),
    points: DataFrame | None = None,
) -> DataFrame:
    """Merge tree of canonical pairs with the given merging, stopped at ``k`` clusters.

    Keeps the merges with step at most n - k, where n counts the points of the
    group (the pairs' ends, plus ``points`` when given).
    """
    if k is None or k < 1:
        raise ValueError("k must be at least 1")
    method = resolve_method(method)
    if method in SINGLE_METHODS:
        merges = spanning_merges(pairs, group_cols, SINGLE_METHODS[method], points)
    else:
        merges = greedy_merges(pairs, method, group_cols)
    return stop_at_k(merges, pairs, group_cols, k, points)


def stop_at_k(
    merges: DataFrame, pairs: DataFrame, group_cols: Sequence[str], k: int, points: DataFrame | None = None
) -> DataFrame:
    """Keep merges with step <= n - k, n being each group's number of points."""
    keys = list(group_cols)
    ends = pairs.select(*keys, F.explode(F.array("src", "dst")).alias("p"))
    if points is not None:
        ends = ends.unionByName(points.select(*keys, F.col("point_id").alias("p")))
    counts = ends.groupBy(*keys).agg(F.countDistinct("p").alias("_n"))
    if not keys:
        n = counts.first()["_n"] or 0
        return merges.where(F.col("step") <= F.lit(n - k))
    return merges.join(counts, keys).where(F.col("step") <= F.col("_n") - F.lit(k)).drop("_n")
