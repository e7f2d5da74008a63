"""Connected components and root finding by pointer jumping.

Both are iterative DataFrame plans: each round is a join plus an aggregate,
its result is checkpointed in the cluster's checkpoint folder (so lineage
stays one round long and a lost executor costs one round), and the loop ends
when a round changes nothing. Rounds grow with the logarithm of the depth of
the pointer forest, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dendrospark.operators.kernels import joining_edges, kept_in_chunks, spanning_forest_mask
from dendrospark.session import cut_lineage


def resolve_roots(parents: DataFrame, key_cols: Sequence[str], max_rounds: int = 64) -> DataFrame:
    """Follow ``parent`` pointers to the top: returns (keys, node, root, hops).

    ``parents`` has the key columns, ``node`` and ``parent`` (equal to ``node``
    for a root, or NULL). Each round replaces every pointer by its pointer's
    pointer (pointer doubling), so a chain of depth d needs about log2(d)
    rounds. ``hops`` counts the links from the node to its root.
    """
    keys = list(key_cols)
    cur = parents.select(
        *keys, "node", F.coalesce("parent", "node").alias("root"),
        F.when(F.col("parent").isNull() | (F.col("parent") == F.col("node")), F.lit(0)).otherwise(F.lit(1))
        .cast("bigint").alias("hops"),
    )
    cur = cut_lineage(cur)
    for _ in range(max_rounds):
        nxt = cur.alias("a").join(
            cur.alias("b"),
            [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a.root") == F.col("b.node")],
            "left",
        ).select(
            *[F.col(f"a.{k}").alias(k) for k in keys],
            F.col("a.node").alias("node"),
            F.coalesce(F.col("b.root"), F.col("a.root")).alias("root"),
            (F.col("a.hops") + F.coalesce(F.col("b.hops"), F.lit(0))).alias("hops"),
            (F.coalesce(F.col("b.root"), F.col("a.root")) != F.col("a.root")).alias("_moved"),
        )
        nxt = cut_lineage(nxt)
        if nxt.where("_moved").isEmpty():
            return nxt.drop("_moved")
        cur = nxt.drop("_moved")
    raise RuntimeError("pointer jumping did not settle; the parent table has a cycle")


def _forest_edges(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Per partition and group, drop edges that close a cycle (components are unchanged)."""
    def forest(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[spanning_forest_mask(pdf["src"].to_numpy(), pdf["dst"].to_numpy(), np.zeros(len(pdf)))]

    def keep(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([forest(g) for _, g in pdf.groupby(keys, sort=False)])

    return edges.mapInPandas(lambda batches: kept_in_chunks(batches, keep), edges.schema)


def _label_small(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Components of each group in one task; the label is the smallest id of the component."""
    schema = T.StructType([edges.schema[k] for k in keys] + [
        T.StructField("point_id", T.LongType(), False), T.StructField("component_id", T.LongType(), False)])

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        s, d = pdf["src"].to_numpy(np.int64), pdf["dst"].to_numpy(np.int64)
        ids, inv = np.unique(np.concatenate([s, d]), return_inverse=True)
        cluster = joining_edges(inv[: len(s)], inv[len(s):], len(ids))[1]
        smallest = np.full(len(ids), len(ids))
        np.minimum.at(smallest, cluster, np.arange(len(ids)))
        out = pd.DataFrame({"point_id": ids, "component_id": ids[smallest[cluster]]})
        for k in reversed(keys):
            out.insert(0, k, pdf[k].iloc[0])
        return out[schema.names]

    return edges.groupBy(*keys).applyInPandas(label, schema)


def connected_components(
    edges: DataFrame, key_cols: Sequence[str] = (), max_rounds: int = 200, local_limit: int = 4_000_000
) -> DataFrame:
    """Label every endpoint with the smallest point id of its component.

    Returns (keys, point_id, component_id). Every partition first keeps only
    a spanning forest of its edges; groups whose remaining edges fit
    ``local_limit`` are labelled in one task each. Larger groups run rounds
    that hook every current label to the smallest label among its
    neighbours' labels (roots only hook to smaller roots, so no cycles form)
    and then compress the label forest by pointer jumping, until the links
    between labels fit one task.
    """
    keys = list(key_cols)
    synthetic = not keys
    if synthetic:
        edges = edges.withColumn("_cg", F.lit(0).cast("bigint"))
        keys = ["_cg"]
    forest = cut_lineage(_forest_edges(edges.select(*keys, "src", "dst"), keys))
    sizes = forest.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    large = cut_lineage(sizes.where(F.col("_m") > local_limit).select(*keys))
    result = _label_small(forest.join(large, keys, "left_anti"), keys)
    if not large.isEmpty():
        result = result.unionByName(_label_rounds(forest.join(large, keys, "left_semi"), keys, max_rounds, local_limit))
    return result.drop("_cg") if synthetic else result


def _label_rounds(edges: DataFrame, keys: list[str], max_rounds: int, local_limit: int) -> DataFrame:
    """Distributed hook-and-jump rounds for groups too large for one task.

    After every round the links join labels instead of points; once those of every group fit ``local_limit``, one task
    per group labels the rest.
    """
    links, labels = edges.select(*keys, "src", "dst"), None
    for _ in range(max_rounds):
        most = links.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m")).agg(F.max("_m")).first()[0] or 0
        if most <= local_limit:
            roots = cut_lineage(_label_small(links, keys).select(*keys, F.col("point_id").alias("node"), F.col("component_id").alias("root")))
        else:
            # Each label hooks onto the smallest neighbouring label, if that is smaller.
            ends = links.select(*keys, F.col("src").alias("node"), F.col("dst").alias("other")).unionByName(
                links.select(*keys, F.col("dst").alias("node"), F.col("src").alias("other"))
            )
            hooks = ends.groupBy(*keys, "node").agg(F.min("other").alias("_o"))
            roots = resolve_roots(hooks.select(*keys, "node", F.least("node", "_o").alias("parent")), keys).drop("hops")
        if labels is None:
            labels = roots.select(*keys, F.col("node").alias("point_id"), F.col("root").alias("component_id"))
        else:
            labels = cut_lineage(labels.join(roots.withColumnRenamed("node", "component_id"), [*keys, "component_id"], "left").select(
                *keys, "point_id", F.coalesce("root", "component_id").alias("component_id")
            ))
        if most <= local_limit:
            return labels
        for end in ("src", "dst"):
            links = links.join(roots.withColumnRenamed("node", end), [*keys, end]).drop(end).withColumnRenamed("root", end)
        # Links inside one component no longer matter.
        links = cut_lineage(_forest_edges(links.where(F.col("src") != F.col("dst")), keys))
    raise RuntimeError("connected components did not converge")
