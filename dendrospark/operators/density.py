"""Dense clusters of points, found at whatever height each of them holds together best.

Two points reach each other at the largest of their distance and their cores, a point's core being the distance to its
k-th nearest other point. Seen from the top of the single-link tree of reaches, a cluster lives on while it only loses
few points at a time, and ends where it falls apart. Long-lived clusters win over those that contain them or lie in them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dendrospark.operators.merging import spanning_merges
from dendrospark.operators.pairs import points_of
from dendrospark.session import cut_lineage


def reaches(pairs: DataFrame, keys: Sequence[str], neighbours: int) -> DataFrame:
    """The pairs with their reach as ``dist``; pairs of a point with fewer than ``neighbours`` others are left out."""
    ends = F.array(F.struct(F.col("src").alias("point_id")), F.struct(F.col("dst").alias("point_id")))
    nearest = Window.partitionBy(*keys, "point_id").orderBy("dist")
    placed = pairs.select(*keys, "dist", F.inline(ends)).withColumn("place", F.row_number().over(nearest))
    cores = cut_lineage(placed.where(F.col("place") == neighbours).select(*keys, "point_id", F.col("dist").alias("core")))
    core_of = lambda end: cores.select(*keys, F.col("point_id").alias(end), F.col("core").alias(f"{end}_core"))
    both = pairs.join(core_of("src"), [*keys, "src"]).join(core_of("dst"), [*keys, "dst"])
    return both.select(*keys, "src", "dst", F.greatest("dist", "src_core", "dst_core").alias("dist"))


class Lives:
    """Clusters seen on the way down one tree of reaches, each listed after the one it came from.

    The first holds all points. ``top`` is the merge that a cluster starts with. Closeness is 1 / height in units of the
    largest one, so that no height overflows.
    """

    def __init__(self, children: list, closeness: list, sizes: list, heights: list, first_id: int, smallest: int):
        last = len(children) - 1
        self.top, self.parent, self.start, self.stability = [last], [-1], [0.0], [0.0]
        waiting = [(last, 0)] if sizes[last] >= smallest else []
        while waiting:
            merge, cluster = waiting.pop()
            # Merges of one height happen at once.
            together, groups = [merge], []
            while together:
                for child in children[together.pop()]:
                    inner = child - first_id
                    if inner >= 0 and heights[inner] == heights[merge]:
                        together.append(inner)
                    elif inner >= 0 and sizes[inner] >= smallest:
                        groups.append(inner)
            leaving = sizes[merge] - (sizes[groups[0]] if len(groups) == 1 else 0)
            self.stability[cluster] += leaving * (closeness[merge] - self.start[cluster])
            if len(groups) == 1:
                waiting.append((groups[0], cluster))
                continue
            for group in groups:
                waiting.append((group, len(self.top)))
                self.top.append(group)
                self.parent.append(cluster)
                self.start.append(closeness[merge])
                self.stability.append(0.0)

    def most_stable(self, tolerance: float) -> list[int]:
        """Tops of the disjoint clusters with the largest total stability, without the first cluster."""
        inside, preferred = [0.0] * len(self.top), [False] * len(self.top)
        for cluster in range(len(self.top) - 1, 0, -1):
            preferred[cluster] = self.stability[cluster] >= inside[cluster] * (1 - tolerance)
            inside[self.parent[cluster]] += self.stability[cluster] if preferred[cluster] else inside[cluster]
        covered, found = [False] * len(self.top), []
        for cluster in range(1, len(self.top)):
            covered[cluster] = covered[self.parent[cluster]]
            if preferred[cluster] and not covered[cluster]:
                covered[cluster] = True
                found.append(self.top[cluster])
        return found


def dense_members(merges: pd.DataFrame, floor: float, smallest: int, tolerance: float = 1e-9) -> pd.DataFrame:
    """(point_id, cluster_id, size) of the points in the chosen clusters of one tree; heights count as ``floor`` at least."""
    merges = merges.sort_values("step")
    children, sizes, heights = merges[["left_id", "right_id"]].to_numpy().tolist(), merges["size"].tolist(), merges["height"].tolist()
    first_id = int(merges["cluster_id"].iloc[0])
    closeness = (floor / merges["height"].clip(lower=floor)).tolist()
    owner = dict.fromkeys(Lives(children, closeness, sizes, heights, first_id, smallest).most_stable(tolerance))
    for top in owner:
        owner[top] = top
    rows = []
    for merge in range(len(children) - 1, -1, -1):
        top = owner.pop(merge, None)
        if top is None:
            continue
        for child in children[merge]:
            if child >= first_id:
                owner[child - first_id] = top
            else:
                rows.append((child, top, sizes[top]))
    found = pd.DataFrame(rows, columns=["point_id", "top", "size"]).astype("int64")
    return found.assign(cluster_id=found.groupby("top")["point_id"].transform("min"))[["point_id", "cluster_id", "size"]]


def density_clusters(pairs: DataFrame, keys: Sequence[str], neighbours: int = 4, smallest: int = 5) -> DataFrame:
    """(keys, point_id, cluster_id, size) for every point; the last two are null for points outside dense clusters.

    ``pairs`` gives a distance for every two points of a group. ``cluster_id`` is the cluster's smallest point and
    ``size`` counts the points that it starts with. Only the merges of a group, fewer than its points, meet in one task.
    """
    keys = list(keys)
    pairs = cut_lineage(pairs.select(*keys, "src", "dst", "dist"))
    reach = cut_lineage(reaches(pairs, keys, neighbours))
    floors = reach.groupBy(*keys).agg(F.coalesce(F.min(F.when(F.col("dist") > 0, F.col("dist"))), F.lit(1.0)).alias("floor"))
    schema = T.StructType([pairs.schema[k] for k in keys] + [T.StructField(c, T.LongType()) for c in ("point_id", "cluster_id", "size")])

    def choose(key: tuple[Any, ...], merges: pd.DataFrame) -> pd.DataFrame:
        found = dense_members(merges, float(merges["floor"].iloc[0]), smallest)
        return found.assign(**dict(zip(keys, key)))[schema.names]

    dense = spanning_merges(reach, keys).join(floors, keys).groupBy(*keys).applyInPandas(choose, schema)
    return points_of(pairs, keys).join(dense, [*keys, "point_id"], "left").select(*schema.names)
