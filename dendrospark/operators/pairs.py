"""Operators on pair tables ``(src, dst, dist)``, optionally keyed by a group.

Every operator is a plain DataFrame plan: filters, map-side-combined
aggregates and top-k sorts. ``group_cols`` names the columns that separate
independent graphs (a matrix id, a collection id); an empty list means one
graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dendrospark.operators.ranking import rank_within_groups, running_total


def upper_triangle(pairs: DataFrame) -> DataFrame:
    """Rows written with the smaller id first; diagonal and lower rows dropped, not mirrored."""
    return pairs.where(F.col("src") < F.col("dst"))


def canonical_pairs(pairs: DataFrame, group_cols: Sequence[str] = (), largest: bool = False) -> DataFrame:
    """One row per unordered pair given as src < dst, with its smallest (or largest) distance."""
    agg = F.max("dist") if largest else F.min("dist")
    return upper_triangle(pairs).groupBy(*group_cols, "src", "dst").agg(agg.alias("dist"))


def points_of(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct point ids found at either end of the pairs, as ``point_id``."""
    ends = pairs.select(*group_cols, F.explode(F.array("src", "dst")).alias("point_id"))
    return ends.distinct()


def closest_pair(pairs: DataFrame) -> DataFrame:
    """The single pair with the smallest (dist, src, dst); a distributed top-1."""
    return pairs.orderBy("dist", "src", "dst").limit(1).select("src", "dst", "dist")


def closest_pair_per_group(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group, the pair with the smallest (dist, src, dst), by a min-of-struct aggregate."""
    best = F.min(F.struct("dist", "src", "dst")).alias("b")
    return pairs.groupBy(*group_cols).agg(best).select(*group_cols, "b.src", "b.dst", "b.dist")


def farthest_pairs(pairs: DataFrame, m: int) -> DataFrame:
    """The ``m`` pairs with the largest distance, ranked (ties: smaller src, then dst)."""
    order = [F.desc("dist"), F.col("src"), F.col("dst")]
    top = pairs.orderBy(*order).limit(m)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "src", "dst", "dist")


def farthest_pairs_per_group(pairs: DataFrame, group_cols: Sequence[str], keep: DataFrame) -> DataFrame:
    """Per group, the pairs ranked by (dist desc, src, dst), keeping ranks up to ``keep.limit``.

    ``keep`` has the group columns and a ``limit`` column.
    """
    ranked = rank_within_groups(pairs, group_cols, [F.desc("dist"), F.col("src"), F.col("dst")])
    return ranked.join(keep, list(group_cols)).where(F.col("rank") <= F.col("limit")).select(
        *group_cols, "rank", "src", "dst", "dist"
    )


def nearest_neighbour(pairs: DataFrame) -> DataFrame:
    """Each point's other end with the smallest (dist, neighbour_id)."""
    both = pairs.select(F.col("src").alias("point_id"), F.col("dst").alias("nb"), "dist").unionByName(
        pairs.select(F.col("dst").alias("point_id"), F.col("src").alias("nb"), "dist")
    )
    best = both.groupBy("point_id").agg(F.min(F.struct("dist", "nb")).alias("b"))
    return best.select("point_id", F.col("b.nb").alias("neighbour_id"), F.col("b.dist").alias("dist"))


def init_clusters(point_ids: DataFrame) -> DataFrame:
    """One singleton cluster per distinct point: ``cluster_id = point_id``."""
    return point_ids.select("point_id").distinct().withColumn("cluster_id", F.col("point_id"))


def exact_median_per_group(values: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Exact median of ``value_col`` per group, with ``n`` the number of values.

    Values are counted per (group, value) first, then a distributed running
    count over each group's histogram finds the value(s) at the middle
    rank(s): the middle value, or the mean of the two middle values.
    """
    keys = list(group_cols)
    if not keys:
        values = values.withColumn("_all", F.lit(0))
        keys = ["_all"]
    hist = values.groupBy(*keys, F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_total(hist, keys, ["_v"], "_cum", weight_col="_c")
    sizes = hist.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    cum = cum.join(sizes, keys)
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    prev = F.col("_cum") - F.col("_c")
    covers_lo = (prev < lo_rank) & (lo_rank <= F.col("_cum"))
    covers_hi = (prev < hi_rank) & (hi_rank <= F.col("_cum"))
    out = cum.where(covers_lo | covers_hi).groupBy(*keys).agg(
        F.first("_n").alias("n"),
        ((F.max(F.when(covers_lo, F.col("_v"))) + F.max(F.when(covers_hi, F.col("_v")))) / 2).alias("median"),
    )
    return out.drop("_all") if "_all" in keys else out
