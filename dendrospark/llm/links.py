"""Groups of ids that links join directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrospark.session import cut_lineage


def smallest_reachable(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(id, root) for every end of the links (a, b): the smallest id that it reaches.

    Each round points every id's neighbours at the smallest of them, first the larger neighbours,
    then the others. Paths shrink to stars in a number of rounds that grows with their length's logarithm.
    """
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.greatest("b", "root").alias("a"), F.least("b", "root").alias("b"))
        edges = cut_lineage(smaller.unionByName(least.select("a", F.col("root").alias("b"))).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
            )
        state = now
    raise RuntimeError("the links did not settle into groups")
