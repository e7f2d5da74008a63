"""Jobs over ``point_vectors``: pair measures and clustering inside each collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dendrospark.operators import vectors as V
from dendrospark.operators.merging import spanning_merges
from dendrospark.operators.support import cluster_support
from dendrospark.sources.tables import read_table


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_vectors")


def pairwise_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram intersection of every two vectors of a collection."""
    return V.pairwise_overlap(_vectors(spark, data_dir))


def pairwise_overlap_skip_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram intersection leaving out the first element."""
    return V.pairwise_overlap(_vectors(spark, data_dir), skip_first=True)


def pairwise_distances_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manhattan, Euclidean and cosine distances inside every collection."""
    return V.pairwise_distances(_vectors(spark, data_dir))


def overlap_clustering_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection, merge the most similar vectors first (largest overlap first)."""
    sims = V.pairwise_overlap(_vectors(spark, data_dir), forest="largest").withColumnRenamed("overlap", "dist")
    return spanning_merges(sims, ["collection_id"], descending=True)


def cluster_support_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which clusters of each collection's tree to trust: how often each returns when one feature is left out."""
    return cluster_support(_vectors(spark, data_dir))


# Reference SQL (DuckDB dialect) for the pair measures.
_VECTOR_PAIRS_SQL = """
WITH v AS (SELECT point_id, any_value(collection_id) AS collection_id, any_value(features) AS f
           FROM point_vectors WHERE features IS NOT NULL GROUP BY point_id)
SELECT a.collection_id, a.point_id AS src, b.point_id AS dst, a.f AS fa, b.f AS fb
FROM v a JOIN v b ON a.collection_id = b.collection_id AND a.point_id < b.point_id
"""

PAIRWISE_OVERLAP_SQL = f"""
SELECT collection_id, src, dst,
  coalesce(list_sum(list_transform(range(1, least(len(fa), len(fb)) + 1), lambda i: least(fa[i], fb[i]))), 0.0) AS overlap
FROM ({_VECTOR_PAIRS_SQL})
"""

PAIRWISE_OVERLAP_SKIP_FIRST_SQL = f"""
SELECT collection_id, src, dst,
  coalesce(list_sum(list_transform(range(2, least(len(fa), len(fb)) + 1), lambda i: least(fa[i], fb[i]))), 0.0) AS overlap
FROM ({_VECTOR_PAIRS_SQL})
"""

PAIRWISE_DISTANCES_VECTORS_SQL = f"""
WITH p AS (SELECT *, list_transform(range(1, greatest(len(fa), len(fb)) + 1),
             lambda i: coalesce(fa[i], 0.0) - coalesce(fb[i], 0.0)) AS d,
           sqrt(coalesce(list_sum(list_transform(fa, lambda x: x * x)), 0.0)) AS na,
           sqrt(coalesce(list_sum(list_transform(fb, lambda x: x * x)), 0.0)) AS nb,
           coalesce(list_sum(list_transform(range(1, least(len(fa), len(fb)) + 1), lambda i: fa[i] * fb[i])), 0.0) AS dot
           FROM ({_VECTOR_PAIRS_SQL}))
SELECT collection_id, src, dst, coalesce(list_sum(list_transform(d, lambda x: abs(x))), 0.0) AS manhattan,
  sqrt(coalesce(list_sum(list_transform(d, lambda x: x * x)), 0.0)) AS euclidean,
  CASE WHEN na > 0 AND nb > 0 THEN 1 - dot / (na * nb) END AS cosine
FROM p
"""
