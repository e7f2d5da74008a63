"""Jobs over ``pair_distances`` (one large sparse graph) and ``point_groups``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrospark.operators import groups as G
from dendrospark.operators import pairs as P
from dendrospark.operators.components import connected_components as components_of
from dendrospark.operators.gap_merging import average_merges_with_gaps
from dendrospark.operators.merging import spanning_forest_edges, spanning_merges, stop_at_k
from dendrospark.sources.dendrogram_text import dendrogram_lines as render_lines
from dendrospark.sources.tables import read_table


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_distances").select("src", "dst", "dist")


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_groups").select("point_id", "group_id")


def _canonical(spark: SparkSession, data_dir: str, largest: bool = False) -> DataFrame:
    return P.canonical_pairs(_pairs(spark, data_dir), largest=largest)


def average_link_clustering_missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-link tree of the whole graph; a missing pair counts as far apart as the farthest one."""
    return average_merges_with_gaps(_canonical(spark, data_dir))


def upper_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair rows written with the smaller id first, repeats kept."""
    return P.upper_triangle(_pairs(spark, data_dir))


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unordered pair with its smallest measured distance."""
    return _canonical(spark, data_dir)


def closest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest pair of the graph."""
    return P.closest_pair(_canonical(spark, data_dir))


def farthest_pairs(spark: SparkSession, data_dir: str, m: int = 10) -> DataFrame:
    """The m farthest pairs, ranked; a repeated pair takes its largest distance."""
    return P.farthest_pairs(_canonical(spark, data_dir, largest=True), m)


def nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's nearest other point."""
    return P.nearest_neighbour(_canonical(spark, data_dir))


def init_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One singleton cluster per point of the pairs (any orientation) or the groups table."""
    pairs = _pairs(spark, data_dir)
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("point_id")).unionByName(
        _groups(spark, data_dir).select("point_id")
    )
    return P.init_clusters(ids)


def single_link_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-link merge tree of the whole graph."""
    return spanning_merges(_canonical(spark, data_dir))


def farthest_first_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tree joining the farthest remaining pair first (maximum spanning forest)."""
    return spanning_merges(_canonical(spark, data_dir, largest=True), descending=True)


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs that cause a single-link merge."""
    return spanning_forest_edges(_canonical(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component (smallest point id) and component size of every point."""
    labels = components_of(_canonical(spark, data_dir))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component_id").select("point_id", "component_id", "size")


def flat_clusters_at_height(spark: SparkSession, data_dir: str, h: float = 5.0) -> DataFrame:
    """Flat clusters of the single-link tree cut at height ``h``."""
    canon = _canonical(spark, data_dir)
    points = P.points_of(canon)
    labels = components_of(canon.where(F.col("dist") <= h))
    out = points.join(labels, "point_id", "left").select(
        "point_id", F.coalesce("component_id", "point_id").alias("cluster_id")
    )
    sizes = out.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return out.join(sizes, "cluster_id").select("point_id", "cluster_id", "size")


def dendrogram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single-link merges as ``cluster_id,left_id,right_id`` text lines."""
    merges = spanning_merges(_canonical(spark, data_dir))
    return render_lines(merges.select("step", "cluster_id", "left_id", "right_id"), ["step"]).select(
        F.col("step").alias("line_no"), "line"
    )


def single_link_clustering_at_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Single-link merges stopped when k clusters remain."""
    canon = _canonical(spark, data_dir)
    return stop_at_k(spanning_merges(canon), canon, [], k)


def single_link_clustering_with_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-link tree where the groups table adds points without pairs."""
    points = _groups(spark, data_dir).select("point_id")
    return spanning_merges(_canonical(spark, data_dir), points=points)


def cross_cluster_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical pairs whose points are not in the same group."""
    return G.cross_cluster_pairs(_canonical(spark, data_dir), _groups(spark, data_dir))


def label_ungrouped_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of the nearest grouped neighbour, for every point of the pairs that has no group."""
    return G.nearest_group(_canonical(spark, data_dir), _groups(spark, data_dir))


def merge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups 2i and 2i + 1 united under 2i, applied to the whole assignment at once."""
    groups = _groups(spark, data_dir)
    merges = (
        groups.where(F.col("group_id").isNotNull() & (F.pmod("group_id", F.lit(2)) == 1))
        .select(F.col("group_id").alias("old_id")).distinct()
        .withColumn("new_id", F.col("old_id") - 1)
    )
    return G.merge_clusters(groups.withColumnRenamed("group_id", "cluster_id"), merges)


def contract_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest distance and pair count per pair of clusters after relabelling."""
    return G.contract_distances(_canonical(spark, data_dir), _groups(spark, data_dir), "min")


def contract_distances_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest distance and pair count per pair of clusters after relabelling."""
    return G.contract_distances(_canonical(spark, data_dir), _groups(spark, data_dir), "max")


def contract_distances_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance sum, count and mean per pair of clusters after relabelling."""
    out = G.contract_distances(_canonical(spark, data_dir), _groups(spark, data_dir), "avg")
    return out.select("cluster_a", "cluster_b", "sum_dist", "pairs", "dist")


def cluster_distance_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest distance between every two groups that a pair joins."""
    return G.cluster_distance(_canonical(spark, data_dir), _groups(spark, data_dir), "min")


def cluster_distance_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest distance between every two groups that a pair joins."""
    return G.cluster_distance(_canonical(spark, data_dir), _groups(spark, data_dir), "max")


def cluster_distance_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measured distance between every two groups that a pair joins."""
    return G.cluster_distance(_canonical(spark, data_dir), _groups(spark, data_dir), "avg")


def median_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median pair distance inside every group."""
    return G.median_distance(_canonical(spark, data_dir), _groups(spark, data_dir))


def approx_median_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median pair distance inside every group (bounded rank error)."""
    return G.approx_median_distance(_canonical(spark, data_dir), _groups(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the simpler jobs return; the
# tests run it over the same tables and compare.
CANONICAL_PAIRS_SQL = """
SELECT src, dst, min(dist) AS dist FROM pair_distances WHERE src < dst GROUP BY src, dst
"""

UPPER_TRIANGLE_SQL = "SELECT src, dst, dist FROM pair_distances WHERE src < dst"

CLOSEST_PAIR_SQL = f"""
SELECT src, dst, dist FROM ({CANONICAL_PAIRS_SQL}) ORDER BY dist, src, dst LIMIT 1
"""

FARTHEST_PAIRS_SQL = """
SELECT row_number() OVER (ORDER BY dist DESC, src, dst) AS rank, src, dst, dist
FROM (SELECT src, dst, max(dist) AS dist FROM pair_distances WHERE src < dst GROUP BY src, dst)
ORDER BY dist DESC, src, dst LIMIT 10
"""

NEAREST_NEIGHBOUR_SQL = f"""
WITH c AS ({CANONICAL_PAIRS_SQL}),
b AS (SELECT src AS point_id, dst AS nb, dist FROM c UNION ALL SELECT dst, src, dist FROM c)
SELECT point_id, arg_min(nb, (dist, nb)) AS neighbour_id, min(dist) AS dist FROM b GROUP BY point_id
"""

INIT_CLUSTERS_SQL = """
SELECT DISTINCT point_id, point_id AS cluster_id FROM (
  SELECT src AS point_id FROM pair_distances UNION ALL SELECT dst FROM pair_distances
  UNION ALL SELECT point_id FROM point_groups)
"""

CROSS_CLUSTER_PAIRS_SQL = f"""
SELECT c.src, c.dst, c.dist, a.group_id AS src_group, b.group_id AS dst_group
FROM ({CANONICAL_PAIRS_SQL}) c
LEFT JOIN point_groups a ON a.point_id = c.src LEFT JOIN point_groups b ON b.point_id = c.dst
WHERE a.group_id IS NULL OR b.group_id IS NULL OR a.group_id <> b.group_id
"""

MERGE_CLUSTERS_SQL = """
SELECT point_id, CASE WHEN group_id % 2 = 1 THEN group_id - 1 ELSE group_id END AS cluster_id FROM point_groups
"""

_RELABELLED_SQL = f"""
SELECT least(coalesce(a.group_id, c.src), coalesce(b.group_id, c.dst)) AS cluster_a,
       greatest(coalesce(a.group_id, c.src), coalesce(b.group_id, c.dst)) AS cluster_b, c.dist
FROM ({CANONICAL_PAIRS_SQL}) c
LEFT JOIN point_groups a ON a.point_id = c.src LEFT JOIN point_groups b ON b.point_id = c.dst
WHERE coalesce(a.group_id, c.src) <> coalesce(b.group_id, c.dst)
"""

CONTRACT_DISTANCES_SQL = f"""
SELECT cluster_a, cluster_b, min(dist) AS dist, count(*) AS pairs FROM ({_RELABELLED_SQL}) GROUP BY 1, 2
"""

CONTRACT_DISTANCES_MAX_SQL = f"""
SELECT cluster_a, cluster_b, max(dist) AS dist, count(*) AS pairs FROM ({_RELABELLED_SQL}) GROUP BY 1, 2
"""

CONTRACT_DISTANCES_AVG_SQL = f"""
SELECT cluster_a, cluster_b, sum(dist) AS sum_dist, count(*) AS pairs, sum(dist) / count(*) AS dist
FROM ({_RELABELLED_SQL}) GROUP BY 1, 2
"""

_BETWEEN_GROUPS_SQL = f"""
SELECT least(a.group_id, b.group_id) AS group_a, greatest(a.group_id, b.group_id) AS group_b, c.dist
FROM ({CANONICAL_PAIRS_SQL}) c
JOIN point_groups a ON a.point_id = c.src JOIN point_groups b ON b.point_id = c.dst
WHERE a.group_id IS NOT NULL AND b.group_id IS NOT NULL AND a.group_id <> b.group_id
"""

CLUSTER_DISTANCE_MIN_SQL = f"SELECT group_a, group_b, min(dist) AS min_dist FROM ({_BETWEEN_GROUPS_SQL}) GROUP BY 1, 2"
CLUSTER_DISTANCE_MAX_SQL = f"SELECT group_a, group_b, max(dist) AS max_dist FROM ({_BETWEEN_GROUPS_SQL}) GROUP BY 1, 2"
CLUSTER_DISTANCE_AVG_SQL = f"""
SELECT group_a, group_b, avg(dist) AS avg_dist, count(*) AS pairs FROM ({_BETWEEN_GROUPS_SQL}) GROUP BY 1, 2
"""

MEDIAN_DISTANCE_SQL = f"""
SELECT a.group_id, count(*) AS pairs, median(c.dist) AS median_dist
FROM ({CANONICAL_PAIRS_SQL}) c
JOIN point_groups a ON a.point_id = c.src JOIN point_groups b ON b.point_id = c.dst
WHERE a.group_id = b.group_id GROUP BY a.group_id
"""

FLAT_CLUSTERS_AT_HEIGHT_SQL = f"""
WITH RECURSIVE c AS ({CANONICAL_PAIRS_SQL}),
pts AS (SELECT src AS p FROM c UNION SELECT dst FROM c),
e AS (SELECT src AS u, dst AS v FROM c WHERE dist <= 5.0 UNION ALL SELECT dst, src FROM c WHERE dist <= 5.0),
reach(p, q) AS (SELECT p, p FROM pts UNION SELECT reach.p, e.v FROM reach JOIN e ON e.u = reach.q),
lab AS (SELECT p AS point_id, min(q) AS cluster_id FROM reach GROUP BY p)
SELECT point_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM lab
"""

LABEL_UNGROUPED_POINTS_SQL = """
WITH c AS (SELECT src, dst, min(dist) AS dist FROM pair_distances WHERE src < dst GROUP BY 1, 2),
e AS (SELECT src AS point_id, dst AS nb, dist FROM c UNION ALL SELECT dst, src, dist FROM c),
g AS (SELECT point_id, group_id FROM point_groups WHERE group_id IS NOT NULL),
j AS (SELECT e.point_id, CASE WHEN g.group_id IS NOT NULL THEN nb END AS nb, CASE WHEN g.group_id IS NOT NULL THEN dist END AS dist, g.group_id
      FROM e LEFT JOIN g ON e.nb = g.point_id WHERE e.point_id NOT IN (SELECT point_id FROM g)),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY dist NULLS LAST, nb) AS place FROM j)
SELECT point_id, nb AS neighbour_id, dist, group_id FROM r WHERE place = 1
"""
