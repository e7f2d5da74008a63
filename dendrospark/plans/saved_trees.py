"""Jobs over ``saved_dendrograms``: validation, re-saving and tree queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrospark.operators import trees as TR
from dendrospark.operators.leaf_order import leaf_positions, node_places, with_sizes
from dendrospark.operators.ranking import explode_id_range
from dendrospark.session import cut_lineage, work_dir
from dendrospark.sources import dendrogram_text as D
from dendrospark.sources.tables import read_table


def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_dendrograms")


def _trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trees' merges with their leaf count ``leaves``."""
    return D.valid_merges(_saved(spark, data_dir))


def read_dendrogram_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved tree: merges, validity, leaves, roots and depth."""
    return D.read_dendrogram_files(_saved(spark, data_dir))


def canonical_dendrogram_lines(saved: DataFrame) -> DataFrame:
    """Valid trees as canonical lines: (tree_id, line_no, line) in cluster id order."""
    merges = D.valid_merges(saved)
    lines = D.dendrogram_lines(merges, ["tree_id", "step"])
    return lines.select("tree_id", F.col("step").alias("line_no"), "line")


def write_dendrogram(spark: SparkSession, data_dir: str, dest: str | None = None, suffix_time: bool = False) -> DataFrame:
    """Re-save each valid tree as one text file in id order; returns the written lines.

    Files go to ``dest`` (a fresh folder in the work area when not given),
    optionally suffixed with a 24-hour UTC time stamp, one folder per tree.
    """
    out = dest or work_dir(spark, "dendrograms")
    if suffix_time:
        out = D.with_time(out)
    lines = canonical_dendrogram_lines(_saved(spark, data_dir))
    D.write_lines_per_key(lines, "tree_id", "line_no", out)
    back = spark.read.text(out).select(F.col("tree_id").cast("bigint").alias("tree_id"), F.col("value").alias("line"))
    return back.join(lines, ["tree_id", "line"]).select("tree_id", "line_no", "line")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root of every node of every valid tree."""
    return TR.assign_roots(_trees(spark, data_dir), ["tree_id"]).select("tree_id", "node_id", "root_id")


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves under every node of every valid tree."""
    return TR.cluster_members(_trees(spark, data_dir), ["tree_id"], "leaves")


def is_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """For ids 1..n+m of every valid tree, whether the id is a merge node."""
    bounds = _trees(spark, data_dir).groupBy("tree_id").agg(
        F.first("leaves").alias("leaves"), F.count(F.lit(1)).alias("merges")
    ).withColumn("_lo", F.lit(1).cast("bigint")).withColumn("_hi", F.col("leaves") + F.col("merges"))
    ids = explode_id_range(bounds, "_lo", "_hi", "node_id")
    return ids.select("tree_id", "node_id", (F.col("node_id") > F.col("leaves")).alias("is_cluster"))


def stop_at_k_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Merges of every valid tree made before k clusters remained."""
    kept = TR.cut_at_k(_trees(spark, data_dir), ["tree_id"], "leaves", k)
    return kept.select("tree_id", "step", "cluster_id", "left_id", "right_id")


def _leaves(trees: DataFrame) -> DataFrame:
    bounds = trees.select("tree_id", "leaves").distinct().withColumn("_lo", F.lit(1).cast("bigint"))
    return explode_id_range(bounds, "_lo", "leaves", "point_id").select("tree_id", "point_id")


def _cut_assignment(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    trees = _trees(spark, data_dir)
    kept = TR.cut_at_k(trees, ["tree_id"], "leaves", k)
    return TR.flat_assignment(kept, ["tree_id"], _leaves(trees))


def dendrogram_leaf_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves of every valid tree from left to right, as a drawing or a sorted heat map needs them."""
    trees = cut_lineage(_trees(spark, data_dir))
    leaves = cut_lineage(_leaves(trees))
    return leaf_positions(node_places(with_sizes(trees, ["tree_id"]), ["tree_id"], leaves), ["tree_id"], leaves)


def cut_tree_assign(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Flat cluster of every leaf when each valid tree is cut at k clusters."""
    return _cut_assignment(spark, data_dir, k)


def cluster_sizes_at_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Size of every flat cluster when each valid tree is cut at k clusters."""
    return TR.cluster_sizes(_cut_assignment(spark, data_dir, k), ["tree_id"])


# Reference SQL (DuckDB dialect) for validation and the cuts of saved trees.
VALID_MERGES_SQL = """
WITH l AS (SELECT DISTINCT tree_id, line FROM saved_dendrograms),
p AS (SELECT tree_id, line,
        CASE WHEN regexp_full_match(line, '[0-9]+,[0-9]+,[0-9]+') THEN TRY_CAST(split_part(line, ',', 1) AS BIGINT) END c,
        CASE WHEN regexp_full_match(line, '[0-9]+,[0-9]+,[0-9]+') THEN TRY_CAST(split_part(line, ',', 2) AS BIGINT) END a,
        CASE WHEN regexp_full_match(line, '[0-9]+,[0-9]+,[0-9]+') THEN TRY_CAST(split_part(line, ',', 3) AS BIGINT) END b
      FROM l),
t AS (SELECT tree_id, count(*) AS m, min(c) - 1 AS n, max(c) AS mx, count(DISTINCT c) AS ids,
        sum(CASE WHEN c IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND a >= 1 AND b >= 1 AND a < c AND b < c
            THEN 0 ELSE 1 END) AS bad FROM p GROUP BY 1),
ch AS (SELECT tree_id, count(x) AS nc, count(DISTINCT x) AS dc FROM (SELECT tree_id, a AS x FROM p UNION ALL
       SELECT tree_id, b FROM p) GROUP BY 1),
v AS (SELECT t.*, (bad = 0 AND ids = m AND mx = n + m AND nc = dc) AS valid FROM t JOIN ch USING (tree_id))
SELECT p.tree_id, v.n AS leaves, v.m AS merges, p.c AS cluster_id, least(p.a, p.b) AS left_id,
       greatest(p.a, p.b) AS right_id FROM p JOIN v USING (tree_id) WHERE v.valid
"""

STOP_AT_K_CLUSTERS_SQL = f"""
SELECT tree_id, cluster_id - leaves AS step, cluster_id, left_id, right_id FROM ({VALID_MERGES_SQL})
WHERE cluster_id - leaves <= leaves - 3
"""

IS_CLUSTER_SQL = f"""
WITH t AS (SELECT DISTINCT tree_id, leaves, merges FROM ({VALID_MERGES_SQL}))
SELECT tree_id, i AS node_id, i > leaves AS is_cluster FROM t, range(1, leaves + merges + 1) r(i)
"""

WRITE_DENDROGRAM_SQL = f"""
SELECT tree_id, cluster_id - leaves AS line_no, concat_ws(',', cluster_id, left_id, right_id) AS line
FROM ({VALID_MERGES_SQL})
"""
