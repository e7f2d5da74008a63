"""From distance folders to labelled points when nobody knows the number of clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrospark.operators import pairs as P
from dendrospark.operators.merging import greedy_merges
from dendrospark.operators.trees import flat_assignment
from dendrospark.plans.distance_files import complete_only
from dendrospark.plans.tree_quality import silhouette_profile
from dendrospark.session import cut_lineage, work_dir
from dendrospark.sources import distance_text as DT
from dendrospark.sources.dendrogram_text import dendrogram_lines, write_lines_per_key
from dendrospark.sources.tables import overwrite_partitions, read_table

LABEL = ["matrix_id", "point_id", "clusters", "cluster_id", "silhouette"]


def best_counts(pairs: DataFrame, merges: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """(matrix_id, clusters): the smallest number of clusters whose mean silhouette is within ``tolerance`` of the best."""
    profile = cut_lineage(silhouette_profile(pairs, merges))
    best = profile.groupBy("matrix_id").agg(F.max("silhouette").alias("best"))
    close = profile.join(best, "matrix_id").where(F.col("silhouette") >= F.col("best") - tolerance)
    return close.groupBy("matrix_id").agg(F.min("k").alias("clusters"))


def point_silhouettes(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labels (matrix_id, point_id, cluster_id) with each point's silhouette; that of a point alone in its cluster is 0.

    Distances are summed per point and cluster before anything is compared, so a point never gathers all of its pairs.
    """
    ends = F.array(F.struct(F.col("src").alias("point_id"), F.col("dst").alias("other")), F.struct(F.col("dst").alias("point_id"), F.col("src").alias("other")))
    beside = labels.select("matrix_id", F.col("point_id").alias("other"), F.col("cluster_id").alias("near"))
    means = pairs.select("matrix_id", "dist", F.inline(ends)).join(beside, ["matrix_id", "other"]).groupBy("matrix_id", "point_id", "near").agg(F.avg("dist").alias("mean"))
    own = F.col("near") == F.col("cluster_id")
    both = labels.join(means, ["matrix_id", "point_id"]).groupBy("matrix_id", "point_id", "cluster_id").agg(
        F.max(F.when(own, F.col("mean"))).alias("inside"), F.min(F.when(~own, F.col("mean"))).alias("nearest")
    )
    larger = F.greatest("inside", "nearest")
    scored = F.when(F.col("inside").isNotNull() & (larger != 0), (F.col("nearest") - F.col("inside")) / larger).otherwise(0.0)
    return both.select("matrix_id", "point_id", "cluster_id", scored.alias("silhouette"))


def label_matrices(lines: DataFrame, out_root: str) -> DataFrame:
    """Label the points of every matrix at its best number of clusters, and write what a reader needs.

    Under ``out_root``: ``labels``, a table partitioned by matrix; ``trees``, each labelled matrix's average-link tree as
    text; ``unlabelled``, every other matrix with its reason (malformed_line, missing_pair or too_few_points). A rerun
    replaces the output of the matrices in ``lines``. Read the tables with :func:`written`. Returns the labels.
    """
    root = out_root.rstrip("/")
    parsed = cut_lineage(DT.parse_lines(lines).drop("line"))
    pairs = cut_lineage(DT.canonical_matrix_pairs(DT.accepted_rows(parsed)))
    complete = cut_lineage(complete_only(pairs))
    merges = cut_lineage(greedy_merges(complete, "average", ["matrix_id"]))
    chosen = cut_lineage(best_counts(complete, merges))
    points = P.points_of(complete, ["matrix_id"]).join(chosen.select("matrix_id"), "matrix_id", "left_semi")
    last = merges.groupBy("matrix_id").agg((F.max("step") + 1).alias("points")).join(chosen, "matrix_id")
    kept = merges.join(last, "matrix_id").where(F.col("step") <= F.col("points") - F.col("clusters"))
    labels = cut_lineage(flat_assignment(kept.select("matrix_id", "cluster_id", "left_id", "right_id"), ["matrix_id"], points))
    labels = cut_lineage(point_silhouettes(complete, labels).join(chosen, "matrix_id").select(*LABEL))

    reasons = {
        "malformed_line": parsed.where("malformed"), "missing_pair": pairs.join(complete.select("matrix_id").distinct(), "matrix_id", "left_anti"), "too_few_points": parsed,
    }
    found = [table.select("matrix_id", F.lit(place).alias("place"), F.lit(reason).alias("reason")).distinct() for place, (reason, table) in enumerate(reasons.items())]
    left = reduce(DataFrame.unionByName, found).join(chosen, "matrix_id", "left_anti")
    left = cut_lineage(left.groupBy("matrix_id").agg(F.min(F.struct("place", "reason")).alias("first")).select("matrix_id", "first.reason"))

    for table, name, spread in ((labels, "labels", "point_id"), (left, "unlabelled", "reason")):
        emptied = parsed.select("matrix_id").distinct().join(table.select("matrix_id").distinct(), "matrix_id", "left_anti")
        overwrite_partitions(table.unionByName(emptied, allowMissingColumns=True), f"{root}/{name}", "matrix_id", [spread])
    trees = dendrogram_lines(merges.join(chosen, "matrix_id", "left_semi"), ["matrix_id"])
    write_lines_per_key(trees, "matrix_id", "cluster_id", f"{root}/trees")
    return labels


def written(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The table ``labels`` or ``unlabelled`` that :func:`label_matrices` wrote."""
    table = spark.read.parquet(f"{out_root.rstrip('/')}/{name}")
    present = "point_id" if name == "labels" else "reason"
    return table.where(F.col(present).isNotNull()).withColumn("matrix_id", F.col("matrix_id").cast("bigint"))


def label_points_at_best_count(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Every point of every complete matrix with its cluster at the number of clusters that suits the matrix best."""
    return label_matrices(read_table(spark, data_dir, "distance_lines"), out_root or work_dir(spark, "labelled"))
