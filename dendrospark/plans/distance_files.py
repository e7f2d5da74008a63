"""Jobs over ``distance_lines``: reading, profiling, compacting and clustering distance folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrospark.operators import pairs as P
from dendrospark.operators.density import density_clusters
from dendrospark.operators.heat_map import closest_leaf_order
from dendrospark.operators.merging import greedy_merges, spanning_merges
from dendrospark.session import cut_lineage, work_dir
from dendrospark.sources import distance_text as DT
from dendrospark.sources.dendrogram_text import dendrogram_lines as render_lines
from dendrospark.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "distance_lines")


def read_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every accepted distance folder."""
    return DT.read_distances(_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed line; its matrix is rejected."""
    return DT.malformed_lines(_lines(spark, data_dir))


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance field of every line as a double, empty read as zero."""
    return DT.parse_numeric(_lines(spark, data_dir))


def load_distance_matrices(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Ingest all folders into a table of canonical pairs partitioned by matrix.

    Rejected matrices are written to a quarantine table beside it. Returns the
    pairs table as written.
    """
    root = dest or work_dir(spark, "matrices")
    DT.ingest_distance_matrices(_lines(spark, data_dir), f"{root}/pairs", f"{root}/quarantine")
    return DT.ingested(spark, f"{root}/pairs").select("matrix_id", "src", "dst", "dist")


def matrix_profile(lines: DataFrame) -> DataFrame:
    """Per matrix: lines, malformed, and for accepted matrices the pair statistics."""
    parsed = cut_lineage(DT.parse_lines(lines).drop("line"))
    verdicts = DT.matrix_verdicts(parsed)
    rows = parsed.join(verdicts.where(~F.col("rejected")).select("matrix_id"), "matrix_id").select(
        "matrix_id", "src", "dst", "dist"
    )
    upper = rows.where(F.col("src") < F.col("dst"))
    per_pair = upper.groupBy("matrix_id", "src", "dst").agg(
        F.min("dist").alias("dist"), F.count(F.lit(1)).alias("_rows")
    )
    per_pair = cut_lineage(per_pair)
    stats = per_pair.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.when(F.col("_rows") >= 2, 1).otherwise(0)).cast("bigint").alias("repeated_pairs"),
        F.min("dist").alias("min_dist"),
        F.max("dist").alias("max_dist"),
    )
    points = P.points_of(per_pair, ["matrix_id"]).groupBy("matrix_id").agg(F.count(F.lit(1)).alias("points"))
    med = P.exact_median_per_group(per_pair, ["matrix_id"], "dist").select(
        "matrix_id", F.col("median").alias("median_dist")
    )
    accepted = verdicts.where(~F.col("rejected")).select("matrix_id")
    acc = (
        accepted.join(points, "matrix_id", "left").join(stats, "matrix_id", "left").join(med, "matrix_id", "left")
        .select(
            "matrix_id",
            F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
            F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
            F.coalesce("repeated_pairs", F.lit(0)).cast("bigint").alias("repeated_pairs"),
            "min_dist", "max_dist", "median_dist",
        )
        .withColumn(
            "missing_pairs",
            (F.col("points") * (F.col("points") - 1) / 2 - F.col("pairs")).cast("bigint"),
        )
    )
    return verdicts.join(acc, "matrix_id", "left").select(
        "matrix_id", "lines", "malformed", "points", "pairs", "missing_pairs", "repeated_pairs",
        "min_dist", "max_dist", "median_dist",
    )


def matrix_completeness(lines: DataFrame) -> DataFrame:
    """Per matrix: malformed line count and, for accepted matrices, missing pairs."""
    parsed = cut_lineage(DT.parse_lines(lines).drop("line"))
    verdicts = DT.matrix_verdicts(parsed)
    accepted = verdicts.where(~F.col("rejected")).select("matrix_id")
    canon = DT.canonical_matrix_pairs(parsed.join(accepted, "matrix_id", "left_semi"))
    canon = cut_lineage(canon)
    points = P.points_of(canon, ["matrix_id"]).groupBy("matrix_id").agg(F.count(F.lit(1)).alias("_p"))
    pairs = canon.groupBy("matrix_id").agg(F.count(F.lit(1)).alias("_m"))
    missing = points.join(pairs, "matrix_id").select(
        "matrix_id", (F.col("_p") * (F.col("_p") - 1) / 2 - F.col("_m")).cast("bigint").alias("missing_pairs")
    )
    return verdicts.join(missing, "matrix_id", "left").select(
        "matrix_id", "malformed",
        F.when(~F.col("rejected"), F.coalesce("missing_pairs", F.lit(0))).alias("missing_pairs"),
    )


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every distance matrix."""
    return matrix_profile(_lines(spark, data_dir))


def compact_lines(lines: DataFrame, dest: str, files: int = 1) -> None:
    """Write each matrix's distinct lines, unparsed and unchanged, as up to ``files`` text files.

    Several files of one matrix are written side by side. They replace what an earlier run wrote for the
    matrix; everything else under ``dest`` stays.
    """
    part = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(files))
    distinct = DT.distinct_lines(lines).select("matrix_id", "line", part.alias("_part"))
    # A stated number of tasks, as small ones would be joined and write one file.
    tasks = max(files, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = distinct.repartition(tasks, "matrix_id", "_part") if files > 1 else distinct.repartition("matrix_id")
    (
        spread.drop("_part").write.mode("overwrite").option("lineSep", "\n")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("matrix_id").text(dest)
    )


def compact_distance_files(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Concatenate every folder's part files into one file; returns the lines read back."""
    out = dest or work_dir(spark, "compacted")
    compact_lines(_lines(spark, data_dir), out)
    return spark.read.option("lineSep", "\n").text(out).select(
        F.col("matrix_id").cast("bigint").alias("matrix_id"), F.col("value").alias("line")
    )


def accepted_pairs(lines: DataFrame, largest: bool = False) -> DataFrame:
    """Canonical pairs of accepted matrices (largest distance per pair when ``largest``)."""
    return DT.load_distance_matrices(lines, largest)


def complete_matrices(lines: DataFrame) -> DataFrame:
    """Canonical pairs of accepted matrices that give a distance for every two points."""
    return complete_only(cut_lineage(accepted_pairs(lines)))


def complete_only(pairs: DataFrame) -> DataFrame:
    """The canonical pairs of those matrices in which every two points have one."""
    pts = P.points_of(pairs, ["matrix_id"]).groupBy("matrix_id").agg(F.count(F.lit(1)).alias("_n"))
    cnt = pairs.groupBy("matrix_id").agg(F.count(F.lit(1)).alias("_m"))
    full = pts.join(cnt, "matrix_id").where(F.col("_m") * 2 == F.col("_n") * (F.col("_n") - 1)).select("matrix_id")
    return pairs.join(full, "matrix_id", "left_semi")


def per_matrix_merges(lines: DataFrame, method: str) -> DataFrame:
    """Merge tree of every accepted matrix with the given merging."""
    if method == "single":
        return spanning_merges(accepted_pairs(lines), ["matrix_id"])
    if method == "farthest":
        return spanning_merges(accepted_pairs(lines, largest=True), ["matrix_id"], descending=True)
    return greedy_merges(complete_matrices(lines), method, ["matrix_id"])


def single_link_clustering_per_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-link tree of every accepted matrix."""
    return per_matrix_merges(_lines(spark, data_dir), "single")


def farthest_first_clustering_per_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farthest-first tree of every accepted matrix."""
    return per_matrix_merges(_lines(spark, data_dir), "farthest")


def complete_link_clustering_per_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-link tree of every accepted matrix with no missing pair."""
    return per_matrix_merges(_lines(spark, data_dir), "complete")


def average_link_clustering_per_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-link tree of every accepted matrix with no missing pair."""
    return per_matrix_merges(_lines(spark, data_dir), "average")


def ward_clustering_per_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward tree of every accepted matrix with no missing pair: each merge adds the least spread."""
    return per_matrix_merges(_lines(spark, data_dir), "ward")


def density_clusters_per_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense clusters of every accepted matrix with no missing pair, without a number of clusters or a cut to choose."""
    return density_clusters(complete_matrices(_lines(spark, data_dir)), ["matrix_id"])


def heat_map_leaf_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of every accepted matrix with no missing pair, ordered for a heat map along its average-link tree."""
    pairs = cut_lineage(complete_matrices(_lines(spark, data_dir)))
    return closest_leaf_order(pairs, greedy_merges(pairs, "average", ["matrix_id"]))


def closest_pair_per_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest canonical pair of every accepted matrix."""
    return P.closest_pair_per_group(accepted_pairs(_lines(spark, data_dir)), ["matrix_id"])


def farthest_pairs_per_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matrix, the n - 2 farthest pairs, ranked: what a farthest-pair scan reports."""
    pairs = cut_lineage(accepted_pairs(_lines(spark, data_dir), largest=True))
    n = P.points_of(pairs, ["matrix_id"]).groupBy("matrix_id").agg(F.count(F.lit(1)).alias("_n"))
    keep = n.select("matrix_id", (F.col("_n") - 2).alias("limit"))
    return P.farthest_pairs_per_group(pairs, ["matrix_id"], keep)


def lost_lower_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances that clustering ignores: they stand only, or with another value, in the lower triangle.

    Clustering reads the lines that name the smaller id first. A matrix whose triangles differ loses these distances.
    """
    rows = DT.read_distances(_lines(spark, data_dir)).where("src != dst")
    lower = F.min(F.when(F.col("src") > F.col("dst"), F.col("dist")))
    upper = F.min(F.when(F.col("src") < F.col("dst"), F.col("dist")))
    both = rows.groupBy("matrix_id", F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).agg(
        lower.alias("lower_dist"), upper.alias("upper_dist")
    )
    lost = both.where("lower_dist is not null and not (lower_dist <=> upper_dist)")
    return lost.select("matrix_id", F.col("low").alias("src"), F.col("high").alias("dst"), "lower_dist", "upper_dist")


def clustering_lines(lines: DataFrame, method: str = "single", k: int = 1) -> DataFrame:
    """Dendrogram text of every accepted matrix: (matrix_id, line_no, line)."""
    merges = per_matrix_merges(lines, method)
    if k > 1:
        pairs = accepted_pairs(lines, largest=(method == "farthest"))
        from dendrospark.operators.merging import stop_at_k

        merges = stop_at_k(merges, pairs, ["matrix_id"], k)
    return render_lines(merges, ["matrix_id", "step"]).select(
        "matrix_id", F.col("step").alias("line_no"), "line"
    )


def cluster_distance_files(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The clustering job with its defaults (single-link merging, k = 1) over every folder.

    Writes one dendrogram file per matrix and returns the lines.
    """
    out = dest or work_dir(spark, "clustered")
    result = cut_lineage(clustering_lines(_lines(spark, data_dir)))
    from dendrospark.sources.dendrogram_text import write_lines_per_key

    write_lines_per_key(result, "matrix_id", "line_no", out)
    return result


def write_distance_lines(spark: SparkSession, data_dir: str, dest: str | None = None, parts: int | None = None) -> DataFrame:
    """Write canonical pairs as headerless text lines: ``parts`` files, or as many as tasks hold pairs.

    ``dest`` must not exist yet.
    Returns the pairs with their line, as read back from the written files and
    parsed with the distance-line rules.
    """
    out = dest or work_dir(spark, "distance-lines")
    pairs = P.canonical_pairs(read_table(spark, data_dir, "pair_distances"))
    text = F.concat_ws(",", F.col("src").cast("string"), F.col("dst").cast("string"), F.col("dist").cast("string"))
    written = pairs.select(text.alias("line"))
    (written.repartition(parts) if parts else written).write.text(out)
    back = spark.read.text(out).select(
        F.lit(0).cast("bigint").alias("matrix_id"), F.input_file_name().alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"),
    )
    parsed = DT.parse_lines(back)
    return parsed.select("src", "dst", "dist", "line")


# Reference SQL (DuckDB dialect) for the reading and profiling jobs.
PARSED_LINES_SQL = r"""
WITH l AS (SELECT matrix_id, file_name, line_no, any_value(line) AS line FROM distance_lines GROUP BY 1, 2, 3),
f AS (SELECT *, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS fs
      FROM l),
g AS (SELECT *, len(fs) >= 3 AND list_bool_and(list_transform(fs,
          lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS fmt,
        coalesce(TRY_CAST(fs[1] AS DECIMAL(38,18)), TRY_CAST(TRY_CAST(fs[1] AS DOUBLE) AS DECIMAL(38,18))) AS a,
        coalesce(TRY_CAST(fs[2] AS DECIMAL(38,18)), TRY_CAST(TRY_CAST(fs[2] AS DOUBLE) AS DECIMAL(38,18))) AS b,
        TRY_CAST(fs[3] AS DOUBLE) AS d FROM f),
p AS (SELECT matrix_id, file_name, line_no, line,
        CASE WHEN fmt AND a = floor(a) THEN TRY_CAST(a AS BIGINT) END AS src,
        CASE WHEN fmt AND b = floor(b) THEN TRY_CAST(b AS BIGINT) END AS dst,
        CASE WHEN fmt AND isfinite(d) THEN d END AS dist, fmt FROM g)
SELECT *, NOT coalesce(fmt AND src IS NOT NULL AND dst IS NOT NULL AND dist IS NOT NULL, false) AS malformed FROM p
"""

READ_DISTANCES_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT matrix_id, file_name, line_no, src, dst, dist FROM p
WHERE matrix_id NOT IN (SELECT matrix_id FROM p WHERE malformed)
"""

MALFORMED_LINES_SQL = f"""
SELECT matrix_id, file_name, line_no, line FROM ({PARSED_LINES_SQL}) WHERE malformed
"""

CANONICAL_MATRIX_PAIRS_SQL = f"""
SELECT matrix_id, src, dst, min(dist) AS dist FROM ({READ_DISTANCES_SQL}) WHERE src < dst GROUP BY 1, 2, 3
"""

LOAD_DISTANCE_MATRICES_SQL = CANONICAL_MATRIX_PAIRS_SQL

CLOSEST_PAIR_PER_MATRIX_SQL = f"""
SELECT matrix_id, arg_min(src, (dist, src, dst)) AS src, arg_min(dst, (dist, src, dst)) AS dst, min(dist) AS dist
FROM ({CANONICAL_MATRIX_PAIRS_SQL}) GROUP BY matrix_id
"""

FARTHEST_PAIRS_PER_MATRIX_SQL = f"""
WITH c AS (SELECT matrix_id, src, dst, max(dist) AS dist FROM ({READ_DISTANCES_SQL}) WHERE src < dst GROUP BY 1, 2, 3),
n AS (SELECT matrix_id, count(DISTINCT p) AS n FROM (SELECT matrix_id, src AS p FROM c UNION ALL
      SELECT matrix_id, dst FROM c) GROUP BY 1),
r AS (SELECT c.*, row_number() OVER (PARTITION BY matrix_id ORDER BY dist DESC, src, dst) AS rank FROM c)
SELECT r.matrix_id, rank, src, dst, dist FROM r JOIN n USING (matrix_id) WHERE rank <= n - 2
"""

LOST_LOWER_DISTANCES_SQL = f"""
SELECT matrix_id, least(src, dst) AS src, greatest(src, dst) AS dst,
  min(dist) FILTER (WHERE src > dst) AS lower_dist, min(dist) FILTER (WHERE src < dst) AS upper_dist
FROM ({READ_DISTANCES_SQL}) r WHERE r.src <> r.dst GROUP BY matrix_id, least(r.src, r.dst), greatest(r.src, r.dst)
HAVING lower_dist IS NOT NULL AND lower_dist IS DISTINCT FROM upper_dist
"""

PARSE_NUMERIC_SQL = r"""
WITH l AS (SELECT matrix_id, file_name, line_no, any_value(line) AS line FROM distance_lines GROUP BY 1, 2, 3),
f AS (SELECT *, string_split(line, ',') AS raw FROM l WHERE len(string_split(line, ',')) >= 3),
t AS (SELECT *, regexp_replace(raw[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS x FROM f),
v AS (SELECT matrix_id, file_name, line_no,
        CASE WHEN x = '' THEN 0.0
             WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END AS value FROM t)
SELECT matrix_id, file_name, line_no, value, value IS NOT NULL AS valid FROM v
"""

COMPACT_DISTANCE_FILES_SQL = """
SELECT matrix_id, any_value(line) AS line FROM distance_lines GROUP BY matrix_id, file_name, line_no
"""

MATRIX_SUMMARY_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
v AS (SELECT matrix_id, count(*) AS lines, sum(CASE WHEN malformed THEN 1 ELSE 0 END) AS malformed FROM p GROUP BY 1),
r AS (SELECT matrix_id, src, dst, min(dist) AS dist, count(*) AS n_rows FROM p
      WHERE matrix_id IN (SELECT matrix_id FROM v WHERE malformed = 0) AND src < dst GROUP BY 1, 2, 3),
pts AS (SELECT matrix_id, count(DISTINCT q) AS points FROM (SELECT matrix_id, src AS q FROM r UNION ALL
        SELECT matrix_id, dst FROM r) GROUP BY 1),
s AS (SELECT matrix_id, count(*) AS pairs, sum(CASE WHEN n_rows >= 2 THEN 1 ELSE 0 END) AS repeated_pairs,
        min(dist) AS min_dist, max(dist) AS max_dist, median(dist) AS median_dist FROM r GROUP BY 1)
SELECT v.matrix_id, v.lines, v.malformed,
  CASE WHEN v.malformed = 0 THEN coalesce(pts.points, 0) END AS points,
  CASE WHEN v.malformed = 0 THEN coalesce(s.pairs, 0) END AS pairs,
  CASE WHEN v.malformed = 0 THEN coalesce(pts.points, 0) * (coalesce(pts.points, 0) - 1) // 2
       - coalesce(s.pairs, 0) END AS missing_pairs,
  CASE WHEN v.malformed = 0 THEN coalesce(s.repeated_pairs, 0) END AS repeated_pairs,
  s.min_dist, s.max_dist, s.median_dist
FROM v LEFT JOIN pts USING (matrix_id) LEFT JOIN s USING (matrix_id)
"""
