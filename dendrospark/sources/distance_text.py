"""Reading distance files: headerless ``id1,id2,distance`` text lines.

A distance folder is one matrix. Lines are parsed with a fixed positional
schema: at least three comma-separated fields, each a decimal number after
trimming spaces, tabs and carriage returns; the first two are whole-number
point ids (read exactly as BIGINT), the third a finite distance. Extra numeric
fields are ignored. A matrix that holds any malformed line is rejected whole.

Rejection is decided by one aggregate per matrix (partial aggregation on the
map side, so a matrix holding a large share of all lines does not gather in one
task) and applied with a join against the small per-matrix verdict table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrospark.functions.numbers import finite_double, is_decimal, split_fields, text_to_double, whole_number
from dendrospark.session import cut_lineage
from dendrospark.sources import files
from dendrospark.sources.tables import overwrite_partitions

LINE_KEY = ["matrix_id", "file_name", "line_no"]

# Two point ids and a distance in plain digits, which no cast can fail on.
USUAL_LINE = r"^[+-]?[0-9]{1,18},[+-]?[0-9]{1,18},[+-]?[0-9]{1,18}(\.[0-9]{1,18})?\z"


def lines_from_text(spark: SparkSession, source: str, matrix_id: int = 1) -> DataFrame:
    """Distance text as a lines table: one file, one folder of part files, or a folder of such folders.

    In a folder of folders every folder is a matrix, named by its number; otherwise all lines belong to
    ``matrix_id``. ``line_no`` grows along a file and is unique in it: the byte offset of the line's split plus
    the line's place in its task. So a large file is numbered by many tasks, without a shuffle. Lines
    end with a newline alone; a carriage return stays part of the line.
    """
    root = source.rstrip("/")
    nested = any(not path.rsplit("/", 1)[1].startswith(("_", ".")) for path in files.matches(spark, f"{root}/*/*"))
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    path = F.split("_metadata.file_path", "/")
    return spark.read.option("lineSep", "\n").text(f"{root}/*" if nested else root).select(
        (F.element_at(path, -2).cast("bigint") if nested else F.lit(matrix_id).cast("bigint")).alias("matrix_id"),
        F.element_at(path, -1).alias("file_name"),
        (F.col("_metadata.file_block_start") + in_task + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line: rows equal in (matrix_id, file_name, line_no) are copies."""
    return lines.dropDuplicates(LINE_KEY)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each distinct line; adds src, dst, dist and a ``malformed`` flag.

    Lines are parsed before copies are dropped, so that a caller who leaves ``line`` out need not shuffle the text.
    """
    return typed_lines(lines).dropDuplicates(LINE_KEY)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line, copies included, with src, dst, dist and a ``malformed`` flag.

    Three plain numbers, the usual line, are cast as they are. Only other lines are looked at field by field.
    """
    usual = F.coalesce(F.col("line").rlike(USUAL_LINE), F.lit(False))
    parsed = lines.withColumns({"_usual": usual, "_plain": F.split("line", ",", -1)})
    parsed = parsed.withColumn("_f", F.when(~F.col("_usual"), split_fields(F.col("line"))))
    src = whole_number(F.get(F.col("_f"), 0))
    dst = whole_number(F.get(F.col("_f"), 1))
    dist = finite_double(F.get(F.col("_f"), 2))
    ok = (
        (F.size("_f") >= 3)
        & F.forall("_f", is_decimal)
        & src.isNotNull()
        & dst.isNotNull()
        & dist.isNotNull()
    )
    either = lambda i, kind, looked_at: F.when(F.col("_usual"), F.get("_plain", F.lit(i)).try_cast(kind)).otherwise(looked_at)
    return parsed.select(
        *LINE_KEY,
        "line",
        either(0, "bigint", src).alias("src"),
        either(1, "bigint", dst).alias("dst"),
        either(2, "double", dist).alias("dist"),
        (~(F.col("_usual") | F.coalesce(ok, F.lit(False)))).alias("malformed"),
    )


def matrix_verdicts(parsed: DataFrame) -> DataFrame:
    """Per matrix: number of distinct lines, number malformed, and ``rejected``."""
    return parsed.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("malformed").cast("bigint")).alias("malformed"),
    ).withColumn("rejected", F.col("malformed") > 0)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The typed rows of those matrices in which no line is malformed. Both are read from ``parsed``, so write it first."""
    rejected = parsed.where("malformed").select("matrix_id").distinct()
    return parsed.join(rejected, "matrix_id", "left_anti").select(*LINE_KEY, "src", "dst", "dist")


def read_distances(lines: DataFrame) -> DataFrame:
    """Typed rows of every accepted matrix, one per line, in written orientation.

    Diagonal, lower-orientation and repeated pairs are kept; matrices with a
    malformed line give no rows.
    """
    return accepted_rows(cut_lineage(parse_lines(lines).drop("line")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line with its text unchanged."""
    return parse_lines(lines).where("malformed").select(*LINE_KEY, "line")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Every parsed line of every rejected matrix, malformed or not."""
    rejected = parsed.where("malformed").select("matrix_id").distinct()
    return parsed.join(rejected, "matrix_id", "left_semi").select(*LINE_KEY, "line", "malformed")


def canonical_matrix_pairs(rows: DataFrame, largest: bool = False) -> DataFrame:
    """One row per (matrix_id, src, dst) with src < dst.

    The distance is the smallest of the pair's rows, or the largest when
    ``largest`` is set (the farthest-first reading of repeated pairs).
    """
    agg = F.max("dist") if largest else F.min("dist")
    return (
        rows.where(F.col("src") < F.col("dst"))
        .groupBy("matrix_id", "src", "dst")
        .agg(agg.alias("dist"))
    )


def pair_extremes(lines: DataFrame) -> DataFrame:
    """(matrix_id, src, dst, smallest, largest): the canonical pairs of every accepted matrix with both their distances.

    Copies of a line change neither distance, so they are not looked for. Malformed lines pass through the same
    aggregate as a pair without points, so every line is read and parsed once.
    """
    point = lambda end: F.when(~F.col("malformed"), F.col(end)).alias(end)
    found = typed_lines(lines).where("malformed or src < dst").groupBy("matrix_id", point("src"), point("dst"))
    found = cut_lineage(found.agg(F.min("dist").alias("smallest"), F.max("dist").alias("largest")))
    return found.join(found.where("src is null").select("matrix_id"), "matrix_id", "left_anti")


def load_distance_matrices(lines: DataFrame, largest: bool = False) -> DataFrame:
    """Canonical pairs of every accepted matrix, with the smallest (or largest) distance of each pair."""
    return pair_extremes(lines).select("matrix_id", "src", "dst", F.col("largest" if largest else "smallest").alias("dist"))


def parse_numeric(lines: DataFrame) -> DataFrame:
    """The third field of every line as a double; an empty field reads as 0.0.

    Lines with fewer than three fields give no row. Text that is not a finite
    decimal number gives a NULL value and ``valid`` false.
    """
    raw = F.split(F.col("line"), ",", -1)
    df = distinct_lines(lines).withColumn("_raw", raw).where(F.size("_raw") >= 3)
    value = text_to_double(F.get(F.col("_raw"), 2))
    return df.select(*LINE_KEY, value.alias("value"), value.isNotNull().alias("valid"))


def ingest_distance_matrices(lines: DataFrame, pairs_path: str, quarantine_path: str) -> None:
    """Write canonical pairs partitioned by matrix, and quarantine rejected matrices.

    A rerun replaces the partitions of every matrix in ``lines`` in both tables. A matrix that changed
    sides keeps no rows where it was: an empty row (without src, or without line_no) takes their place.
    Read the tables with :func:`ingested`.
    """
    parsed = cut_lineage(parse_lines(lines))
    quarantine = cut_lineage(quarantined_lines(parsed))
    pairs = cut_lineage(canonical_matrix_pairs(accepted_rows(parsed)))
    for table, path, spread in ((pairs, pairs_path, ["src", "dst"]), (quarantine, quarantine_path, ["file_name", "line_no"])):
        emptied = lines.select("matrix_id").distinct().join(table.select("matrix_id").distinct(), "matrix_id", "left_anti")
        overwrite_partitions(table.unionByName(emptied, allowMissingColumns=True), path, "matrix_id", spread)


def ingested(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an ingested table of pairs or of quarantined lines."""
    table = spark.read.parquet(path)
    present = "src" if "src" in table.columns else "line_no"
    return table.where(F.col(present).isNotNull()).withColumn("matrix_id", F.col("matrix_id").cast("bigint"))
