"""Structured Streaming jobs over arriving distance lines and clustering requests.

Lines arrive in any order and any split into micro-batches. Every batch appends to the job's tables, each
in its own folder ``<table>/batch=<id>``; no batch touches what another wrote. A batch replayed after a stop
writes its own folders again and reads earlier batches only, so it ends in the same tables.

What a batch writes grows with the batch, not with the matrices that it touches: typed rows, the smallest
distance of its pairs, the closest pair so far, or a new spanning forest made from the old one and the new
pairs. Reading a table removes lines that came twice, keeps the newest version of what was replaced, and
leaves out matrices with a malformed line, however late it came. The final tables equal the batch jobs.

Of a request, the latest submission counts: a streaming aggregation keeps it, and a batch appends the new
status of the requests that it changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrospark.operators import pairs as P
from dendrospark.operators.merging import spanning_forest_edges, spanning_merges
from dendrospark.plans.distance_files import compact_lines
from dendrospark.plans.requests import latest_requests, request_status
from dendrospark.session import cut_lineage, work_dir
from dendrospark.sources import distance_text as DT
from dendrospark.sources import files
from dendrospark.sources.tables import read_table

LINE_KEY = DT.LINE_KEY


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``name`` in ``data_dir``."""
    base = data_dir.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-character class makes the path a pattern that matches exactly this table.
    return reader.parquet(f"{base}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files dropped into ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def append_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write what a batch adds to table ``name``; a replay of the batch writes it again."""
    df.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame | None:
    """Table ``name`` with its ``batch`` column, from finished batches (before one of them); None without any."""
    done = [path.rsplit("/", 1)[0] for path in files.matches(spark, f"{root}/{name}/batch=*/_SUCCESS")]
    done = [path for path in done if before is None or int(path.rsplit("=", 1)[1]) < before]
    return spark.read.option("basePath", f"{root}/{name}").parquet(*done) if done else None


def newest(table: DataFrame, key: str) -> DataFrame:
    """Of every ``key``, the rows that the last batch with any wrote."""
    last = table.groupBy(key).agg(F.max("batch").alias("batch"))
    return table.join(last, [key, "batch"], "left_semi").drop("batch")


def accepted(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` without the matrices that any batch rejected."""
    rejected = read_batches(spark, root, "rejections").select("matrix_id").distinct()
    return read_batches(spark, root, name).join(rejected, "matrix_id", "left_anti")


def run_stream(stream: DataFrame, root: str, update: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Give every micro-batch to ``update`` until the available input is consumed."""
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(update)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _parsed(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The well-formed lines of a batch; the malformed ones go to the table of rejections."""
    parsed = cut_lineage(DT.parse_lines(batch))
    append_batch(parsed.where("malformed").select(*LINE_KEY, "line"), root, "rejections", batch_id)
    return parsed.where("not malformed")


def keep_rows(lines: DataFrame, root: str) -> DataFrame:
    """Typed rows of accepted matrices; ``root/rejections`` names malformed lines as they arrive."""

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = _parsed(batch, root, batch_id)
        append_batch(rows.select(*LINE_KEY, "src", "dst", "dist"), root, "rows", batch_id)

    run_stream(lines, root, update)
    return accepted(lines.sparkSession, root, "rows").drop("batch").dropDuplicates(LINE_KEY)


def keep_pairs(lines: DataFrame, root: str) -> DataFrame:
    """Canonical pairs of accepted matrices, with the smallest distance seen."""

    def update(batch: DataFrame, batch_id: int) -> None:
        append_batch(DT.canonical_matrix_pairs(_parsed(batch, root, batch_id)), root, "pairs", batch_id)

    run_stream(lines, root, update)
    return DT.canonical_matrix_pairs(accepted(lines.sparkSession, root, "pairs"))


def _with_earlier(pairs: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """A batch's canonical pairs and the pairs kept earlier for the same matrices, smallest distance first."""
    old = read_batches(pairs.sparkSession, root, name, before=batch_id)
    if old is not None:
        touched = pairs.select("matrix_id").distinct()
        pairs = pairs.unionByName(newest(old, "matrix_id").join(touched, "matrix_id", "left_semi").select(*pairs.columns))
    return cut_lineage(DT.canonical_matrix_pairs(pairs))


def keep_closest(lines: DataFrame, root: str) -> DataFrame:
    """Closest canonical pair of every accepted matrix: the earlier one or one of the batch."""

    def update(batch: DataFrame, batch_id: int) -> None:
        pairs = cut_lineage(DT.canonical_matrix_pairs(_parsed(batch, root, batch_id)))
        closest = P.closest_pair_per_group(_with_earlier(pairs, root, "closest", batch_id), ["matrix_id"])
        append_batch(closest, root, "closest", batch_id)

    run_stream(lines, root, update)
    return newest(accepted(lines.sparkSession, root, "closest"), "matrix_id").select("matrix_id", "src", "dst", "dist")


def keep_trees(lines: DataFrame, root: str) -> DataFrame:
    """Single-link trees of accepted matrices, made anew from the old spanning forest and the new pairs.

    A pair that an earlier forest left out closes a cycle of closer pairs, and it does so for ever.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        pairs = cut_lineage(DT.canonical_matrix_pairs(_parsed(batch, root, batch_id)))
        forest = spanning_forest_edges(_with_earlier(pairs, root, "forest", batch_id), ["matrix_id"])
        append_batch(forest, root, "forest", batch_id)
        written = lines.sparkSession.read.parquet(f"{root}/forest/batch={batch_id}")
        append_batch(spanning_merges(written, ["matrix_id"]), root, "trees", batch_id)

    run_stream(lines, root, update)
    return newest(accepted(lines.sparkSession, root, "trees"), "matrix_id").select(
        "matrix_id", "step", "cluster_id", "left_id", "right_id", "height", "size"
    )


def keep_text(lines: DataFrame, root: str) -> DataFrame:
    """One compacted text file per matrix in ``root/compacted``, written anew from all its lines when some arrive."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        append_batch(batch.select(*LINE_KEY, "line"), root, "lines", batch_id)
        touched = spark.read.parquet(f"{root}/lines/batch={batch_id}").select("matrix_id").distinct()
        current = read_batches(spark, root, "lines", before=batch_id + 1).join(touched, "matrix_id", "left_semi")
        compact_lines(current, f"{root}/compacted")

    run_stream(lines, root, update)
    return lines.sparkSession.read.option("lineSep", "\n").text(f"{root}/compacted").select(
        F.col("matrix_id").cast("bigint").alias("matrix_id"), F.col("value").alias("line")
    )


def keep_request_status(requests: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Status of every request by its latest submission, however late it arrived."""

    def update(batch: DataFrame, batch_id: int) -> None:
        append_batch(request_status(cut_lineage(batch), lines), root, "status", batch_id)

    run_stream(latest_requests(requests), root, update, mode="update")
    return newest(read_batches(lines.sparkSession, root, "status"), "request_id").drop("matrix_id", "dest_path")


def stream_read_distances(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed rows of accepted matrices, kept current as lines stream in."""
    return keep_rows(table_stream(spark, data_dir, "distance_lines"), root or work_dir(spark, "stream-rows"))


def stream_load_distance_matrices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Canonical pairs per accepted matrix, kept current as lines stream in."""
    return keep_pairs(table_stream(spark, data_dir, "distance_lines"), root or work_dir(spark, "stream-pairs"))


def stream_compact_distance_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One compacted text file per matrix, kept current as part files arrive."""
    return keep_text(table_stream(spark, data_dir, "distance_lines"), root or work_dir(spark, "stream-text"))


def stream_closest_pair_per_matrix(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Closest canonical pair of every accepted matrix, kept current."""
    return keep_closest(table_stream(spark, data_dir, "distance_lines"), root or work_dir(spark, "stream-closest"))


def stream_single_link_clustering_per_matrix(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Single-link tree of every accepted matrix, kept current."""
    return keep_trees(table_stream(spark, data_dir, "distance_lines"), root or work_dir(spark, "stream-trees"))


def stream_request_status(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Status of every clustering request, kept current as submissions stream in."""
    lines = read_table(spark, data_dir, "distance_lines")
    return keep_request_status(table_stream(spark, data_dir, "cluster_requests"), lines,
                               root or work_dir(spark, "stream-requests"))
