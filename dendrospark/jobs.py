"""Command-line jobs for ``spark-submit``.

cluster-folders  read every distance folder, cluster it, write one dendrogram file per matrix
compact          concatenate every distance folder's part files into one file per folder
compact-cluster  join one folder's part files and cluster them as one matrix
run-requests     validate and run a table of clustering requests, one dendrogram per request
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from dendrospark.operators.merging import resolve_method
from dendrospark.plans.distance_files import clustering_lines, compact_lines
from dendrospark.plans.requests import publish_requests
from dendrospark.session import cut_lineage
from dendrospark.sources.dendrogram_text import with_time, write_lines_per_key
from dendrospark.sources.distance_text import lines_from_text, malformed_lines


def cluster_folders(spark: SparkSession, source: str, dest: str, k: int = 1, method: str = "min",
                    suffix_time: bool = False) -> DataFrame:
    """Cluster the distance file, folder or folders at ``source``; one dendrogram file per matrix under ``dest``.

    ``suffix_time`` adds the UTC time to the name of ``dest``, so that every run has its own folder.

    Method and k are checked before any work. Matrices with a malformed line
    are not clustered. A rerun writes every matrix's file anew, and the write is
    committed as one job, so a stop leaves whole files only.
    """
    method = resolve_method(method)
    if k is None or k < 1:
        raise ValueError("k must be at least 1")
    if suffix_time:
        dest = with_time(dest)
    lines = clustering_lines(lines_from_text(spark, source), method, k)
    write_lines_per_key(lines, "matrix_id", "line_no", dest)
    return lines


def compact_folders(spark: SparkSession, source: str, dest: str, files: int = 1) -> None:
    """Up to ``files`` text files per distance folder holding all its lines, unparsed."""
    compact_lines(lines_from_text(spark, source), dest, files)


def compact_and_cluster(spark: SparkSession, source: str, dest: str, files: int = 1, suffix_time: bool = False) -> DataFrame:
    """Join one folder's part files, cluster the joined text as one matrix, and save its tree; returns (line_no, line).

    ``source`` is a folder of part files or one file. ``dest`` gets the joined text in ``joined`` and the tree's one
    text file in ``tree``. A malformed line stops the job before any clustering.
    """
    if suffix_time:
        dest = with_time(dest)
    compact_folders(spark, source, f"{dest}/joined", files)
    lines = lines_from_text(spark, f"{dest}/joined/matrix_id=1")
    wrong = malformed_lines(lines).select("line").first()
    if wrong:
        raise ValueError(f"not a distance line: {wrong.line[:100]!r}")
    tree = cut_lineage(clustering_lines(lines))
    write_lines_per_key(tree, "matrix_id", "line_no", f"{dest}/tree")
    return tree.select("line_no", "line")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dendrospark")
    sub = parser.add_subparsers(dest="cmd", required=True)
    c = sub.add_parser("cluster-folders")
    c.add_argument("--source", required=True)
    c.add_argument("--dest", required=True)
    c.add_argument("--k", type=int, default=1)
    c.add_argument("--method", default="min")
    c.add_argument("--suffix-time", action="store_true", help="add the time to the name of the output folder")
    p = sub.add_parser("compact")
    p.add_argument("--source", required=True)
    p.add_argument("--dest", required=True)
    p.add_argument("--files", type=int, default=1, help="text files per matrix, at most")
    b = sub.add_parser("compact-cluster")
    b.add_argument("--source", required=True)
    b.add_argument("--dest", required=True)
    b.add_argument("--files", type=int, default=1, help="text files for the joined lines, at most")
    b.add_argument("--suffix-time", action="store_true", help="add the time to the name of the output folder")
    r = sub.add_parser("run-requests")
    r.add_argument("--requests", required=True, help="Parquet table of clustering requests")
    r.add_argument("--lines", required=True, help="Parquet table of distance lines")
    r.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"dendrospark-{args.cmd}").getOrCreate()
    if args.cmd == "cluster-folders":
        cluster_folders(spark, args.source, args.dest, args.k, args.method, args.suffix_time)
    elif args.cmd == "compact":
        compact_folders(spark, args.source, args.dest, args.files)
    elif args.cmd == "compact-cluster":
        compact_and_cluster(spark, args.source, args.dest, args.files, args.suffix_time)
    else:
        publish_requests(spark.read.parquet(args.requests), spark.read.parquet(args.lines), args.out)


if __name__ == "__main__":
    main()
