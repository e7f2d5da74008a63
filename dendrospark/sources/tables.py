"""Loading the Parquet input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Rows per writer task of one partition: a large matrix gets as many files as its size needs.
ROWS_PER_WRITER = 1_000_000


def overwrite_partitions(df: DataFrame, path: str, key: str, spread: list[str]) -> None:
    """Write ``df`` partitioned by ``key``, replacing only the partitions it has rows for."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    writer = F.pmod(F.xxhash64(*spread), F.ceil(F.col("_rows") / ROWS_PER_WRITER))
    (
        df.join(counts, key).withColumn("_writer", writer).drop("_rows").repartition(key, "_writer").drop("_writer")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)
    )
