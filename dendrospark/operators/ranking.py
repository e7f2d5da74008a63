"""Distributed numbering helpers.

``rank_within_groups`` numbers rows 1, 2, ... inside each group in a total
order without gathering a group into one task: rows are range-partitioned on
(group, order), numbered inside each partition, and shifted by the row counts
of the earlier partitions that hold the same group (a table with one row per
partition and group, small by construction).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dendrospark.session import cut_lineage
from pyspark.sql.window import Window


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out_col: str,
    weight_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the running sum of ``weight_col`` (or 1) in each group's order.

    ``order_cols`` must make the order total inside a group. Rows are range
    partitioned on (group, order), summed inside each partition, then shifted
    by the totals of earlier partitions of the same group.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(group_cols)
    sort_cols = [F.col(k) for k in keys] + _as_cols(order_cols)
    sorted_df = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = sorted_df.withColumn("_part", F.spark_partition_id())
    out_schema = T.StructType(tagged.schema.fields + [T.StructField("_local", T.LongType(), False)])

    def accumulate(batches):
        last, carried = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            w = pdf[weight_col].astype("int64") if weight_col else pd.Series(1, index=pdf.index, dtype="int64")
            group = pdf.groupby(keys, sort=False, dropna=False).ngroup() if keys else pd.Series(0, index=pdf.index)
            local = w.groupby(group).cumsum().to_numpy(copy=True)
            first, end = (tuple(None if pd.isna(v) else v for v in pdf[keys].iloc[i]) for i in (0, -1))
            if first == last:  # rows are sorted, so only the first group can go on from the batch before
                local[(group == 0).to_numpy()] += carried
            last, carried = end, int(local[-1])
            pdf["_local"] = local
            yield pdf

    # Written once: both reads below must see the same partitions.
    summed = cut_lineage(tagged.mapInPandas(accumulate, out_schema))
    totals = summed.groupBy(*keys, "_part").agg(F.max("_local").alias("_tot"))
    w = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(w), F.lit(0))).drop("_tot")
    return (
        summed.join(offsets, [*keys, "_part"])
        .withColumn(out_col, (F.col("_local") + F.col("_off")).cast("bigint"))
        .drop("_part", "_local", "_off")
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in its group's total order."""
    return running_total(df, group_cols, order_cols, rank_col, None, num_partitions)


def explode_id_range(df: DataFrame, lo: str, hi: str, out: str, chunk: int = 100_000) -> DataFrame:
    """One row per whole number ``lo..hi`` of each input row, as column ``out``.

    Generated in two steps (chunks, then ids inside a chunk) with a shuffle in
    between, so a very wide range is spread over many tasks.
    """
    chunks = df.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(hi) - F.col(lo)) / chunk).cast("bigint"))),
    ).where(F.col(hi) >= F.col(lo))
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns[:1]])
    start = F.col(lo) + F.col("_chunk") * chunk
    end = F.least(F.col(hi), start + (chunk - 1))
    return spread.withColumn(out, F.explode(F.sequence(start, end))).drop("_chunk")
