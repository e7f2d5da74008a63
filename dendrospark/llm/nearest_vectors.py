"""Nearest neighbours by inner product, through a few random projections and a kd-tree.

Vectors get one more component that makes all of them equally long, so the largest inner product
is the smallest distance. Normal (2-stable) projections keep a known law: a point's squared distance
after projection over its true one is chi-square distributed. A kd-tree over the projections hands
out points in order of their projected distance, each is verified on its original vector, and the
search of a query ends once any nearer point would most likely have come up before.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dendrospark.session import cut_lineage


class Tree(NamedTuple):
    order: np.ndarray  # point numbers, leaf by leaf
    bounds: np.ndarray  # where each leaf begins in ``order``, and the end
    low: np.ndarray  # corners of each leaf's box
    high: np.ndarray


def build_tree(points: np.ndarray, leaf: int = 128) -> Tree:
    """Halve the points at the median of their widest coordinate until a part has ``leaf`` points at most."""
    leaves, open_parts = [], [np.arange(len(points))]
    while open_parts:
        part = open_parts.pop()
        if len(part) <= leaf:
            leaves.append(part)
            continue
        values = points[part, np.ptp(points[part], axis=0).argmax()]
        halves = np.argpartition(values, len(part) // 2)
        open_parts += [part[halves[len(part) // 2 :]], part[halves[: len(part) // 2]]]
    corners = [(points[part].min(0), points[part].max(0)) for part in leaves]
    low, high = (np.array(side) for side in zip(*corners))
    return Tree(np.concatenate(leaves), np.cumsum([0, *map(len, leaves)]), low, high)


def chi_square_quantile(chance: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(chance) * part**0.5) ** 3


class Index:
    """A block of points, ready for queries. Points stand in the order in which ties are resolved."""

    def __init__(self, points: np.ndarray, longest: float, projections: int, chance: float):
        self.points, self.longest, self.reach = points, longest, chi_square_quantile(chance, projections)
        self.axes = np.random.default_rng(7).standard_normal((points.shape[1] + 1, projections))
        extra = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", points, points), 0))
        self.tree = build_tree(points @ self.axes[:-1] + extra[:, None] * self.axes[-1])

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, point, inner product) of about the ``k`` best points for each query.

        Products count as equal within the error of their sums.
        """
        tree, projected = self.tree, queries @ self.axes[:-1]
        sides = range(projected.shape[1])
        gaps = sum(np.maximum(np.maximum(tree.low[:, i] - projected[:, i, None], projected[:, i, None] - tree.high[:, i]), 0) ** 2 for i in sides)
        turn = np.argsort(np.argsort(gaps, axis=1), axis=1)
        lengths = np.einsum("ij,ij->i", queries, queries)
        norms = lengths + self.longest**2
        unit = 2.0**-44 * self.longest * np.sqrt(lengths.max())
        kth = np.full(len(queries), -np.inf)
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        done = 0
        while done < len(tree.low):
            upto = max(4, done * 3)
            # A leaf is visited in its turn while its distance passes the stopping test for the k-th best so far.
            wanted = (turn >= done) & (turn < upto) & ((gaps <= self.reach * np.maximum(norms - 2 * kth, 0)[:, None]) | np.isneginf(kth)[:, None])
            parts = [best]
            for leaf in np.flatnonzero(wanted.any(0)):
                asking, held = np.flatnonzero(wanted[:, leaf]), tree.order[tree.bounds[leaf] : tree.bounds[leaf + 1]]
                products = np.rint(queries[asking] @ self.points[held].T / unit) * unit
                row, column = np.nonzero(products >= kth[asking, None])
                parts.append((asking[row], held[column], products[row, column]))
            query, point, value = (np.concatenate(column) for column in zip(*parts))
            order = np.lexsort((point, -value, query))
            query, point, value = query[order], point[order], value[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            kth[query[place == k - 1]] = value[place == k - 1]
            best = tuple(column[place < k] for column in (query, point, value))
            done = upto
        return best


def answers(batches: Iterator[pa.RecordBatch], k: int, longest: float, projections: int, chance: float, query_rows: int) -> Iterator[pa.RecordBatch]:
    """The best vectors of each block for every query: rows come block by block, its points before its queries."""
    block, held, index, ids = None, [], None, []
    for batch in batches:
        own, asks = batch.column("block").to_numpy(), batch.column("query_id").is_valid().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(own) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for first, last in zip([0, *edges], [*edges, len(own)]):
            if own[first] != block:
                block, held, index = own[first], [], None
            if not asks[first]:
                held.append(batch.slice(first, last - first))
                continue
            if index is None and held:
                table = pa.Table.from_batches(held).combine_chunks()
                table = table.take(np.argsort([own_ids[0] for own_ids in table.column("ids").to_pylist()]))
                index, ids, held = Index(matrix_of(table.column("embedding").combine_chunks()), longest, projections, chance), table.column("ids").to_pylist(), []
            for start in range(first, last if index else first, query_rows):
                yield found_for(batch.slice(start, min(query_rows, last - start)), index, ids, k)


def matrix_of(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def found_for(asked: pa.RecordBatch, index: Index, ids: list[list[int]], k: int) -> pa.RecordBatch:
    queries, names = matrix_of(asked.column("embedding")), asked.column("query_id").to_numpy()
    # A few more than asked for, so that the exact scores decide at the end of the list.
    query, point, _ = index.search(queries, k + 8)
    score = (queries[query] * index.points[point]).sum(1)
    counts = [len(ids[i]) for i in point]
    rows = pd.DataFrame({"query_id": np.repeat(names[query], counts), "vec_id": np.array([i for p in point for i in ids[p]], np.int64), "score": np.repeat(score, counts)})
    rows = rows[rows.query_id != rows.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return pa.RecordBatch.from_pandas(rows.groupby("query_id").head(k), preserve_index=False)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, projections: int = 8, chance: float = 0.97,
    blocks: int = 16, block_rows: int = 200_000, query_rows: int = 500,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found nearest to each query, itself left out.

    Both tables have (vec_id, embedding). Nearness is the inner product in double precision, ties go to
    the smaller vec_id. Null and zero vectors and those with null or non-finite components take no part, nor do
    vectors of another length than most. Equal vectors are indexed once, with the few smallest ids that
    a result can hold. Every distinct vector is indexed, in ``blocks`` or as many as keep each within about
    ``block_rows``; all queries stream past each block's tree.
    """
    usable = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "embedding is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    known = usable(vectors).where("vec_id is not null")
    sizes = known.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known, asked = (df.where(F.size("embedding") == sizes["length"]) for df in (known, usable(queries).where("vec_id is not null")))
    longest = known.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)))).first()[0]
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = known.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = cut_lineage(distinct.groupBy("embedding").agg(F.sort_array(F.collect_list(F.col("vec_id").cast("long"))).alias("ids")))
    blocks = max(blocks, -(-distinct.count() // block_rows))

    points = distinct.select(F.pmod(F.xxhash64("embedding"), F.lit(blocks)).alias("block"), F.lit(None).cast("long").alias("query_id"), "embedding", "ids")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    asking = asked.select(every, F.col("vec_id").cast("long").alias("query_id"), "embedding", F.array().cast("array<long>").alias("ids"))
    rows = points.unionByName(asking).repartition("block").sortWithinPartitions("block", F.col("query_id").isNotNull())
    found = rows.mapInArrow(lambda batches: answers(batches, k, longest, projections, chance, query_rows), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
