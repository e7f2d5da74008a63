"""Average-link merging of sparse pair graphs, where most pairs of points have no distance.

A missing pair counts as far apart as the farthest pair of the table. Only clusters that some pair joins
merge, so components of the graph are independent: each is one task while its pairs fit ``local_pairs``.
Larger ones first merge all mutually nearest clusters at once, round by round, as joins and aggregates.

Clusters that only pairs of the largest distance join come last. Their order, always the joined cluster
with the smallest name, is a walk from one cluster to the next, so one task walks through what is left of
a component by then.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dendrospark.operators.components import connected_components
from dendrospark.operators.exact_means import ExactDigits, carry
from dendrospark.operators.rounds import contracted, number_merges
from dendrospark.session import cut_lineage


class NearClusters:
    """Clusters 0..n-1 in name order and how near joined ones are, merged nearest first.

    ``near[a][b]`` sums, over the pairs between two clusters, how much closer than the farthest distance they are;
    over the product of the sizes it is their mean nearness. Each joined pair waits in the queue of one of the two,
    ordered by that sum over the other's size, which the queue's own growth leaves as it is. A cluster's best pair
    waits in ``best``. Growth only lowers a mean, so entries are too near at worst and are corrected when met.
    """

    def __init__(self, sizes: Sequence[int], pairs: list[tuple[int, int, int]]):
        self.size, self.name = list(sizes), list(range(len(sizes)))
        self.near: list[dict[int, int]] = [{} for _ in sizes]
        # Two different means of clusters from this many points differ after so many binary digits.
        self.bits = 4 * sum(self.size).bit_length()
        for a, b, nearness in pairs:
            self.near[a][b] = self.near[b][a] = nearness
        self.queue: list[list[tuple]] = [[] for _ in sizes]
        self.best: list[tuple] = []
        for a, b, _ in pairs:
            self._wait(*((a, b) if len(self.near[a]) >= len(self.near[b]) else (b, a)))
        for a in range(len(sizes)):
            self._offer(a)

    def _entry(self, a: int, b: int) -> tuple:
        return -((self.near[a][b] << self.bits) // self.size[b]), self.name[b], b

    def _wait(self, a: int, b: int) -> None:
        if self.near[a][b]:
            heappush(self.queue[a], self._entry(a, b))

    def _nearest(self, a: int) -> tuple | None:
        """The order and ends of the best pair in a cluster's queue."""
        queue = self.queue[a]
        while queue:
            b = queue[0][2]
            if b in self.near[a]:
                if queue[0] == self._entry(a, b):
                    ends = sorted((self.name[a], self.name[b]))
                    return -((self.near[a][b] << self.bits) // (self.size[a] * self.size[b])), *ends, a, b
                heapreplace(queue, self._entry(a, b))
            else:
                heappop(queue)
        return None

    def _offer(self, a: int) -> None:
        found = self._nearest(a)
        if found:
            heappush(self.best, found)

    def _join(self, a: int, b: int) -> tuple[int, int, int]:
        """Merge two clusters into the one with more neighbours; (smaller name, larger name, size)."""
        kept, gone = (a, b) if len(self.near[a]) >= len(self.near[b]) else (b, a)
        lo, hi = sorted((self.name[a], self.name[b]))
        self.size[kept] += self.size[gone]
        self.name[kept], self.queue[gone] = lo, []
        del self.near[kept][gone]
        for other, nearness in self.near[gone].items():
            if other != kept:
                del self.near[other][gone]
                self.near[kept][other] = self.near[other][kept] = self.near[kept].get(other, 0) + nearness
                self._wait(kept, other)
        self.near[gone] = {}
        self._offer(kept)
        return lo, hi, self.size[kept]

    def merges(self) -> list[tuple[Fraction, int, int, int]]:
        """(mean nearness, smaller name, larger name, size) of every merge, in order."""
        log = []
        while self.best:
            entry = heappop(self.best)
            a, b = entry[3:]
            now = self._nearest(a)
            if now != entry:
                if now:
                    heappush(self.best, now)
                continue
            nearness = Fraction(self.near[a][b], self.size[a] * self.size[b])
            log.append((nearness, *self._join(a, b)))
        return log + self._walk()

    def _walk(self) -> list[tuple[Fraction, int, int, int]]:
        """Merges at the farthest distance: from the smallest name on, always the joined cluster of smallest name."""
        left = [a for a, near in enumerate(self.near) if near]
        if not left:
            return []
        start = min(left, key=self.name.__getitem__)
        size, seen, waiting, log = self.size[start], {start}, [], []
        reached = start
        while True:
            for other in self.near[reached]:
                if other not in seen:
                    seen.add(other)
                    heappush(waiting, (self.name[other], other))
            if not waiting:
                return log
            name, reached = heappop(waiting)
            size += self.size[reached]
            log.append((Fraction(0), self.name[start], name, size))


@dataclass(frozen=True)
class GapMeasure:
    """Exact distance sums of the pairs between two clusters, and how many of their pairs are present."""

    digits: ExactDigits
    farthest: float

    @property
    def columns(self) -> list[str]:
        return [*self.digits.columns, "present"]

    @property
    def limit(self) -> list[int]:
        """The farthest distance as the digits of a mean."""
        return self.digits.mean_digits(Fraction(self.farthest))

    def combined(self, pairs: DataFrame, keys: list[str]) -> DataFrame:
        return pairs.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in self.columns]).select(*keys, *self.digits.carried(), "present")

    def ordered(self, pairs: DataFrame) -> DataFrame:
        """Cluster pairs with ``order``, their exact mean distance; missing pairs count as the farthest one."""
        number = int(Fraction(self.farthest) / Fraction(2) ** self.digits.low)
        sign, number, far = (-1 if number < 0 else 1), abs(number), []
        for _ in self.digits.columns:
            number, digit = divmod(number, 1 << 16)
            far.append(sign * digit)
        missing = F.col("sa") * F.col("sb") - F.col("present")
        filled = pairs.withColumns({c: F.col(c) + missing * F.lit(d).cast("bigint") for c, d in zip(self.digits.columns, reversed(far))})
        whole = filled.withColumns(dict(zip(self.digits.columns, carry([F.col(c) for c in self.digits.columns]))))
        return whole.withColumn("order", self.digits.mean(F.col("sa") * F.col("sb")))


def _with_sizes(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    side = lambda end: clusters.select("part", F.col("name").alias(end), F.col("size").alias(f"s{end}"))
    return pairs.join(side("a"), ["part", "a"]).join(side("b"), ["part", "b"])


def _finished(pairs: DataFrame, measure: GapMeasure) -> DataFrame:
    """The remaining merges of each component, one task per component."""
    digits, farthest, limit = measure.digits, Fraction(measure.farthest), measure.limit
    unit = Fraction(2) ** digits.low

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        ends = np.concatenate([pdf["a"], pdf["b"]])
        names, first, places = np.unique(ends, return_index=True, return_inverse=True)
        sizes = np.concatenate([pdf["sa"], pdf["sb"]])[first].tolist()
        far = int(farthest / unit)
        sums = [far * int(row[-1]) - digits.number(row[:-1]) for row in pdf[measure.columns].itertuples(index=False, name=None)]
        merges = NearClusters(sizes, list(zip(places[: len(pdf)].tolist(), places[len(pdf):].tolist(), sums))).merges()
        rows = []
        for step, (nearness, lo, hi, size) in enumerate(merges):
            mean = farthest - nearness * unit
            # The walk at the farthest distance has an order of its own.
            order = digits.mean_digits(mean) if nearness else [*limit, int(names[lo]), step]
            rows.append((int(names[lo]), int(names[hi]), order, size, float(mean)))
        return pd.DataFrame(rows, columns=["lo", "hi", "order", "size", "height"])

    return pairs.groupBy("part").applyInPandas(solve, "lo long, hi long, order array<long>, size long, height double")


def average_merges_with_gaps(pairs: DataFrame, local_pairs: int = 1_000_000) -> DataFrame:
    """Average-link merge table of canonical pairs (src < dst, dist) in which any pairs may be missing.

    Missing pairs count as the largest ``dist``. Merging stops when no pair joins two clusters. Ties go by
    (distance, smaller name, larger name), on exact means. An empty table has no merges.
    """
    pairs = cut_lineage(pairs.select("src", "dst", "dist"))
    farthest = pairs.agg(F.max("dist")).first()[0]
    parts = cut_lineage(connected_components(pairs).select(F.col("point_id").alias("name"), F.col("component_id").alias("part")))
    bases = parts.agg(F.max("name").alias("id_base")).withColumn("one", F.lit(0))
    largest = parts.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    measure = GapMeasure(ExactDigits.of(pairs, "dist", largest), 0.0 if farthest is None else farthest)
    nearest = F.pandas_udf(lambda orders: orders.map(measure.digits.nearest_double).astype("float64"), "double")
    clusters = parts.withColumn("size", F.lit(1).cast("bigint"))
    joined = pairs.join(parts.withColumnRenamed("name", "src"), "src").select(
        "part", F.col("src").alias("a"), F.col("dst").alias("b"), *measure.digits.split("dist"), F.lit(1).cast("bigint").alias("present")
    )
    joined, logs = cut_lineage(joined), []
    while True:
        sizes = cut_lineage(joined.groupBy("part").agg(F.count("*").alias("pairs")))
        logs.append(cut_lineage(_finished(_with_sizes(joined.join(sizes.where(F.col("pairs") <= local_pairs), "part", "left_semi"), clusters), measure)))
        large = sizes.where(F.col("pairs") > local_pairs)
        if large.isEmpty():
            break
        joined, clusters = joined.join(large, "part", "left_semi"), clusters.join(large, "part", "left_semi")
        merges = cut_lineage(_mutual(measure.ordered(_with_sizes(joined, clusters)), measure.limit))
        logs.append(merges.select("lo", "hi", "order", "size", nearest("order").alias("height")))
        walked = joined.join(merges, "part", "left_anti")
        logs.append(cut_lineage(_finished(_with_sizes(walked, clusters), measure)))
        renames = merges.select("part", F.col("hi").alias("name"), F.col("lo").alias("new"))
        joined = cut_lineage(contracted(joined.join(merges, "part", "left_semi"), merges, ["part"], measure))
        names = clusters.join(renames, ["part", "name"], "left").groupBy("part", F.coalesce("new", "name").alias("name"))
        clusters = cut_lineage(names.agg(F.sum("size").alias("size")))
    log = reduce(DataFrame.unionByName, logs).withColumn("one", F.lit(0))
    return number_merges(cut_lineage(log), ["one"], bases).drop("one")


def _mutual(pairs: DataFrame, limit: list[int]) -> DataFrame:
    """Clusters that are each other's nearest, nearer than the farthest distance."""
    end = lambda a, b: F.struct(F.col(a).alias("name"), F.col(b).alias("other"), (F.col("sa") + F.col("sb")).alias("size"))
    far: Column = F.array(*[F.lit(d).cast("bigint") for d in limit])
    both = pairs.where(F.col("order") != far).select("part", "order", F.inline(F.array(end("a", "b"), end("b", "a"))))
    best = both.groupBy("part", "name").agg(F.min(F.struct("order", "other", "size")).alias("best")).select("part", "name", "best.*")
    # Both ends of a mutual choice name the same two clusters.
    chosen = best.groupBy("part", F.least("name", "other").alias("lo"), F.greatest("name", "other").alias("hi"))
    return chosen.agg(F.count("*").alias("ends"), F.first("order").alias("order"), F.first("size").alias("size")).where("ends = 2").drop("ends")
