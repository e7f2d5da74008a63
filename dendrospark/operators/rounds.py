"""Complete, average-link and Ward merging for groups too large for one task.

Mutual-nearest-neighbour rounds (reducible-link mergings merge all mutually
nearest cluster pairs at once and still find the greedy merges):

1. every cluster finds its nearest other cluster by (distance, name), a
   min-of-struct aggregate combined on the map side;
2. a self-join keeps the mutual pairs, which are logged;
3. the pair table is contracted: both ends relabelled to the surviving
   (smaller) name, self pairs dropped, and the rows of one cluster pair
   combined with ``max`` (complete) or exact sums (average, Ward).

Each round is checkpointed. Once a group has at most ``local_points``
clusters, its contracted table (a proven size bound of local_points squared
over two rows) is finished in one task. The log is then numbered in the
greedy order, ascending (height, smaller name, larger name), with a
distributed rank; children are found by joins on the surviving names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dendrospark.operators import kernels
from dendrospark.operators.exact_means import ExactDigits, carry
from dendrospark.operators.ranking import rank_within_groups
from dendrospark.session import cut_lineage

@dataclass(frozen=True)
class Measure:
    """How cluster distances are stored, combined and ordered.

    Complete-link distances are doubles and combine by ``max``. Average-link distances are exact sums in
    digit columns; the exact mean orders them, so the trees do not depend on rounding or shuffle order.
    Ward merging sums squared distances in the same way, between clusters and within each (``inner``).
    """

    method: str
    digits: ExactDigits | None = None
    single: ExactDigits | None = None

    @classmethod
    def of(cls, method: str, pairs: DataFrame, largest_group: int) -> Measure:
        if method == "complete":
            return cls(method)
        digits = ExactDigits.of(pairs, "dist", largest_group)
        return cls(method, digits.squares(largest_group), digits) if method == "ward" else cls(method, digits)

    @property
    def columns(self) -> list[str]:
        return self.digits.columns if self.digits else ["v"]

    @property
    def inner(self) -> list[str]:
        """Columns that every cluster carries beside its size."""
        return [f"inner_{c}" for c in self.columns] if self.method == "ward" else []

    def stored(self, pairs: DataFrame, keys: list[str]) -> DataFrame:
        ends = [*keys, F.col("src").alias("a"), F.col("dst").alias("b")]
        if self.method == "complete":
            return pairs.select(*ends, F.col("dist").alias("v"))
        if self.method == "average":
            return pairs.select(*ends, *self.digits.split("dist"))
        squares = pairs.select(*ends, *self.single.split("dist")).select(*keys, "a", "b", *self.single.squared())
        return squares.select(*keys, "a", "b", *self.digits.carried())

    def combined(self, pairs: DataFrame, keys: list[str]) -> DataFrame:
        if self.digits is None:
            return pairs.groupBy(*keys).agg(F.max("v").alias("v"))
        return pairs.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in self.columns]).select(*keys, *self.digits.carried())

    def ordered(self, pairs: DataFrame) -> DataFrame:
        """Cluster pairs with ``h``, which sorts them by distance; their sizes are ``sa`` and ``sb``."""
        if self.method == "complete":
            return pairs.withColumn("h", F.col("v"))
        m, n = F.col("sa"), F.col("sb")
        if self.method == "average":
            return pairs.withColumn("h", self.digits.mean(m * n))
        growth = {c: m * n * F.col(c) - n * n * F.col(f"a_{i}") - m * m * F.col(f"b_{i}") for c, i in zip(self.columns, self.inner)}
        grown = pairs.withColumns(growth)
        carried = grown.withColumns(dict(zip(self.columns, carry([F.col(c) for c in self.columns]))))
        return carried.withColumn("h", self.digits.mean(m * n * (m + n)))

    def merged_clusters(self, clusters: DataFrame, merges: DataFrame, pairs: DataFrame, keys: list[str]) -> DataFrame:
        """The clusters left after ``merges``, with what they carry; ``pairs`` are those before."""
        renames = merges.select(*keys, F.col("hi").alias("name"), F.col("lo").alias("_new"))
        parts = clusters.join(renames, [*keys, "name"], "left").select(
            *keys, F.coalesce("_new", "name").alias("name"), "size", *self.inner
        )
        if self.inner:
            joined = pairs.join(merges.select(*keys, F.col("lo").alias("a"), F.col("hi").alias("b")), [*keys, "a", "b"])
            between = [F.col(c).alias(i) for c, i in zip(self.columns, self.inner)]
            parts = parts.unionByName(joined.select(*keys, F.col("a").alias("name"), F.lit(0).cast("bigint").alias("size"), *between))
        summed = parts.groupBy(*keys, "name").agg(*[F.sum(c).alias(c) for c in ["size", *self.inner]])
        inner = [digit.alias(i) for i, digit in zip(self.inner, carry([F.col(i) for i in self.inner]))]
        return summed.select(*keys, "name", "size", *inner)

    def height(self) -> Column:
        """The distance as a double, from a merge's ``order``."""
        if self.digits is None:
            return F.col("order")
        digits = self.digits
        nearest = (lambda order: kernels.nearest_root(2 * digits.fraction(order))) if self.method == "ward" else digits.nearest_double
        return F.pandas_udf(lambda orders: orders.map(nearest).astype("float64"), "double")("order")


def contracted(pairs: DataFrame, renames: DataFrame, keys: list[str], measure: Measure) -> DataFrame:
    ren = renames.select(*keys, F.col("hi").alias("_old"), F.col("lo").alias("_new"))
    a = pairs.join(ren.withColumnRenamed("_old", "a"), [*keys, "a"], "left").withColumn(
        "a", F.coalesce("_new", "a")).drop("_new")
    b = a.join(ren.withColumnRenamed("_old", "b"), [*keys, "b"], "left").withColumn(
        "b", F.coalesce("_new", "b")).drop("_new")
    ends = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return measure.combined(b.where(F.col("a") != F.col("b")).select(*keys, *ends, *measure.columns), [*keys, "a", "b"])


def mutual_nearest_merges(
    pairs: DataFrame,
    keys: Sequence[str],
    method: str,
    bases: DataFrame,
    local_points: int = 3_000,
) -> DataFrame:
    """Merge table (keys + step, cluster_id, left_id, right_id, height, size) of every group.

    ``pairs`` holds every two points of each group once (src < dst, dist);
    ``bases`` gives each group's ``id_base``. Every round merges at least the closest two clusters of
    each group, so the rounds end.
    """
    keys = list(keys)
    c = cut_lineage(
        pairs.select(*keys, F.explode(F.array("src", "dst")).alias("name")).distinct()
        .withColumn("size", F.lit(1).cast("bigint"))
    )
    largest = c.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    measure = Measure.of(method, pairs, largest)
    c = c.select("*", *[F.lit(0).cast("bigint").alias(i) for i in measure.inner])
    d = cut_lineage(measure.stored(pairs, keys))
    logs = []
    while True:
        counts = cut_lineage(c.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
        small = counts.where(F.col("_n") <= local_points).select(*keys)
        if not small.isEmpty():
            logs.append(_finish_locally(d.join(small, keys, "left_semi"), c.join(small, keys, "left_semi"), keys, measure))
        big = counts.where(F.col("_n") > local_points).select(*keys)
        if big.isEmpty():
            break
        d, c = d.join(big, keys, "left_semi"), c.join(big, keys, "left_semi")
        end = lambda side: c.select(
            *keys, F.col("name").alias(side), F.col("size").alias(f"s{side}"), *[F.col(i).alias(f"{side}_{i}") for i in measure.inner]
        )
        with_sizes = measure.ordered(d.join(end("a"), [*keys, "a"]).join(end("b"), [*keys, "b"]))
        both = with_sizes.select(*keys, F.col("a").alias("c"), F.col("b").alias("x"), "h",
                                 F.col("sa").alias("sc"), F.col("sb").alias("sx")).unionByName(
            with_sizes.select(*keys, F.col("b").alias("c"), F.col("a").alias("x"), "h",
                              F.col("sb").alias("sc"), F.col("sa").alias("sx"))
        )
        nn = both.groupBy(*keys, "c").agg(F.min(F.struct("h", "x", "sc", "sx")).alias("n")).select(
            *keys, "c", "n.h", "n.x", "n.sc", "n.sx"
        )
        nn = cut_lineage(nn)
        back = nn.select(*keys, F.col("c").alias("x"), F.col("x").alias("c"))
        merges = nn.join(back, [*keys, "c", "x"]).where(F.col("c") < F.col("x")).select(
            *keys, F.col("c").alias("lo"), F.col("x").alias("hi"), F.col("h").alias("order"),
            (F.col("sc") + F.col("sx")).alias("size"),
        )
        merges = cut_lineage(merges)
        logs.append(merges)
        c = cut_lineage(measure.merged_clusters(c, merges, d, keys))
        d = cut_lineage(contracted(d, merges, keys, measure))
    log = logs[0]
    for part in logs[1:]:
        log = log.unionByName(part)
    return number_merges(cut_lineage(log.withColumn("height", measure.height())), keys, bases)


def _finish_locally(d: DataFrame, c: DataFrame, keys: list[str], measure: Measure) -> DataFrame:
    """Greedy merges of each group's remaining clusters, one task per group."""
    clusters = c.select(*keys, F.col("name").alias("a"), F.col("size").alias("sa"), *measure.inner)
    # A cluster without pairs of its own is written as a pair with itself: ids with gaps would become floats.
    data = d.join(clusters, [*keys, "a"], "right").withColumn("b", F.coalesce("b", "a"))
    order = T.DoubleType() if measure.digits is None else T.ArrayType(T.LongType(), False)
    schema = T.StructType([c.schema[k] for k in keys] + [
        T.StructField("lo", T.LongType(), False), T.StructField("hi", T.LongType(), False),
        T.StructField("order", order, False), T.StructField("size", T.LongType(), False),
    ])
    digits, columns, method, carried = measure.digits, measure.columns, measure.method, measure.inner

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        names, first = np.unique(pdf["a"].to_numpy(), return_index=True)
        inner = [digits.number(row) for row in pdf[carried].iloc[first].itertuples(index=False)] if carried else None
        rows = pdf[pdf["a"] != pdf["b"]]
        ends = np.searchsorted(names, rows["a"].to_numpy()), np.searchsorted(names, rows["b"].to_numpy())
        sizes = pdf["sa"].to_numpy()[first]
        if digits is None:
            log = kernels.greedy_log(sizes, *ends, rows["v"].to_numpy(np.float64), "complete")
        else:
            sums = [digits.number(row) for row in rows[columns].itertuples(index=False)]
            log = kernels.greedy_log(sizes, *ends, sums, method, -digits.low, inner)
        out = pd.DataFrame({
            "lo": [int(names[e[1]]) for e in log], "hi": [int(names[e[2]]) for e in log],
            "order": [float(e[0]) if digits is None else digits.mean_digits(e[0]) for e in log],
            "size": [e[3] for e in log],
        })
        for k in reversed(keys):
            out.insert(0, k, pdf[k].iloc[0])
        return out[schema.names]

    return data.groupBy(*keys).applyInPandas(solve, schema)


def number_merges(log: DataFrame, keys: list[str], bases: DataFrame) -> DataFrame:
    """Turn a merge log (lo, hi names) into the numbered merge table.

    Step = rank by (exact height, lo, hi) in the group; the left child is the
    previous merge that kept name ``lo`` (or the point ``lo``), the right
    child the last merge that kept name ``hi`` (or the point ``hi``).
    """
    ranked = rank_within_groups(log, keys, ["order", "lo", "hi"], "step").join(bases, keys)
    ranked = cut_lineage(ranked.withColumn("cluster_id", F.col("id_base") + F.col("step")))
    w = Window.partitionBy(*keys, "lo").orderBy("step")
    with_left = ranked.withColumn("_prev", F.lag("cluster_id").over(w))
    last = ranked.groupBy(*keys, "lo").agg(F.max("cluster_id").alias("_last")).withColumnRenamed("lo", "hi")
    full = with_left.join(last, [*keys, "hi"], "left")
    left = F.coalesce("_prev", "lo")
    right = F.coalesce("_last", "hi")
    return full.select(
        *keys, "step", "cluster_id", F.least(left, right).alias("left_id"), F.greatest(left, right).alias("right_id"),
        "height", "size",
    )
