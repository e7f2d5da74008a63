"""The trie of conversations: which beginnings many share, and how much text a prefix cache would save.

Sequences are cut at half of their greatest depth. The first half's name, a hash of its turns, roots
what follows it, so every cut leaves an upper trie and a forest of lower ones, which are cut again side
by side until each prefix has its name. Totals go the other way: a lower tree's sum is grafted onto the
node that it hangs from and onto all nodes above that one in its upper trie, cut by cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dendrospark.session import cut_lineage

ROOT = ""
SUMS = ["n_leaves", "saved_tokens"]


class Trie(NamedTuple):
    #: (node, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens)
    nodes: DataFrame
    #: (node, conv_id): where every conversation ends
    ends: DataFrame


def turn_lists(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, rest): the hashes and sizes of each conversation's turns in order."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text)
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.row_number().over(order).alias("place"), F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("turn"),
        F.octet_length(text).cast("long").alias("size"),
    )
    lists = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "turn", "size"))).alias("rest"))
    if conversations is None:
        return lists
    lists = conversations.select("conv_id").where("conv_id is not null").distinct().join(lists, "conv_id", "left")
    return lists.withColumn("rest", F.coalesce("rest", F.array().cast(lists.schema["rest"].dataType)))


def halved(pieces: DataFrame, half: int) -> DataFrame:
    """Cut every piece behind its first ``half`` turns: what is above the cut stays, the cut prefix starts a new piece."""
    piece = lambda depth, node, size, rest: F.struct(depth.alias("depth"), node.alias("node"), size.alias("size"), rest.alias("rest"))
    depth, node, size, rest = map(F.col, ("depth", "node", "size", "rest"))
    name = F.md5(F.concat(node, F.array_join(F.slice("rest", 1, half)["turn"], "")))
    below = piece(depth + half, name, F.element_at("rest", half)["size"], F.slice("rest", F.lit(half + 1), F.size("rest")))
    both = F.array(piece(depth, node, size, F.slice("rest", 1, half - 1)), below)
    cut = F.when(F.size("rest") >= half, both).otherwise(F.array(piece(depth, node, size, rest)))
    return pieces.select("conv_id", "n_turns", F.explode(cut).alias("piece")).select("conv_id", "n_turns", "piece.*")


def lowest_bit(depth: Column) -> Column:
    """The half length of the cut that ends at this depth."""
    return depth.bitwiseAND(-depth)


def build(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie over all sequences of turns in (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, null first, then of role and text; repeated rows are repeated turns. A null role
    or text counts as empty. Ids in ``conversations`` without turns end at the root. Rows without conv_id are left out.
    A node is called by the smallest ``conv_id`` that passes it, and its ``depth``. ``n_leaves`` counts the childless nodes
    below it, itself included; ``saved_tokens`` sums, over the same nodes, the bytes of the last text times the conversations
    that need not repeat it. A conversation's turn hashes are one row, whatever its length.
    """
    lists = cut_lineage(turn_lists(turns, conversations).withColumn("n_turns", F.size("rest")))
    half = 1 << (lists.agg(F.max("n_turns")).first()[0] or 0).bit_length()
    cuts = []
    pieces = lists.select("conv_id", "n_turns", F.lit(0).alias("depth"), F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("size"), "rest")
    while half > 1:
        half //= 2
        cuts.append(half)
        pieces = halved(pieces, half)
    prefixes = cut_lineage(pieces.drop("rest"))
    nodes = cut_lineage(prefixes.groupBy("node", "depth", "size").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))

    # The nodes above each one up to the root of its upper trie, read off the conversation that names it.
    climbs = nodes.where("depth > 0").select("node", "conv_id", "depth", F.explode(F.sequence(F.col("depth") - lowest_bit(F.col("depth")), F.col("depth") - 1)).alias("at"))
    passed = prefixes.select("conv_id", F.col("depth").alias("at"), F.col("node").alias("upper"))
    above = cut_lineage(climbs.join(passed, ["conv_id", "at"]).select("node", "depth", "upper", "at"))
    parents = above.where("at = depth - 1").select("node", F.col("upper").alias("parent"))
    children = parents.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select("*", (F.col("n_children") == 0).cast("long").alias(SUMS[0]), ((F.col("n_convs") - 1) * F.col("size")).alias(SUMS[1]))
    own = cut_lineage(own.drop("size"))

    below = summed(grafted(own, above.where("at = depth - 1")))
    for half in reversed(cuts):
        below = cut_lineage(below)
        lower = below.where(lowest_bit(F.col("depth")) == half)
        below = summed(below.unionByName(grafted(lower, above.where(lowest_bit(F.col("depth")) == half))))
    totals = summed(below.unionByName(own.select("node", "depth", *SUMS)))
    named = own.drop(*SUMS).join(totals.drop("depth"), "node").join(parent_ids(parents, own), "node", "left")
    return Trie(named, prefixes.where("depth = n_turns").select("node", "conv_id"))


def grafted(lower: DataFrame, above: DataFrame) -> DataFrame:
    """The sums of nodes, handed to the nodes above them."""
    return lower.select("node", *SUMS).join(above, "node").select(F.col("upper").alias("node"), F.col("at").alias("depth"), *SUMS)


def summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("node", "depth").agg(*(F.sum(c).alias(c) for c in SUMS))


def parent_ids(parents: DataFrame, nodes: DataFrame, share: int = 1_000) -> DataFrame:
    """(node, parent_conv_id). The few parents with a ``share``-th of all nodes or more below them are broadcast."""
    known = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.col("n_children") * share >= nodes.count()
    crowd = F.broadcast(known.where(busy))
    rest = parents.join(crowd, "parent", "left_anti").join(known.where(~busy), "parent")
    return parents.join(crowd, "parent").unionByName(rest).select("node", "parent_conv_id")


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids that end at a node, ascending and joined by commas, read as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, rows in groupby(zip(*(batch.column(c).to_pylist() for c in ("node", "conv_id"))), itemgetter(0)):
                ids = ",".join(str(conv) for _, conv in rows)
                if node == current:
                    digest.update(f",{ids}".encode())
                    continue
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
            yield table(done)
        yield table([(current, digest.hexdigest())] if digest else [])

    def table(done):
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], pa.string()) for i in range(2)], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node string, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, each with a digest of the conversations that end there."""
    trie = build(turns, conversations)
    named = trie.nodes.join(end_digests(trie.ends), "node", "left")
    whole = ["depth", "parent_conv_id", "n_convs", "n_children", *SUMS]
    return named.select("conv_id", *(F.col(c).cast("long").alias(c) for c in whole), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
