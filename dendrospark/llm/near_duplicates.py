"""Groups of documents whose word shingles overlap, found by a parity-sketch join.

A document's shingles fall into the parts of a sketch by their hash, and each part keeps
the exclusive or of its shingles. A shingle that only one of two documents has changes one
part, so two sketches differ in at most as many parts as the sets differ in shingles. That
number is bounded for linked documents, so of one more part than the bound, one is equal:
joining on single parts finds every linked pair. Bit sketches with one parity bit per
shingle reject most other pairs, and the sets themselves decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dendrospark.llm.batches import text_blocks
from dendrospark.llm.links import smallest_reachable
from dendrospark.llm.shingles import STEP, mixed, shingle_sets
from dendrospark.session import cut_lineage

#: 64-bit words of the bit sketch that goes with every set.
SKETCH_WORDS = 8
BANDS = 4  # a size band reaches from one power of four to the next


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of shingles; equal sets have equal numbers."""
    total = mixed(shingles).sum(dtype=np.uint64, keepdims=True)
    return int(mixed(total + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else 0


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Bit sketch: every shingle flips one bit, so differing bits never outnumber differing shingles."""
    flips = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def profiles(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch words s0, s1, ...) of every document."""

    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block, width)
                bits = np.array([parity_bits(s) for s in sets])
                columns = [np.array([len(s) for s in sets]), np.array([set_id(s) for s in sets]), *bits.T]
                ids = batch.column("doc_id").slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names)

    names = ["doc_id", "n_shingles", "set_id", *(f"s{i}" for i in range(SKETCH_WORDS))]
    return documents.select("doc_id", "text").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def common_shingles(documents: DataFrame, width: int, often: int = 8, chunk: int = 1_000_000, most: int = 500_000) -> np.ndarray:
    """Shingles that many documents share: those found ``often`` within about ``chunk`` shingles anywhere.

    They only steer which parts are joined first, never what is found. ``most`` bounds the list.
    """

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block, width)
                held += sets
                size += sum(map(len, sets))
                if size >= chunk:
                    yield frequent(held)
                    held, size = [], 0
        yield frequent(held)

    def frequent(sets):
        values, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        kept = counts >= often
        return pa.RecordBatch.from_arrays([pa.array(values[kept].view(np.int64)), pa.array(counts[kept])], ["shingle", "found"])

    found = documents.select("text").mapInArrow(run, "shingle long, found long").groupBy("shingle").agg(F.sum("found").alias("found"))
    top = found.orderBy(F.desc("found"), "shingle").limit(most).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def most_differing(n: int, percent: int) -> int:
    """The most shingles by which a set of ``n`` can differ from one that it is linked with."""
    return (100 - percent) * (n + n * 100 // percent) // (100 + percent)


def joined_parts(shingles: np.ndarray, common: np.ndarray, percent: int) -> list[np.ndarray]:
    """Join keys of a set: the first filled parts of its sketch, one more than linked sets can differ in.

    Parts of rare shingles come before parts of common ones, in the same order for all sets. A set
    near the lower end of its size band has keys for the band below too. A set that fills too few
    parts has a key for every part, the empty ones included; two such sets meet there.
    """
    n = len(shingles)
    differing = most_differing(n, percent)
    if not differing:  # only equal sets are linked
        return []
    band = next(k for k in range(40) if n < BANDS ** (k + 1))
    shared = np.zeros(n, bool)
    if len(common):
        shared = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
    keys = []
    for level in (band, band - 1) if n * percent < 100 * BANDS**band and band else (band,):
        parts = BANDS ** (level + 1) // 2 + 8
        place = (shingles >> np.uint64(7)) % np.uint64(parts) + shared * np.uint64(parts)
        order = np.argsort(place, kind="stable")
        filled, first = np.unique(place[order], return_index=True)
        parity = np.bitwise_xor.reduceat(shingles[order], first)
        if len(filled) <= differing:
            every = np.zeros(2 * parts, np.uint64)
            every[filled.astype(np.int64)] = parity
            filled, parity = np.arange(2 * parts, dtype=np.uint64), every
        else:
            filled, parity = filled[: differing + 1], parity[: differing + 1]
        keys.append(mixed(parity + mixed(filled * np.uint64(64) + np.uint64(level + 1)) * STEP))
    return keys


def part_keys(documents: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """(key, set_id) rows for the join. A set that occurs again in the same task is sent once."""

    def run(batches):
        sent = set()
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for shingles in shingle_sets(block, width):
                    own = set_id(shingles)
                    if own not in sent:
                        sent.add(own)
                        keys += joined_parts(shingles, common, percent)
                        ids += [np.full(len(k), own) for k in keys[len(ids) :]]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], ["key", "set_id"])

    return documents.select("text").mapInArrow(run, "key long, set_id long")


def differing_bits() -> Column:
    return sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))


def may_link(percent: int) -> Column:
    """Whether the sizes and bit sketches of x and y allow a link."""
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & (differing_bits() * (100 + percent) <= (100 - percent) * (x + y))


def linked(pairs: DataFrame, documents: DataFrame, owners: DataFrame, width: int, percent: int, broadcast_ids: int = 1_000_000) -> DataFrame:
    """The pairs (a, b) of set ids whose sets overlap enough, decided on the whole sets."""
    pairs = cut_lineage(pairs)
    ids = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    wanted = cut_lineage(ids.join(owners.select("set_id", "doc_id"), "set_id"))
    few = wanted.count() <= broadcast_ids
    texts = documents.select("doc_id", "text").join(F.broadcast(wanted) if few else wanted, "doc_id")

    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block, width)
                columns = [[set_id(s) for s in sets], [fine_sketch(s) for s in sets], [s.view(np.int64) for s in sets]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "sketch", "shingles"])

    types = [pa.int64(), pa.binary(), pa.list_(pa.int64())]
    sets = cut_lineage(texts.select("text").mapInArrow(run, "id long, sketch binary, shingles array<long>").dropDuplicates(["id"]))
    close = cut_lineage(_beside(pairs, sets, "sketch").mapInArrow(lambda batches: _within_bound(batches, percent), "a long, b long"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return cut_lineage(_beside(close, sets, "shingles").where(100 * both >= percent * union).select("a", "b"))


def _beside(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col(column).alias(f"of_{side}")), side)
    return pairs.select("a", "b", "of_a", "of_b")


def fine_sketch(shingles: np.ndarray) -> bytes:
    """The set's size and a parity bit sketch of two to four bits per shingle."""
    bits = 64 << max(len(shingles) // 32, 1).bit_length()
    flips = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return len(shingles).to_bytes(8, "little") + np.packbits(flips.astype(np.uint8)).tobytes()


def _within_bound(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches differ in no more bits than linked sets can; a longer sketch is folded to the other's length."""
    for batch in batches:
        kept = []
        for left, right in zip(batch.column("of_a"), batch.column("of_b")):
            x, y = (np.frombuffer(side.as_py(), np.uint64) for side in (left, right))
            total, bits = int(x[0]) + int(y[0]), min(len(x), len(y)) - 1
            x, y = (np.bitwise_xor.reduce(side[1:].reshape(-1, bits)) for side in (x, y))
            kept.append(int(np.bitwise_count(x ^ y).sum()) * (100 + percent) <= (100 - percent) * total)
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents are linked when their sets of ``width``-word shingles share at least ``percent``
    of their union; ``component_id`` is the smallest doc_id that links reach. Words are what white
    space leaves, with A-Z lower-cased. A text with fewer words is one shingle; a null or empty text
    has none and stays alone, as does a document without links. Repeated rows are copies. Shingles
    are compared by 64-bit hashes.
    """
    profile = cut_lineage(profiles(documents, width))
    sketches = [f"s{i}" for i in range(SKETCH_WORDS)]
    owners = profile.where("n_shingles > 0").groupBy("set_id", "n_shingles", *sketches).agg(F.min("doc_id").alias("doc_id"))
    owners = cut_lineage(owners)
    keys = part_keys(documents, width, percent, common_shingles(documents, width))

    # Neighbours within each join key, in two orders; sets that meet no other are dropped here.
    before = F.lag("set_id").over(_within_key("set_id"))
    beside = keys.select("key", "set_id", before.alias("before"), F.lead("set_id").over(_within_key("set_id")).alias("after"))
    met = cut_lineage(beside.where("before != set_id or after != set_id").select("key", "set_id", "before").distinct())
    other = F.lag("set_id").over(_within_key(F.xxhash64("set_id")))
    chains = met.select(F.col("before").alias("a"), F.col("set_id").alias("b")).unionByName(
        met.select(other.alias("a"), F.col("set_id").alias("b"))
    )
    near = _with_sketches(chains.where("a is not null and a != b").distinct(), owners, percent)
    nearest = near.groupBy("b").agg(F.min_by("a", "differing").alias("a")).select("a", "b").unionByName(
        near.groupBy("a").agg(F.min_by("b", "differing").alias("b")).select("a", "b")
    )
    first = linked(nearest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), documents, owners, width, percent)

    # Whatever else meets in a key and is not in one group yet.
    known = smallest_reachable(first)
    placed = met.join(known.withColumnRenamed("id", "set_id"), "set_id", "left").select("key", "set_id", F.coalesce("root", "set_id").alias("root"))
    open_keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("key")
    open_rows = cut_lineage(placed.join(open_keys, "key").join(owners.drop("doc_id"), "set_id"))
    x, y = open_rows.alias("x"), open_rows.alias("y")
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") < F.col("y.root")) & may_link(percent))
    rest = rest.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    links = first.unionByName(linked(rest, documents, owners, width, percent))

    roots = profile.join(smallest_reachable(links).withColumnRenamed("id", "set_id"), "set_id", "left")
    roots = roots.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("root"))
    smallest = roots.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return roots.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _within_key(order: Column | str) -> WindowSpec:
    return Window.partitionBy("key").orderBy(order)


def _with_sketches(pairs: DataFrame, owners: DataFrame, percent: int) -> DataFrame:
    """The pairs that sizes and bit sketches allow, with the number of differing bits."""
    sides = [owners.drop("doc_id").alias(side) for side in "xy"]
    joined = pairs.join(sides[0], F.col("a") == F.col("x.set_id")).join(sides[1], F.col("b") == F.col("y.set_id"))
    return joined.where(may_link(percent)).select("a", "b", differing_bits().alias("differing"))
