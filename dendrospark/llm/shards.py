"""Shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards. It starts with one shard for everything; a shard that
is too large splits on the next bit of the hash, and only that one, until each fits its limit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 62
#: The first directory is this many bits finer than even shards would need; what is crowded there uses all bits.
SPARE_BITS = 4


def directory(sizes: DataFrame, max_bytes: int, bits: int, known_bits: int = 0) -> DataFrame:
    """(cell, depth, shard_bytes) for each hash prefix of ``bits`` bits found in (cell, n_bytes).

    ``depth`` is the number of bits that name the cell's shard: the fewest, from ``known_bits`` on, with which its rows fit, or all.
    """
    cells = sizes.groupBy("cell").agg(F.sum("n_bytes").alias("cell_bytes"))
    levels = cells.select("*", F.explode(F.sequence(F.lit(known_bits), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("name", F.expr(f"shiftright(cell, {bits} - depth)"))
    totals = levels.groupBy("depth", "name").agg(F.sum("cell_bytes").alias("shard_bytes"))
    fitting = totals.where((F.col("shard_bytes") <= max_bytes) | (F.col("depth") == bits))
    choice = levels.join(fitting, ["depth", "name"]).groupBy("cell").agg(F.min(F.struct("depth", "shard_bytes")).alias("chosen"))
    return choice.select("cell", "chosen.*")


def assign(documents: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """The documents with ``shard``, ``depth``, ``n_bytes`` and ``shard_bytes``; shards hold at most ``max_bytes`` of text.

    ``shard`` spells the bits of the shard's hash prefix. Where the whole hash cannot part the rows, as with one doc_id
    on very many rows, the shard is dealt out in pieces (``0110-3-0``). A single text beyond the limit is alone in its
    piece. Null and empty texts have no bytes and go where their hash points. Columns of those names are replaced.
    """
    documents = documents.drop("shard", "depth", "n_bytes", "shard_bytes")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    total = documents.agg(F.sum(size)).first()[0] or 0
    bits = min(math.ceil(math.log2(max(total / max_bytes, 1))) + SPARE_BITS, HASH_BITS)
    code, cell, place, share = (unused(name, documents) for name in ("code", "cell", "place", "share"))
    rows = documents.withColumns({"n_bytes": size, code: F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)})
    rows = rows.withColumn(cell, F.shiftright(code, HASH_BITS - bits))
    coarse = directory(rows.select(F.col(cell).alias("cell"), "n_bytes"), max_bytes, bits).withColumnRenamed("cell", cell)

    # Cells that no shard can take whole split on, by the rest of the hash.
    inside = rows.join(coarse.where(F.col("shard_bytes") > max_bytes).select(cell), cell, "left_semi").drop(cell)
    fine = directory(inside.select(F.col(code).alias("cell"), "n_bytes"), max_bytes, HASH_BITS, bits + 1).withColumnRenamed("cell", code)
    placed = rows.join(coarse.where(F.col("shard_bytes") <= max_bytes), cell).drop(cell).unionByName(inside.join(fine, code))
    placed = placed.withColumn("shard", F.substring(F.lpad(F.bin(code), HASH_BITS, "0"), F.lit(1), F.col("depth"))).drop(code)
    fits = placed.where(F.col("shard_bytes") <= max_bytes)

    # Deal what does not fit to enough tasks, and cut each task's share wherever half the limit is full.
    shares = F.ceil(2 * F.col("shard_bytes") / max_bytes)
    over = placed.where(F.col("shard_bytes") > max_bytes).withColumn(place, F.monotonically_increasing_id())
    over = over.withColumn(share, F.pmod(F.xxhash64(place), shares))
    before = F.sum("n_bytes").over(Window.partitionBy("shard", share).orderBy(place)) - F.col("n_bytes")
    piece = F.when(2 * F.col("n_bytes") > max_bytes, F.concat(F.lit("x"), place)).otherwise(F.floor(2 * before / max_bytes).cast("string"))
    over = over.withColumn("shard", F.concat_ws("-", "shard", share, piece))
    over = over.withColumn("shard_bytes", F.sum("n_bytes").over(Window.partitionBy("shard")))
    return fits.unionByName(over.drop(place, share)).select(*documents.columns, "shard", "depth", "n_bytes", "shard_bytes")


def unused(name: str, documents: DataFrame) -> str:
    """The name, longer by as many underscores as keep it apart from the documents' columns."""
    taken = {column.lower() for column in documents.columns}
    while name in taken:
        name += "_"
    return name


def write(documents: DataFrame, path: str, max_bytes: int = 64 << 20) -> None:
    """Write every shard as a folder ``shard=<bits>`` under a new folder ``path``."""
    assign(documents, max_bytes).repartition("shard").write.partitionBy("shard").mode("errorifexists").parquet(path)
