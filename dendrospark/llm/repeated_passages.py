"""Removes passages that a document with a smaller id already holds.

Every run of ``width`` words is a window, and its minimiser is the smallest hash among its short
word runs. Neighbouring windows mostly share it, so they travel together as one packed row to the
minimiser's bucket. Equal windows have equal minimisers and meet there; sorting a bucket's windows
shows which of them began in an earlier document. A minimiser with very many rows has several
buckets, and the first documents of each are compared once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dendrospark.llm.batches import Block, text_blocks, whole_groups
from dendrospark.llm.shingles import BYTE_CODES, SPACES, STEP, mixed, word_hashes
from dendrospark.session import cut_lineage

#: Words in the short runs that minimisers are taken from.
GRAM = 3


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, put together from runs of one, two, four, ... words."""
    whole, reach, part, size = None, 0, words, 1
    while True:
        if width & size:
            whole = part if whole is None else _beside(whole, part, reach)
            reach += size
        if 2 * size > width:
            return whole
        part = _beside(part, part, size)
        size *= 2


def _beside(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    count = max(len(right) - distance, 0)
    return mixed(left[:count] * STEP + right[distance:])


def least_of_runs(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[: max(len(values) - size, 0)], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: max(len(values) - rest, 0)], values[rest:])


def packed_windows(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per run of neighbouring windows with one minimiser: that minimiser, the row, the first window's place in it,
    and where the run begins in the last array, which holds the hashes of all windows."""
    words, firsts = word_hashes(block.data, block.bounds, SPACES, BYTE_CODES)
    ends = np.repeat(firsts[1:], np.diff(firsts))
    at = np.flatnonzero(np.arange(len(words)) + width <= ends)
    if not len(at):
        return np.zeros(0, np.uint64), at, at, np.zeros(1, np.int64), np.zeros(0, np.uint64)
    least = least_of_runs(run_hashes(words, GRAM), width - GRAM + 1)[at]
    fresh = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (least[1:] != least[:-1])]))
    row = np.searchsorted(firsts, at[fresh], "right") - 1
    return least[fresh], row, at[fresh] - firsts[row], np.append(fresh, len(at)), run_hashes(words, width)[at]


def busy_minimisers(documents: DataFrame, width: int, often: int = 4, chunk: int = 1_000_000, share: int = 1_000_000, least: int = 1_000) -> pd.DataFrame:
    """(minimiser, parts) of minimisers with too many rows for one bucket, and the number of parts to deal them to.

    These hold at least a ``share``-th of all packed rows, so there are at most ``share`` of them, and at least
    ``least`` rows. Only those found ``often`` within about ``chunk`` rows are counted; it steers the way that windows
    take, never the result.
    """

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                held.append(packed_windows(block, width)[0])
                size += len(held[-1])
                if size >= chunk:
                    yield counted(held, size)
                    held, size = [], 0
        yield counted(held, size)

    def counted(held, size):
        values, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
        kept = counts >= often
        columns = [pa.array([None, *values[kept].view(np.int64).tolist()], pa.int64()), pa.array([size, *counts[kept].tolist()], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["minimiser", "found"])

    found = documents.select("text").mapInArrow(run, "minimiser long, found long").groupBy("minimiser").agg(F.sum("found").alias("found"))
    found = cut_lineage(found.where(F.col("minimiser").isNull() | (F.col("found") >= least)))
    total = found.where("minimiser is null").agg(F.sum("found")).first()[0] or 0
    most = max(least, total // share)
    busy = found.where(F.col("minimiser").isNotNull() & (F.col("found") >= most))
    return busy.select("minimiser", (1 + F.ceil(F.col("found") / most)).alias("parts")).orderBy("minimiser").toPandas()


def packed_rows(texts: DataFrame, width: int, busy: pd.DataFrame) -> DataFrame:
    """Packed windows of (doc_id, version, text). Those of a busy minimiser are dealt to parts by doc_id; other rows have part -1."""
    known, parts = busy["minimiser"].to_numpy(np.int64), busy["parts"].to_numpy(np.int64)

    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                minimisers, row, place, begins, windows = packed_windows(block, width)
                minimisers, taken = minimisers.view(np.int64), pa.array(row + block.first)
                doc, version = (batch.column(c).take(taken) for c in ("doc_id", "version"))
                part = np.full(len(row), -1)
                if len(known):
                    at = np.minimum(np.searchsorted(known, minimisers), len(known) - 1)
                    dealt = (mixed(doc.to_numpy().view(np.uint64)) % parts[at].view(np.uint64)).astype(np.int64)
                    part = np.where(known[at] == minimisers, dealt, -1)
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(windows.view(np.int64)))
                columns = [pa.array(minimisers), pa.array(part, pa.int32()), doc, version, pa.array(place, pa.int32()), lists]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["minimiser", "part", "doc_id", "version", "place", "windows"]
    return texts.mapInArrow(run, "minimiser long, part int, doc_id long, version int, place int, windows array<long>")


def repeats_in_buckets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Word spans of windows that a smaller doc_id in the same bucket has too: (doc_id, version, start, stop, window).

    ``window`` is null there. Where a minimiser has several parts, windows that begin in no smaller doc_id of theirs
    follow with their hash, for comparison with the other parts.
    """
    for table in whole_groups(batches, ["minimiser", "part"]):
        lists = table.column("windows").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        windows = lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(table)), sizes)
        part, doc = (table.column(c).to_numpy()[row] for c in ("part", "doc_id"))
        order = np.lexsort((part, windows)) if (part >= 0).any() else np.argsort(windows)
        begins = np.flatnonzero(np.append(True, (np.diff(windows[order]) != 0) | (np.diff(part[order]) != 0)))
        first = np.minimum.reduceat(doc[order], begins)
        again = np.zeros(len(windows), bool)
        again[order] = doc[order] > np.repeat(first, np.diff(np.append(begins, len(order))))

        # Neighbouring repeated windows of a row make one span.
        hit = np.flatnonzero(again)
        joined = (np.diff(hit) == 1) & (np.diff(row[hit]) == 0)
        edge = np.ones(min(len(hit), 1), bool)
        left = np.flatnonzero(~again & (part >= 0))
        start, stop = (np.append(side, left) for side in (hit[np.append(edge, ~joined)], hit[np.append(~joined, edge)]))
        owner = row[start]
        offset = table.column("place").to_numpy()[owner] - (np.cumsum(sizes) - sizes)[owner]
        columns = [table.column(c).combine_chunks().take(pa.array(owner)) for c in ("doc_id", "version")]
        spans = [pa.array(start + offset, pa.int32()), pa.array(stop + offset + width, pa.int32())]
        names = pa.array(windows[start], mask=np.arange(len(start)) < len(start) - len(left))
        yield pa.RecordBatch.from_arrays([*columns, *spans, names], ["doc_id", "version", "start", "stop", "window"])


def repeated_spans(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, version, spans): the word spans of each text to remove; ``version`` tells texts of one doc_id apart."""
    texts = documents.where("doc_id is not null and text is not null")
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), "text")
    packed = packed_rows(texts, width, busy_minimisers(texts, width))
    packed = packed.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
    schema = "doc_id long, version int, start int, stop int, window long"
    found = cut_lineage(packed.mapInArrow(lambda batches: repeats_in_buckets(batches, width), schema))
    first = F.min("doc_id").over(Window.partitionBy("window"))  # at most one document for each part
    late = found.where("window is not null").withColumn("first", first).where("doc_id > first").drop("first")
    spans = found.where("window is null").unionByName(late)
    return cut_lineage(spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def remove_repeats(documents: DataFrame, width: int = 13) -> DataFrame:
    """The documents without passages that begin in a document with a smaller doc_id too.

    Words are what white space leaves, unchanged. A word goes if any run of ``width`` words over it also occurs in a
    document with a smaller doc_id, whatever is removed there. ``text`` becomes the kept words joined by single spaces;
    ``n_words`` and ``n_removed`` are added, or replaced. Repeats within one doc_id stay, so repeated rows do too. A
    null text stays null and has no words. A row without doc_id keeps all its words and takes none from others. Other
    columns stay as they are. Windows are compared by 64-bit hashes within their bucket.
    """
    documents = documents.drop("n_words", "n_removed")
    place = documents.columns.index("text")
    names = [*documents.columns, "n_words", "n_removed"]
    schema = documents.schema.add("n_words", "long").add("n_removed", "long")
    spans = repeated_spans(documents, width).withColumnRenamed("doc_id", "of")
    rows = documents.select(F.struct("*").alias("document"))
    same = (F.col("document.doc_id").cast("long") == F.col("of")) & (F.hash("document.text") == F.col("version"))

    def run(batches):
        for batch in batches:
            columns = batch.column("document").flatten()
            texts, words, removed = [], [], []
            for text, own in zip(columns[place].cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                found = (text or b"").split()
                words.append(len(found))
                if own:
                    found = outside(found, own)
                removed.append(words[-1] - len(found))
                texts.append(None if text is None else b" ".join(found))
            columns[place] = pa.array(texts, pa.binary()).cast(columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.int64()), pa.array(removed, pa.int64())], names)

    return rows.join(spans, same, "left").select("document", "spans").mapInArrow(run, schema)


def outside(words: list[bytes], spans: list[dict]) -> list[bytes]:
    """The words that no span covers."""
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        kept += words[at : span["start"]]
        at = max(at, span["stop"])
    return kept + words[at:]
