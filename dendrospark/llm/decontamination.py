"""Finds and removes passages of benchmark items in training documents.

Each block of documents becomes a full-text index over those word runs that consist of
benchmark words; every window of benchmark words is looked up in it by backward search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrospark.llm.batches import Block, text_blocks
from dendrospark.llm.fm_index import FMIndex
from dendrospark.llm.shingles import word_hashes
from dendrospark.session import cut_lineage

#: ASCII other than letters and digits stands between words.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BLOCK_BYTES = 2 << 20


class Phrases(NamedTuple):
    """The distinct windows of some benchmark items."""

    words: np.ndarray  # sorted hashes of the benchmark's words; the word's number is its place plus one
    windows: np.ndarray  # a row of word numbers per window, padded with 0 on the left
    owners: np.ndarray  # (window, item) pairs, ordered by window
    items: np.ndarray


@dataclass(frozen=True)
class Benchmark:
    """Windows of ``width`` words of (item_id, text), in parts of at most ``part_words`` words; there is always a first part."""

    items: DataFrame
    width: int
    part_words: int

    def __iter__(self) -> Iterator[Phrases]:
        held, words, parts = [], 0, 0
        for item, own in self.pieces():
            if held and words + len(own) > self.part_words:
                yield windows_of(held, self.width)
                held, words, parts = [], 0, parts + 1
            held.append((item, own))
            words += len(own)
        if held or not parts:
            yield windows_of(held, self.width)

    def pieces(self) -> Iterator[tuple[int, np.ndarray]]:
        """(item_id, word hashes) of every item with words; a very long item comes in pieces that share ``width - 1`` words."""

        def run(batches):
            for batch in batches:
                for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                    found, firsts = word_hashes(block.data, block.bounds, SEPARATORS)
                    rows = [found[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
                    yield pa.RecordBatch.from_arrays([batch.column("item_id").slice(block.first, block.rows), pa.array(rows, pa.binary())], ["item_id", "words"])

        size = max(self.part_words, self.width)
        items = self.items.select(F.col("item_id").cast("long").alias("item_id"), "text")
        for row in items.mapInArrow(run, "item_id long, words binary").toLocalIterator():
            own = np.frombuffer(bytes(row.words), np.uint64)
            for first in range(0, max(len(own) - self.width + 1, min(len(own), 1)), size - self.width + 1):
                yield row.item_id, own[first : first + size]


def phrases_of(benchmark: DataFrame, width: int = 10, part_words: int = 4_000_000) -> Benchmark:
    """Windows of ``width`` words of each (item_id, text); a shorter item is one window, a null or empty one has none.

    A benchmark of more than ``part_words`` words is looked up part by part: each part travels with the tasks of one
    pass over the documents, and the passes' findings are merged.
    """
    return Benchmark(benchmark, width, part_words)


def windows_of(items: list[tuple[int, np.ndarray]], width: int) -> Phrases:
    if not items:
        return Phrases(np.zeros(0, np.uint64), np.zeros((0, width), np.int32), np.zeros((0, 2), np.int64), np.zeros(0, np.int64))
    known = np.unique(np.concatenate([own for _, own in items]))
    rows, owner = [], []
    for place, (_, own) in enumerate(items):
        numbers = np.searchsorted(known, own).astype(np.int32) + 1
        short = max(width - len(numbers), 0)
        windows = np.lib.stride_tricks.sliding_window_view(np.append(np.zeros(short, np.int32), numbers), width)
        rows.append(windows)
        owner += [place] * len(windows)
    windows, which = np.unique(np.vstack(rows), axis=0, return_inverse=True)
    owners = np.unique(np.column_stack([which.reshape(-1), owner]), axis=0)
    return Phrases(known, windows, owners, np.array([item for item, _ in items]))


def hits(block: Block, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word whether a window covers it, where each row's words begin, and the (row, item place) pairs found."""
    words, firsts = word_hashes(block.data, block.bounds, SEPARATORS)
    none = np.zeros(len(words), bool), firsts, np.zeros((0, 2), np.int64)
    if not len(words) or not len(phrases.words):
        return none
    numbers = np.minimum(np.searchsorted(phrases.words, words), len(phrases.words) - 1)
    numbers = np.where(phrases.words[numbers] == words, numbers + 1, 0)

    # Runs of benchmark words that are long enough for the shortest window, with a break after each.
    lengths = (phrases.windows > 0).sum(1)
    edge = np.zeros(len(words) + 1, bool)
    edge[firsts] = True
    edge[:-1] |= numbers == 0
    edge[1:] |= numbers == 0
    starts = np.flatnonzero(edge)
    sizes = np.diff(starts)
    kept = (numbers[starts[:-1]] > 0) & (sizes >= lengths.min())
    starts, sizes = starts[:-1][kept], sizes[kept]
    if not len(starts):
        return none
    offsets = np.cumsum(sizes + 1) - (sizes + 1)
    places = np.repeat(starts - offsets, sizes + 1) + np.arange(int((sizes + 1).sum()))
    text = numbers[np.minimum(places, len(words) - 1)]
    text[offsets + sizes] = 0

    index = FMIndex(text)
    low, high = index.search(phrases.windows)
    window = np.repeat(np.arange(len(low)), high - low)
    rows = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[window]
    begin = places[index.locate(rows)]
    change = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + lengths[window], minlength=len(words) + 1)
    row = np.searchsorted(firsts, begin, "right") - 1
    pairs = np.unique(np.column_stack([row, window]), axis=0)
    first, last = (np.searchsorted(phrases.owners[:, 0], pairs[:, 1], side) for side in ("left", "right"))
    each = np.repeat(np.arange(len(pairs)), last - first)
    owner = np.arange(len(each)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[each]
    return np.cumsum(change)[:-1] > 0, firsts, np.unique(np.column_stack([pairs[each, 0], phrases.owners[owner, 1]]), axis=0)


def last_pass(documents: DataFrame, benchmark: Benchmark):
    """Rows marked with every part of the benchmark but the last, and the pass that adds the last."""
    place = documents.columns.index("text")
    none = [F.lit(0).cast("long").alias(c) for c in ("n_words", "n_hit")] + [F.array().cast(t).alias(c) for c, t in (("spans", "array<int>"), ("item_ids", "array<long>"))]
    rows, mark = documents.select(F.struct("*").alias("document"), *none), None
    for phrases in benchmark:
        if mark:
            rows = cut_lineage(rows.mapInArrow(mark, rows.schema))
        mark = marker(phrases, place)
    return rows, mark


def marked(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """(document, n_words, n_hit, spans, item_ids): whole rows, with the first and the next free word of every hit span."""
    rows, mark = last_pass(documents, benchmark)
    return rows.mapInArrow(mark, rows.schema)


def marker(phrases: Phrases, place: int):
    """The pass that adds one part's hits to those of the parts before it."""

    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("document").flatten()[place], BLOCK_BYTES, 1 << 20):
                part = batch.slice(block.first, block.rows)
                hit, firsts, found = hits(block, phrases)
                items = np.split(phrases.items[found[:, 1]], np.searchsorted(found[:, 0], np.arange(1, block.rows)))
                earlier = part.column("spans").value_lengths().to_numpy()
                for row in np.flatnonzero(earlier):
                    for first, after in np.reshape(part.column("spans")[row].as_py(), (-1, 2)) + firsts[row]:
                        hit[first:after] = True
                    items[row] = np.union1d(items[row], part.column("item_ids")[row].as_py())
                # A span begins at a hit word that follows none in its row.
                fresh = np.zeros(len(hit) + 1, bool)
                fresh[firsts] = True
                first = np.flatnonzero(hit & (fresh[:-1] | ~np.append(False, hit[:-1])))
                after = np.flatnonzero(hit & (fresh[1:] | ~np.append(hit[1:], False))) + 1
                row = np.searchsorted(firsts, first, "right") - 1
                edges = np.column_stack([first, after]) - firsts[row][:, None]
                spans = pa.ListArray.from_arrays(pa.array(2 * np.searchsorted(first, firsts), pa.int32()), pa.array(edges.reshape(-1), pa.int32()))
                covered = np.append(0, np.cumsum(hit))[firsts]
                columns = [part.column("document"), pa.array(np.diff(firsts)), pa.array(np.diff(covered)), spans, pa.array(items, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return run


def find(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) of every document; item_ids are in no set order.

    A word is hit when it lies in an occurrence of any benchmark window. A null text has no words.
    """
    return marked(documents.select("doc_id", "text"), benchmark).select("document.doc_id", "n_words", "n_hit", F.array_distinct("item_ids").alias("item_ids"))


def remove(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """The documents with every hit span cut out of ``text``, from its first word to its last; other columns stay."""
    names = documents.columns
    place = names.index("text")
    rows, mark = last_pass(documents, benchmark)

    # Marked and cut by the same worker: a second one would hold all texts once more.
    def run(batches):
        for batch in mark(batches):
            columns = batch.column("document").flatten()
            for block in text_blocks(columns[place], BLOCK_BYTES, 1 << 20):
                part = [column.slice(block.first, block.rows) for column in columns]
                spans = batch.column("spans").slice(block.first, block.rows)
                if spans.value_lengths().to_numpy().any():
                    part[place] = cut(block, spans, part[place])
                yield pa.RecordBatch.from_arrays(part, names)

    return rows.mapInArrow(run, documents.schema)


def cut(block: Block, spans: pa.Array, texts: pa.Array) -> pa.Array:
    """The texts without the words inside their spans."""
    inside = ~SEPARATORS[block.data]
    out = texts.to_pylist()
    for row in np.flatnonzero(spans.value_lengths().to_numpy()):
        first, last = block.bounds[row], block.bounds[row + 1]
        data, word = block.data[first:last], inside[first:last]
        begins = np.flatnonzero(word & ~np.append(False, word[:-1]))
        ends = np.flatnonzero(word & ~np.append(word[1:], False)) + 1
        pieces, at = [], 0
        for start, after in np.reshape(spans[row].as_py(), (-1, 2)):
            pieces.append(data[at : begins[start]].tobytes())
            at = ends[after - 1]
        out[row] = b"".join([*pieces, data[at:].tobytes()]).decode()
    return pa.array(out, texts.type)
