"""Texts of an Arrow batch as plain byte arrays, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Byte values with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Block(NamedTuple):
    """Consecutive rows: their bytes, and where each row starts (one more bound than rows)."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 256) -> Iterator[Block]:
    """Blocks of at most ``max_rows`` rows and ``max_bytes`` bytes; a longer row is a block of its own.

    A null text has no bytes, like an empty one.
    """
    column = pc.fill_null(column, "")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + max_rows, len(column))
        yield Block(first, everything[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], max_bytes: int = 24 << 20) -> Iterator[pa.Table]:
    """Tables of about ``max_bytes``, or of one larger group, from batches sorted by ``keys``; no group is ever split."""
    held, size, wanted = [], 0, max_bytes
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < wanted:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        other = np.zeros(len(table), bool)
        for key in keys:
            values = table.column(key).to_numpy()
            other |= values != values[-1]
        cut = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
        held, size = rest.to_batches(), rest.nbytes
        wanted = max(max_bytes, 2 * size)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def gram_counts(block: Block, bits: int, fold_case: bool) -> np.ndarray:
    """Counts of hashed byte pairs and triples per row, ``2**bits`` columns.

    A row counts as preceded by spaces, so that texts of one byte have grams too.
    """
    columns = 1 << bits
    cur = (LOWER[block.data] if fold_case else block.data).astype(np.uint32)
    starts = block.bounds[:-1][np.diff(block.bounds) > 0]
    before = _shifted(cur, starts)
    earlier = _shifted(before, starts)
    pairs = (before << 8) | cur
    cells = np.repeat(np.arange(block.rows, dtype=np.int64) * columns, np.diff(block.bounds))
    counts = np.zeros(block.rows * columns, np.int64)
    for grams, factor in ((pairs + np.uint32(1 << 24), 0x9E3779B1), ((earlier << 16) | pairs, 0x85EBCA6B)):
        counts += np.bincount(cells + ((grams * np.uint32(factor)) >> np.uint32(32 - bits)), minlength=len(counts))
    return counts.reshape(block.rows, columns).astype(np.float32)


def _shifted(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[starts] = 32
    return out
