"""Sets of hashed word shingles, computed from the bytes of whole texts."""

from __future__ import annotations

import numpy as np

from dendrospark.llm.batches import LOWER, Block

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
#: Codes under which A-Z and a-z are the same.
FOLDED_CODES = BYTE_CODES[LOWER]
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray, codes: np.ndarray = FOLDED_CODES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, by default with A-Z lower-cased, and how many words stand before each row's first one."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = bounds[:-1][np.diff(bounds) > 0]
    begins[row_starts] = inside[row_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), STEP, np.uint64))
    values = np.where(inside[starts[0] :], codes[data[starts[0] :]] * powers[place], np.uint64(0))
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, bounds)


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its shingles of ``width`` words.

    A row with fewer words has its whole word sequence as the only shingle; one without words has none.
    """
    words, firsts = word_hashes(block.data, block.bounds, SPACES)
    places = max(len(words) - width + 1, 0)
    runs = np.zeros(places, np.uint64)
    for i in range(width):
        runs = mixed(runs + words[i : i + places] + np.uint64(i + 1))
    sets = []
    for first, last in zip(firsts[:-1], firsts[1:]):
        if last - first >= width:
            sets.append(np.unique(runs[first : last - width + 1]))
        elif last > first:
            whole = np.full(1, last - first, np.uint64)
            for place in range(first, last):
                whole = mixed(whole * STEP + words[place : place + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
