"""Full-text index of a number sequence: counts and places of many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length; a prefix comes first."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width, order = 1, np.argsort(rank, kind="stable")
    while True:
        behind = np.zeros(len(rank), np.int64)
        behind[: max(len(rank) - width, 0)] = rank[width:] + 1
        key = rank * (len(rank) + 1) + behind
        order = np.argsort(key, kind="stable")
        fresh = np.append(False, np.diff(key[order]) != 0)
        rank[order] = np.cumsum(fresh)
        if rank[order[-1]] == len(rank) - 1:
            return order
        width *= 2


class FMIndex:
    """Burrows-Wheeler transform in a wavelet tree, with every ``sample``-th text position kept.

    Symbols are numbers from 1 on; 0 marks breaks in the text and may not occur in patterns.
    """

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.append(text.astype(np.int64) + 1, 0)  # an end mark that is smaller than all symbols
        order = suffix_order(text)
        column = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            before = np.append(0, np.cumsum(ones)).astype(np.int32)
            self.levels.append((bit, before, len(column) - int(before[-1])))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self.sampled = np.where(order % sample == 0, order, -1)

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its row of the transform."""
        start = np.zeros_like(rows)
        for bit, before, zeros in self.levels:
            one = ((symbols >> bit) & 1).astype(bool)
            rows, start = (np.where(one, zeros + before[at], at - before[at]) for at in (rows, start))
        return rows - start

    def symbol(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros_like(rows)
        for bit, before, zeros in self.levels:
            one = before[rows + 1] - before[rows]
            found |= one.astype(np.int64) << bit
            rows = np.where(one == 1, zeros + before[rows], rows - before[rows])
        return found

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one row of the suffixes that start with each pattern, read from its end.

        ``patterns`` has a row for each pattern, padded with 0 on the left.
        """
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.first[-1])
        for column in patterns.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            symbols = column[live].astype(np.int64) + 1
            known = symbols < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            low[live], high[live] = (self.first[symbols] + self.rank(symbols, at[live]) for at in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back through the text until one is sampled."""
        rows, steps, place = rows.copy(), 0, np.full(len(rows), -1)
        left = np.arange(len(rows))
        while len(left):
            known = self.sampled[rows[left]]
            place[left[known >= 0]] = known[known >= 0] + steps
            left = left[known < 0]
            symbols = self.symbol(rows[left])
            rows[left] = self.first[symbols] + self.rank(symbols, rows[left])
            steps += 1
        return place
