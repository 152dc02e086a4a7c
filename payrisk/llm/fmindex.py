"""FM-index over the words of one shard: find and locate phrases by backward search.

The index holds *runs* of numbered words.  A run ends with symbol 0, so no
phrase can match across two runs.  Ranks come from a wavelet tree with one
bit vector per level; positions are stored for every ``sample``-th word and
for the first word of each run, and the others are reached by stepping back
through the text.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling.

    The k-th end mark counts as its own, k-th smallest symbol, which makes all
    suffixes different and keeps equal runs in text order.
    """
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        ahead = np.zeros(len(text), np.int64)
        ahead[:-step] = rank[step:]
        key = rank * (int(rank.max()) + 1) + ahead
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if rank[order[-1]] == len(text) - 1:
            return order
        step *= 2


class FmIndex:
    def __init__(self, text: np.ndarray, symbols: int, sample: int = 16):
        """Index ``text``: word numbers from 1 to ``symbols`` - 1, each run closed by a 0."""
        order = suffix_order(text)
        self.size = len(text)
        self.levels = max(1, int(symbols - 1).bit_length())
        self.before = text[order - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << self.levels))))
        self.ones = []
        level_text = self.before
        for level in range(self.levels):
            shift = self.levels - 1 - level
            self.ones.append(np.concatenate(([0], np.cumsum((level_text >> shift) & 1))))
            level_text = level_text[np.argsort(level_text >> shift, kind="stable")]
        kept = (order % sample == 0) | (self.before == 0)
        self.sampled_rows = np.flatnonzero(kept)
        self.sampled_positions = order[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol precedes the suffixes above its row."""
        for level, ones in enumerate(self.ones):
            shift = self.levels - 1 - level
            node = self.smaller[(symbol >> (shift + 1)) << (shift + 1)]
            in_right = ones[node + row] - ones[node]
            row = np.where((symbol >> shift) & 1, in_right, row - in_right)
        return row

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with each phrase, as [first, last).

        ``phrases`` has a row for each phrase, filled up with -1 on the left.
        """
        first = np.zeros(len(phrases), np.int64)
        last = np.full(len(phrases), self.size, np.int64)
        live = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            live = live[(phrases[live, column] >= 0) & (first[live] < last[live])]
            symbol = phrases[live, column]
            first[live] = self.smaller[symbol] + self.rank(symbol, first[live])
            last[live] = self.smaller[symbol] + self.rank(symbol, last[live])
        return first, last

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows."""
        found = np.empty(len(rows), np.int64)
        open_, row, steps = np.arange(len(rows)), rows, 0
        while len(open_):
            at = np.minimum(np.searchsorted(self.sampled_rows, row), len(self.sampled_rows) - 1)
            hit = self.sampled_rows[at] == row
            found[open_[hit]] = self.sampled_positions[at[hit]] + steps
            open_, row = open_[~hit], row[~hit]
            symbol = self.before[row]
            row = self.smaller[symbol] + self.rank(symbol, row)
            steps += 1
        return found
