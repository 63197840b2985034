"""A full-text index of a sequence of word numbers: count and locate many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Zeros end a passage: each differs from every other, the earlier one being
    smaller, so that sorting stops at the end of a passage however often the
    passage repeats. Ranks of suffixes are doubled in length until all differ.
    """
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + n)
    order, length = np.argsort(rank, kind="stable"), 0
    while True:
        ahead = np.zeros(n, dtype=np.int64)
        if length:
            ahead[: n - length] = rank[length:] + 1
            order = np.lexsort((ahead, rank))
        first, second = rank[order], ahead[order]
        new = np.ones(n, dtype=np.int64)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        length = max(1, 2 * length)


class WaveletRanks:
    """How often a symbol occurs before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit) & 1
            zeros_before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(1 - ones, out=zeros_before[1:])
            self.levels.append((bit, zeros_before))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def _place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros_before in self.levels:
            zeros = zeros_before[at]
            at = np.where((symbol >> bit) & 1, zeros_before[-1] + at - zeros, zeros)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._place(symbol, at) - self._place(symbol, np.zeros_like(at))


class FmIndex:
    """Index over ``symbols``: word numbers from 1, with a 0 after every passage."""

    def __init__(self, symbols: np.ndarray, sample: int = 16) -> None:
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the word before each suffix
        self.ranks = WaveletRanks(self.last)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # Positions are kept for every sample-th suffix and for the start of each passage, where walking back must end.
        kept = (order % sample == 0) | (self.last == 0)
        self.kept_before = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that start with each row of ``phrases`` (all of one length)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        live = np.arange(len(phrases))
        for place in reversed(range(phrases.shape[1])):
            word = phrases[live, place]
            known = word < len(self.first) - 1
            high[live[~known]] = low[live[~known]] = 0
            live, word = live[known], word[known]
            low[live] = self.first[word] + self.ranks.rank(word, low[live])
            high[live] = self.first[word] + self.ranks.rank(word, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in ``symbols`` the suffixes of these rows start."""
        rows, found = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            at = rows[open_]
            kept = self.kept_before[at + 1] > self.kept_before[at]
            found[open_[kept]] = self.positions[self.kept_before[at[kept]]] + steps
            open_, at, steps = open_[~kept], at[~kept], steps + 1
            word = self.last[at]
            rows[open_] = self.first[word] + self.ranks.rank(word, at)
        return found
