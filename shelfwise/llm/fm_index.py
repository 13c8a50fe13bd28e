"""A full-text index of integer symbols: Burrows-Wheeler transform, wavelet ranks, sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    Zeros separate passages.  Each counts as a symbol of its own, the earlier
    the smaller, so no comparison goes beyond a passage.
    """
    breaks = text == 0
    rank = np.where(breaks, np.cumsum(breaks), text + int(breaks.sum())).astype(np.int64)
    reach = 1
    while True:
        following = np.zeros_like(rank)
        following[:-reach] = rank[reach:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.diff(key[order]) != 0])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new)
        if len(order) < 2 or rank[order[-1]] == len(order) - 1:
            return order
        reach *= 2


class WaveletRanks:
    """Counts of any symbol before any place, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(int(symbols.max(initial=0)).bit_length(), 1)
        self.ones, self.zeros = [], []
        for level in range(self.levels - 1, -1, -1):
            bit = symbols >> level & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before its ``place``."""
        start, stop = np.zeros_like(place), place
        for ones, zeros, level in zip(self.ones, self.zeros, range(self.levels - 1, -1, -1)):
            up = (symbol >> level & 1).astype(bool)
            start, stop = (np.where(up, zeros + ones[x], x - ones[x]) for x in (start, stop))
        return stop - start


class FmIndex:
    """Finds all occurrences of many patterns in a text whose zeros separate passages."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.concatenate([[0], text, [0]]).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]  # what stands before each suffix
        self.ranks = WaveletRanks(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # every passage's first place is sampled too, so that no step leads out of a passage
        sampled = (order % sample == 0) | (self.last == 0)
        self.is_sampled = sampled
        self.sample_number = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row of ``patterns``, from its last symbol back."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.last))
        for symbol in patterns.T[::-1]:
            known = symbol < len(self.before) - 1
            symbol = np.where(known, symbol, 0)
            low = self.before[symbol] + self.ranks.rank(symbol, low)
            high = np.where(known, self.before[symbol] + self.ranks.rank(symbol, high), low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the next sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        while True:
            walking = np.flatnonzero(~self.is_sampled[rows])
            if not len(walking):
                return self.samples[self.sample_number[rows]] + steps - 1
            symbol = self.last[rows[walking]]
            rows[walking] = self.before[symbol] + self.ranks.rank(symbol, rows[walking])
            steps[walking] += 1
