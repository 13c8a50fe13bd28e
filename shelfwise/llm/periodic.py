"""Finding and collapsing runs of words that repeat with a fixed period.

Every maximal run of period ``q`` ends with a square, ``q`` words that stand
there twice, which the next word breaks.  Such branching squares show in an
enhanced suffix array of the words: the suffixes that share exactly ``q``
words form an interval, and a square starts at ``i`` when ``i`` and ``i + q``
lie in different children of it.  The larger of two children need not be
searched, since its members are found from the others by ``i - q``; so the
work is ``n log n``, and intervals are plain ranges of ranks, without a tree.
The square is then rotated to the left as far as it stays one, which gives the
run.  Squares of several periods end in the same run; the smallest counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.batches import joined, text_slices
from shelfwise.llm.hashing import WHITE, mix, words


class SuffixArray:
    """The suffixes of texts of words, where no text shares a word with another.

    Text ``k`` is followed by a mark of its own, so no common prefix leaves it.
    """

    def __init__(self, symbols: np.ndarray, text: np.ndarray, texts: int):
        size = len(symbols)
        place = np.concatenate([np.arange(size) + text, np.searchsorted(text, np.arange(texts), side="right")
                                + np.arange(texts)])
        # a word is another one in each text
        own = mix(symbols + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        by_word = np.argsort(own)
        self.order = place[np.concatenate([by_word, np.arange(size, size + texts)])]
        new = np.ones(size + texts, dtype=bool)
        new[1:size] = own[by_word[1:]] != own[by_word[:-1]]
        #: ranks by the first 1, 2, 4, ... words; equal ones have the rank of the first of them
        self.levels = [self._ranks(np.zeros(size + texts, np.int64), np.arange(size + texts), new)]
        self._refine(new)
        self.rank = self.levels[-1]
        self.shared = np.append(self._shared_with_previous(), 0)

    def _ranks(self, known: np.ndarray, at: np.ndarray, new: np.ndarray) -> np.ndarray:
        known[self.order[at]] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        return known

    def _refine(self, new: np.ndarray) -> None:
        """Order the suffixes by twice as many words, until all differ."""
        at = np.arange(len(new))
        while True:
            open_ = ~(new & np.append(new[1:], True))
            at = at[open_]
            if not len(at):
                return
            ranks = self.levels[-1]
            suffix = self.order[at]
            key = ranks[suffix] * len(ranks) + ranks[suffix + (1 << len(self.levels) - 1)]
            sorted_ = np.argsort(key)
            self.order[at] = suffix[sorted_]
            new = np.diff(key[sorted_], prepend=-1) != 0
            self.levels.append(self._ranks(ranks.copy(), at, new))

    def _shared_with_previous(self) -> np.ndarray:
        """How many words each suffix shares with the one before it in the order."""
        shared = np.zeros(len(self.order), np.int64)
        at = np.flatnonzero(np.diff(self.levels[0][self.order]) == 0) + 1
        shared[at] = self.common(self.order[at - 1], self.order[at])
        return shared

    def common(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on, or right before them."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            step = 1 << level
            if backwards:
                fits = np.flatnonzero(np.minimum(a, b) - found >= step)
                equal = fits[self.levels[level][a[fits] - found[fits] - step]
                             == self.levels[level][b[fits] - found[fits] - step]]
            else:
                equal = np.flatnonzero(self.levels[level][a + found] == self.levels[level][b + found])
            found[equal] += step
        return found


def _reach(values: np.ndarray, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far ``values`` stay at ``least`` or more, before and after each place ``at``."""
    minima = [values]
    while len(minima[-1]) > 1 << len(minima) - 1 and minima[-1].any():
        last, span = minima[-1], 1 << len(minima) - 1
        minima.append(np.minimum(last[:-span], last[span:]))
    low, high = at.copy(), at + 1
    for level in range(len(minima) - 1, -1, -1):
        step, lows = 1 << level, minima[level]
        fits = np.flatnonzero(low >= step)
        low[fits[lows[low[fits] - step] >= least[fits]]] -= step
        fits = np.flatnonzero(high < len(lows))
        high[fits[lows[high[fits]] >= least[fits]]] += step
    return low - 1, high


def _branching_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the word after it breaks."""
    shared = suffixes.shared
    cut = np.flatnonzero(shared)
    depth = shared[cut]
    first, last = _reach(shared, cut, depth)           # the interval is first to last - 1
    child, beyond = _reach(shared, cut, depth + 1)     # the child before the cut, and the next cut
    final = beyond == last
    low, high = np.concatenate([child, cut[final]]), np.concatenate([cut, last[final]])
    first, last, depth = (np.concatenate([x, x[final]]) for x in (first, last, depth))
    # all children of an interval but the largest
    by_size = np.lexsort([high - low, last, first])
    largest = np.append((np.diff(first[by_size]) != 0) | (np.diff(last[by_size]) != 0), True)[:len(by_size)]
    small = by_size[~largest]
    count = (high - low)[small]
    which = np.repeat(small, count)
    member = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
    start, half = suffixes.order[member], depth[which]
    found = []
    for other in (start + half, start - half):
        inside = np.flatnonzero(other >= 0)
        rank, of = suffixes.rank[other[inside]], which[inside]
        square = (rank >= first[of]) & (rank < last[of]) & ((rank < low[of]) | (rank >= high[of]))
        found.append((np.minimum(start, other)[inside[square]], half[inside[square]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(symbols: np.ndarray, text: np.ndarray, texts: int, shortest: int) -> tuple[np.ndarray, ...]:
    """Text, start, length and period of all maximal runs, by text, start and period.

    ``symbols`` are the words of all texts and ``text`` the rising number of
    each word's text.  A run has at least ``shortest`` words and two periods.
    """
    if not len(symbols):
        return tuple(np.zeros((4, 0), np.int64))
    suffixes = SuffixArray(symbols, text, texts)
    start, period = _branching_squares(suffixes)
    stop = start + 2 * period
    start = start - suffixes.common(start, start + period, backwards=True)
    order = np.lexsort([period, stop, start])
    start, stop, period = start[order], stop[order], period[order]
    keep = np.append(True, (np.diff(start) != 0) | (np.diff(stop) != 0))[:len(start)] & (stop - start >= shortest)
    start, stop, period = start[keep], stop[keep], period[keep]
    # places count a mark after each text
    marks = np.searchsorted(text, np.arange(texts), side="right") + np.arange(texts)
    of = np.searchsorted(marks, start)
    start_in_text = start - np.concatenate([[0], marks + 1])[of]
    order = np.lexsort([period, start_in_text, of])
    return of[order], start_in_text[order], (stop - start)[order], period[order]


def _kept_text(text: bytes, runs: np.ndarray) -> bytes:
    """The words outside of repetitions, joined by one blank."""
    found = text.split()
    if not runs.size:
        return b" ".join(found)
    change = np.zeros(len(found) + 1, np.int64)
    start, length, period = runs
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return b" ".join([found[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _collapse(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            blob, ends = joined(part.column("text"))
            starts, _, hashes = words(np.frombuffer(blob, np.uint8), WHITE)
            owner = np.searchsorted(ends, starts, side="right")
            of, *runs = find_runs(hashes, owner, len(ends), shortest)
            offsets = np.searchsorted(of, np.arange(len(ends) + 1))
            runs = np.array(runs)
            kept = [_kept_text(blob[a:b - 1], runs[:, low:high]) for a, b, low, high in zip(
                [0, *ends[:-1].tolist()], ends.tolist(), offsets[:-1].tolist(), offsets[1:].tolist())]
            fields = pa.StructArray.from_arrays([pa.array(x) for x in runs], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                part.column("doc"), pa.array(np.bincount(owner, minlength=len(ends))),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields), pa.array(kept, pa.binary()).cast(pa.string()),
            ], names=["doc", "n_words", "runs", "kept"])
    return run


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``(doc, n_words, runs, kept)`` for every row of ``docs(text, ...)``.

    Words are runs of anything but ASCII white space.  ``runs`` lists, by start
    and period, every stretch of at least ``shortest`` words that repeats its
    first ``period`` words at least once more and that no neighbouring word
    continues: ``(start, length, period)``, in words.  ``kept`` has the words
    that no run repeats, one blank between them.  A null or empty text has no
    words.  ``doc`` has the other columns; rows are handled one by one.
    """
    others = [docs[name] for name in docs.columns if name != "text"]
    given = docs.select(F.struct(*others).alias("doc"), "text")
    schema = T._parse_datatype_string(
        "n_words long, runs array<struct<start: long, length: long, period: long>>, kept string")
    return given.mapInArrow(_collapse(shortest), T.StructType([given.schema["doc"], *schema.fields]))
