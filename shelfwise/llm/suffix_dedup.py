"""Removing byte strings that occur more than once in a corpus.

The fragments that may hold repeats are suffix-sorted.  Prefix polynomial
hashes and a binary search give the common extension of two suffixes, so a
comparison takes a logarithmic number of steps, and a merge sort needs few of
them.  Every order is then verified on the bytes themselves; if a hash
collision broke it, the sort runs again with another multiplier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hashing import BASE, RangeHash
from shelfwise.llm.repeats import SECOND_BASE, Fragments, Units, merged, with_repeated_spans

#: Multipliers to try in turn.
_BASES = (BASE, SECOND_BASE, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


class _Suffixes:
    """Suffixes that start at the anchors, compared by hashes."""

    def __init__(self, parts: Fragments, base: int):
        self.symbols, self.start = parts.symbols, parts.anchor
        self.length = parts.end - parts.anchor
        self.hashed = RangeHash(parts.symbols, base)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes ``a`` and ``b``, by binary search."""
        one, two = self.start[a], self.start[b]
        limit = np.minimum(self.length[a], self.length[b])
        found = np.zeros(len(limit), dtype=np.int64)
        step = 1 << max(int(limit.max(initial=0)).bit_length() - 1, 0)
        while step:
            fits = np.flatnonzero(found + step <= limit)
            x, y = one[fits] + found[fits], two[fits] + found[fits]
            equal = self.hashed.raw(x, x + step) == self.hashed.raw(y, y + step)
            found[fits[equal]] += step
            step >>= 1
        return found

    def precedes(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; equal ones answer ``ties``."""
        common = self.common(a, b)
        a_ends, b_ends = common == self.length[a], common == self.length[b]
        last = len(self.symbols) - 1
        smaller = (self.symbols[np.minimum(self.start[a] + common, last)]
                   < self.symbols[np.minimum(self.start[b] + common, last)])
        return np.where(a_ends & b_ends, ties, np.where(a_ends | b_ends, a_ends, smaller))


def _merge_sort(suffixes: _Suffixes, group: np.ndarray) -> np.ndarray:
    """Items ordered by group and suffix; all runs of one level merge at once."""
    order = np.arange(len(group))
    sizes = np.bincount(group)
    group_start = (np.cumsum(sizes) - sizes)[group]
    group_size = sizes[group]
    width = 1
    while width < sizes.max(initial=0):
        place = np.flatnonzero(group_size > width)
        start, end = group_start[place], group_start[place] + group_size[place]
        run = (place - start) // width
        second = run % 2 == 1
        other = np.minimum(start + (run ^ 1) * width, end)
        low, high = other.copy(), np.minimum(other + width, end)
        item = order[place]
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            middle = (low[open_] + high[open_]) // 2
            before = suffixes.precedes(order[middle], item[open_], second[open_])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        moved = start + (run // 2) * 2 * width + (place - start) % width + (low - other)
        order[moved] = item
        width *= 2
    return order


def _is_sorted(suffixes: _Suffixes, group: np.ndarray, order: np.ndarray, common: np.ndarray) -> bool:
    """Compare the bytes of neighbours that hashes called equal, and the order after them."""
    a, b = order[:-1], order[1:]
    for low in range(0, len(a), 4096):
        one, two, length = (x[low:low + 4096] for x in (suffixes.start[a], suffixes.start[b], common[1:]))
        offset = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        if np.any(suffixes.symbols[np.repeat(one, length) + offset]
                  != suffixes.symbols[np.repeat(two, length) + offset]):
            return False
    same = group[a] == group[b]
    after = common[1:]
    goes_on = same & (after < suffixes.length[a])
    inside = goes_on & (after < suffixes.length[b])
    rising = (suffixes.symbols[(suffixes.start[a] + after)[inside]]
              < suffixes.symbols[(suffixes.start[b] + after)[inside]])
    return bool(rising.all()) and bool(inside[goes_on].all())


def hash_sorted_suffixes(parts: Fragments) -> tuple[np.ndarray, np.ndarray]:
    """The verified suffix order of each group, and the prefix shared with the item before."""
    for base in _BASES:
        suffixes = _Suffixes(parts, base)
        order = _merge_sort(suffixes, parts.group)
        common = np.zeros(len(order), dtype=np.int64)
        pair = np.flatnonzero(np.diff(parts.group[order]) == 0) + 1
        common[pair] = suffixes.common(order[pair - 1], order[pair])
        if _is_sorted(suffixes, parts.group, order, common):
            return order, common
    raise ArithmeticError("hash collisions with every multiplier")


def _cut(text: bytes, spans: list[dict]) -> dict:
    begin, stop = merged(np.array([s["begin"] for s in spans]), np.array([s["stop"] for s in spans]))
    kept = b"".join(text[a:b] for a, b in zip([0, *stop], [*begin, len(text)]))
    return {"kept": kept, "n_removed": len(text) - len(kept), "n_spans": len(begin)}


def _cut_bytes(texts: pa.Array, spans: pa.Array, whole_characters: bool = False) -> pa.Array:
    rows = [_cut(text, found) if found else {"kept": text, "n_removed": 0, "n_spans": 0}
            for text, found in zip(texts.to_pylist(), spans.to_pylist())]
    if whole_characters:
        for row in rows:
            row["kept"] = row["kept"].decode(errors="ignore").encode()
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeated_bytes(docs: DataFrame, length: int = 400, gram: int = 200, whole_characters: bool = False,
                          **limits: int) -> DataFrame:
    """``(doc, n_bytes, kept, n_removed, n_spans)`` for every row of ``docs(doc_id, text, ...)``.

    A byte goes if it lies in a string of ``length`` bytes that starts at any
    other place too, in the same document or another; strings never cross
    documents and are judged on the input.  ``kept`` holds the remaining
    bytes (with ``whole_characters``, without those of characters cut in part),
    ``n_spans`` counts the runs removed, and ``doc`` has the other columns as
    they were.  A null text counts as empty.  Rows with the same id
    are separate documents, so an exactly repeated long row loses its text in
    both places.
    """
    found = with_repeated_spans(docs, Units(length, gram, by_words=False), hash_sorted_suffixes,
                                earlier_only=False, **limits)
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    cut = F.arrow_udf(lambda texts, spans: _cut_bytes(texts, spans, whole_characters),
                      "kept binary, n_removed long, n_spans long")
    return (found.select("doc", F.octet_length(text).cast("long").alias("n_bytes"),
                         cut(text, "spans").alias("cut"))
            .select("doc", "n_bytes", "cut.*"))
