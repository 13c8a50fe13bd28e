"""Finding and removing benchmark passages in training documents.

Each shard of training text gets an FM-index, which all benchmark windows
search backwards at once.  Words that cannot belong to an occurrence (their
neighbours never stand next to each other in the benchmark) stay out of it.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import joined, text_slices
from shelfwise.llm.fm_index import FmIndex
from shelfwise.llm.hashing import NOT_ALPHANUMERIC, mix, words
from shelfwise.llm.repeats import merged

#: Bytes of benchmark text that one search holds; a larger benchmark is searched in blocks.
BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class Phrases:
    """Distinct benchmark windows, as numbers into the sorted hashes of their words."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    by_length: dict[int, np.ndarray]
    owners: dict[int, list[list[str]]]


def _find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in ``sorted_values`` plus one; zero if it is not there."""
    if not len(sorted_values):
        return np.zeros(len(values), dtype=np.int64)
    place = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[place] == values, place + 1, 0)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64))


def phrases(items: list[tuple[str | None, str]], window: int) -> Phrases:
    """All windows of the items' words; an item with fewer words is one window."""
    hashed = [words(np.frombuffer(text.encode().lower(), np.uint8), NOT_ALPHANUMERIC)[2] for _, text in items]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashed]))
    owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
    pairs = [np.zeros(0, np.uint64)]
    for (item, _), hashes in zip(items, hashed):
        numbers = _find(vocabulary, hashes)
        pairs.append(_pair(numbers[:-1], numbers[1:]))
        for start in range(max(len(numbers) - window, 0) + 1 if len(numbers) else 0):
            owners[tuple(numbers[start:start + window].tolist())] |= {item} - {None}
    lengths = sorted({len(key) for key in owners})
    keys = {n: [key for key in owners if len(key) == n] for n in lengths}
    return Phrases(vocabulary, np.unique(np.concatenate(pairs)), {n: np.array(keys[n]) for n in lengths},
                   {n: [sorted(owners[key]) for key in keys[n]] for n in lengths})


def _occurrences(numbers: np.ndarray, ends: np.ndarray, wanted: Phrases) -> list[tuple[np.ndarray, int, np.ndarray]]:
    """``(places, length, phrase numbers)`` of all occurrences in a shard's word numbers."""
    shortest = min(wanted.by_length, default=0)
    if not shortest or not len(numbers):
        return []
    follows = (numbers[:-1] > 0) & (numbers[1:] > 0)
    linked = np.flatnonzero(follows)
    follows[linked] = _find(wanted.pairs, _pair(numbers[linked], numbers[linked + 1])) > 0
    follows[ends[(ends > 0) & (ends < len(numbers))] - 1] = False
    first = np.flatnonzero(np.concatenate([[True], ~follows]))
    size = np.diff(np.append(first, len(numbers)))
    useful = (size >= shortest) & (numbers[first] > 0)
    first, size = first[useful], size[useful]
    if not len(first):
        return []
    # the shard's passages with a zero after each, and where their words stood
    into = np.cumsum(size + 1) - size - 1
    offset = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    text, origin = np.zeros(int((size + 1).sum()), np.int64), np.zeros(int((size + 1).sum()), np.int64)
    text[np.repeat(into, size) + offset] = numbers[np.repeat(first, size) + offset]
    origin[np.repeat(into, size) + offset] = np.repeat(first, size) + offset
    index = FmIndex(text)
    found = []
    for length, patterns in wanted.by_length.items():
        low, high = index.search(patterns)
        count = high - low
        which = np.repeat(np.arange(len(patterns)), count)
        rows = np.repeat(low, count) + np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        found.append((origin[index.locate(rows)], length, which))
    return found


_SPAN = pa.struct([(name, pa.int32()) for name in ("begin", "stop", "first_byte", "last_byte")])
_FOUND = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))])


def _search(wanted: Phrases):
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for shard in text_slices([pa.record_batch([texts], ["text"])]):
            blob, stops = joined(shard.column("text"))
            starts, word_ends, hashes = words(np.frombuffer(blob.lower(), np.uint8), NOT_ALPHANUMERIC)
            ends = np.searchsorted(starts, stops)
            firsts, origins = np.concatenate([[0], ends[:-1]]), np.concatenate([[0], stops[:-1]])
            items: dict[int, set[str]] = defaultdict(set)
            spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for places, length, which in _occurrences(_find(wanted.vocabulary, hashes), ends, wanted):
                docs = np.searchsorted(ends, places, side="right")
                for doc, place, phrase in zip(docs.tolist(), (places - firsts[docs]).tolist(), which.tolist()):
                    items[doc].update(wanted.owners[length][phrase])
                    spans[doc].append((place, place + length))
            for doc, count in enumerate((ends - firsts).tolist()):
                ranges = []
                if doc in spans:
                    begin, stop = merged(*np.array(sorted(spans[doc])).T)
                    first_byte = starts[firsts[doc] + begin] - origins[doc]
                    last_byte = word_ends[firsts[doc] + stop - 1] - origins[doc]
                    ranges = [{"begin": a, "stop": b, "first_byte": c, "last_byte": d} for a, b, c, d in
                              zip(begin.tolist(), stop.tolist(), first_byte.tolist(), last_byte.tolist())]
                rows.append({"n_words": count, "items": sorted(items[doc]) if doc in items else [], "spans": ranges})
        return pa.array(rows, _FOUND)
    return run


def _blocks(benchmark: DataFrame) -> list[list[tuple[str | None, str]]]:
    """The benchmark's items in lists of at most ``BLOCK_BYTES`` of text (or one item)."""
    blocks: list[list[tuple[str | None, str]]] = [[]]
    held = 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    for item, text in rows.toLocalIterator():
        if held + len(text) > BLOCK_BYTES and blocks[-1]:
            blocks.append([])
            held = 0
        blocks[-1].append((item, text))
        held += len(text)
    return blocks


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = 10) -> list[Column]:
    """One column per block of the benchmark with ``n_words``, ``items`` and ``spans`` of a text.

    A span has the words from ``begin`` to before ``stop``, which are the bytes
    from ``first_byte`` to before ``last_byte``.
    """
    kind = ("n_words long, items array<string>, "
            "spans array<struct<begin: int, stop: int, first_byte: int, last_byte: int>>")
    return [F.arrow_udf(_search(phrases(block, window)), kind)(text) for block in _blocks(benchmark)]


def _hit_words(spans: Column) -> Column:
    """Words covered by spans that may overlap: each counts from where the ones before it end."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda done, span: F.struct(
            F.greatest(done.reach, span.stop).alias("reach"),
            (done.total + F.greatest(F.lit(0), span.stop - F.greatest(done.reach, span.begin))).alias("total")),
        lambda done: done.total)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs(text, ...)`` as ``(doc, text, n_words, n_hit, items, spans)``.

    Words are runs of digits, letters a to z (A-Z in lower case) and anything
    beyond ASCII.  A window is ``window`` consecutive words of one item of
    ``benchmark(item_id, text)``; an item with fewer words is one window.
    ``items`` lists the ids, as sorted strings, of items with a window in the
    document, ``spans`` the ranges of words inside any occurrence, and
    ``n_hit`` the number of those words.  ``doc`` has the other columns.  A
    null text has no words; an item without an id marks words but is not
    listed; an empty benchmark finds nothing.
    """
    others = [docs[name] for name in docs.columns if name != "text"]
    hits = benchmark_hits(F.col("text"), benchmark, window)
    found = docs.select(F.struct(*others).alias("doc"), "text", F.array(*hits).alias("hits"))
    spans = F.flatten(F.col("hits.spans"))
    return found.select("doc", "text", F.col("hits")[0]["n_words"].alias("n_words"),
                        _hit_words(spans).alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten(F.col("hits.items")))).alias("items"),
                        F.array_sort(spans).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the bytes of sorted spans; what stands between touching spans goes too."""
    data = F.encode(text, "UTF-8")
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"), F.lit(-1).alias("reach"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(data, done.at + 1, span.first_byte - done.at)
        return F.struct(F.when(span.begin > done.reach, F.concat(done.kept, between)).otherwise(done.kept).alias("kept"),
                        F.greatest(done.at, span.last_byte).alias("at"),
                        F.greatest(done.reach, span.stop).alias("reach"))
    return F.aggregate(spans, start, cut, lambda done: F.concat(
        done.kept, F.substring(data, done.at + 1, F.octet_length(data))).cast("string"))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the benchmark passages cut out of the texts; other documents stay as they are."""
    found = find_benchmark_passages(docs, benchmark, window)
    text = _without(F.col("text"), F.col("spans"))
    return found.select(*[text.alias("text") if name == "text" else F.col("doc")[name].alias(name)
                          for name in docs.columns])
