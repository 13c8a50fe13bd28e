"""Finding the windows of texts that occur more than once, across a whole corpus.

A window is a fixed number of consecutive symbols (bytes, or words) of one
document.  Documents are far too long to sort all their suffixes, so the
search narrows in steps, and each step shuffles hashes or short fragments:

1. *Anchors.*  Every window chooses its smallest-hashed gram.  Equal windows
   choose the same gram, so a repeated window always has a repeated anchor.
   There is about one anchor per third of a window.
2. *Fragments.*  Anchors that occur once are dropped.  The text around each
   other anchor, as far as its windows reach, is its fragment.  Copies of a
   fragment are counted, not shipped.
3. *Window classes.*  The fragments of one anchor meet in one task, which
   orders them by what follows and by what precedes the anchor.  ``Ordering``
   is the operator's own method.  Two windows are equal when they are
   neighbours in both orders.  An anchor with more fragments than a task
   should hold is settled by grouping its windows' digests in Spark instead.
4. The repeated ranges go back to every document that holds the fragment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import joined, text_slices, whole_groups
from shelfwise.llm.hashing import BASE, PIECE, RangeHash, WHITE, mix, words
from shelfwise.working import materialize

#: Stands for a null document id, which sorts first.
NO_ID = -(1 << 63)

#: Another multiplier, for digests of 128 bits.
SECOND_BASE = 0xC2B2AE3D27D4EB4F

#: Fragments that a task compares at once when groups are small.
GROUP_ROWS = 4000

#: Fragments of one anchor that one task may hold.
GROUP_LIMIT = 50_000

#: Per item: its place in the order of its group, and how many symbols it
#: shares with the item before it in that order.
Ordering = Callable[["Fragments"], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Units:
    """What a window counts: its length, and the length of the grams that anchor it."""

    window: int
    gram: int
    by_words: bool

    def symbols(self, blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbol values and the byte offsets where each starts and ends."""
        data = np.frombuffer(blob, dtype=np.uint8)
        if self.by_words:
            starts, ends, hashes = words(data, WHITE)
            return hashes, starts, ends
        places = np.arange(len(data) + 1)
        return data, places[:-1], places[1:]


@dataclass(frozen=True)
class Fragments:
    """Fragments of whole anchor groups, as one sequence of symbols.

    ``group`` rises with the rows.  Fragment ``i`` covers ``begin[i]`` to
    ``end[i]`` of ``symbols`` and has its anchor at ``anchor[i]``.
    """

    symbols: np.ndarray
    group: np.ndarray
    begin: np.ndarray
    anchor: np.ndarray
    end: np.ndarray

    def reversed(self) -> Fragments:
        """The same fragments read backwards, so that what precedes the anchor follows it."""
        size = len(self.symbols)
        return Fragments(self.symbols[::-1], self.group, size - self.end, size - self.anchor,
                         size - self.begin)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def find_anchors(symbols: np.ndarray, firsts: np.ndarray, lasts: np.ndarray,
                 units: Units) -> tuple[np.ndarray, ...]:
    """Anchors of all windows that lie within one document.

    ``firsts`` and ``lasts`` bound the documents in ``symbols``.  Returns, per
    anchor: document number, position, hash of its gram, hash of its fragment,
    and where the fragment begins and ends.
    """
    window, gram = units.window, units.gram
    found = []
    for low in range(0, max(len(symbols) - window + 1, 0), PIECE):
        base = max(0, low - window)
        part = symbols[base:low + PIECE + 2 * window]
        hashed = RangeHash(part)
        places = np.arange(len(part) - gram + 1)
        grams = hashed.of(places, places + gram)
        # the leftmost smallest gram: hash bits above, place below
        packed = (grams & ~np.uint64(0xFFFFFFFF)) | places.astype(np.uint64)
        chosen = _window_minima(packed, window - gram + 1)
        starts = np.arange(low - base, min(len(chosen), low - base + PIECE))
        owner = np.minimum(np.searchsorted(lasts, starts + base, side="right"), len(lasts) - 1)
        # a start before its document is at a separator
        inside = (starts + base >= firsts[owner]) & (lasts[owner] - (starts + base) >= window)
        anchor = np.unique((chosen[starts[inside]] & np.uint64(0xFFFFFFFF)).astype(np.int64))
        owner = np.searchsorted(lasts, anchor + base, side="right")
        begin = np.maximum(firsts[owner] - base, anchor - (window - gram))
        end = np.minimum(lasts[owner] - base, anchor + window)
        # the anchor's place in the fragment is part of what makes fragments equal
        context = mix(hashed.of(begin, end) + (anchor - begin).astype(np.uint64))
        found.append(np.stack([owner, anchor + base, grams[anchor].view(np.int64), context.view(np.int64),
                               begin + base, end + base]))
    if not found:
        return tuple(np.zeros((6, 0), np.int64))
    table = np.concatenate(found, axis=1)
    _, first = np.unique(table[1], return_index=True)  # neighbouring pieces may share an anchor
    return tuple(table[:, first])


#: ``at`` and ``length`` are the anchor's place in its fragment and the fragment's length in
#: symbols, ``place`` the anchor's place in its document; ``start`` and ``size`` count bytes.
ANCHORS = ("ref long, version long, key long, context long, at int, length int, place int, "
           "start int, size int")


def _anchor_rows(units: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            blob, ends = joined(part.column("text"))
            symbols, starts, stops = units.symbols(blob)
            if units.by_words:
                lasts = np.searchsorted(starts, ends)
                firsts = np.concatenate([[0], lasts[:-1]])
            else:
                lasts, firsts = ends - 1, np.concatenate([[0], ends[:-1]])
            doc, place, key, context, begin, end = find_anchors(symbols, firsts, lasts, units)
            if not len(doc):
                continue
            text_start = np.concatenate([[0], ends[:-1]])[doc]
            yield pa.RecordBatch.from_arrays([
                part.column("ref").take(pa.array(doc)), part.column("version").take(pa.array(doc)),
                pa.array(key), pa.array(context), pa.array((place - begin).astype(np.int32)),
                pa.array((end - begin).astype(np.int32)), pa.array((place - firsts[doc]).astype(np.int32)),
                pa.array((starts[begin] - text_start).astype(np.int32)),
                pa.array((stops[end - 1] - starts[begin]).astype(np.int32)),
            ], names=["ref", "version", "key", "context", "at", "length", "place", "start", "size"])
    return run


def _fragments(table: pa.Table, units: Units) -> Fragments:
    content = table.column("content").combine_chunks()
    blob, ends = joined(content)
    symbols, starts, _ = units.symbols(blob)
    if units.by_words:
        end = np.searchsorted(starts, ends)
        begin = np.concatenate([[0], end[:-1]])
    else:
        begin, end = np.concatenate([[0], ends[:-1]]), ends - 1
    keys = table.column("key").to_numpy()
    group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
    return Fragments(symbols, group, begin, begin + table.column("at").to_numpy(), end)


def _segments(order: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Per item, the number of its run in ``order``; a run starts where ``breaks`` is true."""
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(breaks)
    return number


def repeated_ranges(parts: Fragments, copies: np.ndarray, first_ref: np.ndarray, units: Units,
                    ordering: Ordering) -> Iterator[tuple[np.ndarray, ...]]:
    """Per shift of the window before the anchor, the items whose window is not alone.

    Yields ``(shift, items, first)``; ``first`` is the smallest document that
    holds the window.
    """
    after, shared_after = ordering(parts)
    before, shared_before = ordering(parts.reversed())
    left, right = parts.anchor - parts.begin, parts.end - parts.anchor
    new_after = np.concatenate([[True], np.diff(parts.group[after]) != 0])
    new_before = np.concatenate([[True], np.diff(parts.group[before]) != 0])
    for shift in range(units.window - units.gram + 1):
        items = np.flatnonzero((left >= shift) & (right >= units.window - shift))
        if not len(items):
            continue
        ahead = _segments(after, new_after | (shared_after < units.window - shift))[items]
        behind = _segments(before, new_before | (shared_before < shift))[items]
        classes = ahead * (len(left) + 1) + behind
        order = np.argsort(classes, kind="stable")
        edge = np.flatnonzero(np.concatenate([[True], np.diff(classes[order]) != 0]))
        sizes = np.diff(np.append(edge, len(order)))
        total = np.repeat(np.add.reduceat(copies[items[order]], edge), sizes)
        first = np.repeat(np.minimum.reduceat(first_ref[items[order]], edge), sizes)
        hit = total > 1
        yield shift, items[order][hit], first[hit]


RUNS = "key long, context long, low int, high int, first long"


def _merge_shifts(table: pa.Table, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Neighbouring shifts of one fragment with the same first document, as one row."""
    item = np.concatenate([x[1] for x in found])
    first = np.concatenate([x[2] for x in found])
    shift = np.repeat([x[0] for x in found], [len(x[1]) for x in found])
    order = np.lexsort([shift, item])
    item, first, shift = item[order], first[order], shift[order]
    new = np.concatenate([[True], (np.diff(item) != 0) | (np.diff(shift) != 1) | (first[1:] != first[:-1])])
    edge = np.flatnonzero(new)
    last = np.append(edge[1:], len(item)) - 1
    rows = pa.array(item[edge])
    return pa.RecordBatch.from_arrays([
        table.column("key").combine_chunks().take(rows), table.column("context").combine_chunks().take(rows),
        pa.array(shift[edge].astype(np.int32)), pa.array(shift[last].astype(np.int32)), pa.array(first[edge]),
    ], names=["key", "context", "low", "high", "first"])


def _run_rows(units: Units, ordering: Ordering):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", GROUP_ROWS):
            found = [x for x in repeated_ranges(_fragments(table, units), table.column("copies").to_numpy(),
                                                table.column("first").to_numpy(), units, ordering)
                     if len(x[1])]
            if found:
                yield _merge_shifts(table, found)
    return run


def _window_rows(units: Units):
    """Every window of the fragments as a digest of 128 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "content", 1 << 17):
            table = pa.Table.from_batches([part])
            parts = _fragments(table, units)
            one, two = RangeHash(parts.symbols, BASE), RangeHash(parts.symbols, SECOND_BASE)
            for shift in range(units.window - units.gram + 1):
                start = parts.anchor - shift
                items = np.flatnonzero((start >= parts.begin) & (start + units.window <= parts.end))
                if len(items):
                    bounds, rows = (start[items], start[items] + units.window), pa.array(items)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(c).take(rows) for c in ("key", "context", "copies", "first")]
                        + [pa.array(np.full(len(items), shift, np.int32)),
                           pa.array(one.of(*bounds).view(np.int64)), pa.array(two.of(*bounds).view(np.int64))],
                        names=["key", "context", "copies", "first", "shift", "one", "two"])
    return run


def _runs_of_large_groups(fragments: DataFrame, units: Units) -> DataFrame:
    windows = materialize(fragments.select("key", "context", "copies", "first", "at", "content").mapInArrow(
        _window_rows(units), "key long, context long, copies long, first long, shift int, one long, two long"),
        "repeats")
    classes = materialize(
        windows.groupBy("key", "shift", "one", "two")
        .agg(F.sum("copies").alias("copies"), F.min("first").alias("first")).where("copies > 1")
        .drop("copies"), "repeats")
    return (windows.drop("copies", "first").join(classes, ["key", "shift", "one", "two"])
            .select("key", "context", F.col("shift").alias("low"), F.col("shift").alias("high"), "first"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc`` (all columns but the text), ``text``, and a key that also tells repeated ids apart.

    Rows that agree in ``ref`` and ``version`` are the same document twice.
    """
    others = [docs[name] for name in docs.columns if name != "text"]
    return docs.select(F.struct(*others).alias("doc"), "text",
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("ref"),
                       F.xxhash64("text").alias("version"))


def with_repeated_spans(docs: DataFrame, units: Units, ordering: Ordering, earlier_only: bool,
                        group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``(doc, text, spans)``: every document with its repeated ranges, null where it has none.

    A span is ``(begin, stop)`` in symbols and covers one or more repeated
    windows; spans are sorted and may overlap.  With ``earlier_only``, a
    window counts only if it also occurs in a document with a smaller id.
    """
    keyed = keyed_texts(docs)
    texts = keyed.select("ref", "version", "text")
    anchors = materialize(texts.mapInArrow(_anchor_rows(units), ANCHORS), "repeats")
    repeated = materialize(anchors.groupBy("key").count().where("count > 1").select("key"), "repeats")
    shared = materialize(anchors.join(repeated, "key"), "repeats")
    fragments = materialize(
        shared.groupBy("key", "context", "at", "length", "size")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("ref", "version", "start")).alias("one")),
        "repeats")
    groups = materialize(fragments.groupBy("key").agg(F.count(F.lit(1)).alias("fragments")), "repeats")
    sized = fragments.join(groups, "key")
    shifts = (F.greatest(F.lit(0), units.window - F.col("length") + F.col("at")),
              F.least(F.col("at"), F.lit(units.window - units.gram)))
    alone = sized.where("fragments = 1").select(
        "key", "context", shifts[0].alias("low"), shifts[1].alias("high"), F.col("one.ref").alias("first"))

    def compared(which: str) -> DataFrame:
        content = F.substring(F.encode("text", "UTF-8"), F.col("start") + 1, F.col("size"))
        return (sized.where(which).select("key", "context", "at", "copies", "size", "one.*")
                .join(texts, ["ref", "version"])
                .select("key", "context", "at", "copies", F.col("ref").alias("first"), content.alias("content")))

    runs = (compared(f"fragments between 2 and {group_limit}").repartition("key")
            .sortWithinPartitions("key").mapInArrow(_run_rows(units, ordering), RUNS).unionByName(alone))
    if not groups.where(F.col("fragments") > group_limit).isEmpty():
        runs = runs.unionByName(_runs_of_large_groups(compared(f"fragments > {group_limit}"), units))
    runs = materialize(runs, "repeats")
    spans = (shared.select("ref", "version", "key", "context", "place").join(runs, ["key", "context"])
             .where(F.col("first") < F.col("ref") if earlier_only else F.lit(True))
             .select("ref", "version", (F.col("place") - F.col("high")).alias("begin"),
                     (F.col("place") - F.col("low") + units.window).alias("stop"))
             .groupBy("ref", "version").agg(F.sort_array(F.collect_set(F.struct("begin", "stop"))).alias("spans")))
    return keyed.join(spans, ["ref", "version"], "left").select("doc", "text", "spans")


def merged(begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ranges with those that overlap or touch made one."""
    reach = np.maximum.accumulate(stop)
    new = np.concatenate([[True], begin[1:] > reach[:-1]])
    return begin[new], reach[np.append(np.flatnonzero(new)[1:], len(begin)) - 1]
