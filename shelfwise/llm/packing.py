"""Packing documents into training sequences of a fixed length, with as few sequences as possible.

Only documents longer than a sequence are cut.  The rest is best fit in bulk:
pieces are taken in bands of falling length, and each band meets the gaps of
the sequences so far in one sweep over both, sorted by size.  The sweep keeps
a balance: a gap adds one, a piece takes one away.  A piece at some level of
the balance fits the last gap that reached this level, which is the smallest
free gap at least as long (its successor); when many pieces want the same
gaps, the levels, that is their ranks, decide.  Then the gaps shrink, and the
next band follows.  Pieces that find no gap open new sequences, several to
one, by their rank among those left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.batches import text_slices
from shelfwise.llm.encoding import encode_byte_level
from shelfwise.working import materialize

_PIECE_FIELDS = "piece int, start long, length int, ids_crc32 long, ids array<int>"


def _pieces_of(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Text number, piece number, start and length of the pieces of texts with these many ids."""
    pieces = -(-counts // capacity)
    text = np.repeat(np.arange(len(counts)), pieces)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = (counts - (pieces - 1) * capacity)[text]
    start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
    return text, piece, start, np.where(piece == 0, first, capacity)


def _cut(definition: str, end_id: int, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, counts = encode_byte_level(definition, part.column("text"))
            ids, counts = np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1
            text, piece, start, length = _pieces_of(counts, capacity)
            offsets = np.concatenate([[0], np.cumsum(length)])
            sums = [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets.tolist())]
            columns = [part.column("doc").take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(start),
                       pa.array(length.astype(np.int32)), pa.array(sums, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=["doc", *_NAMES[:len(columns) - 1]])
    return run


_NAMES = ["piece", "start", "length", "ids_crc32", "ids"]


def cut_into_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int, with_ids: bool = True) -> DataFrame:
    """``(doc, piece, start, length, ids_crc32, ids)`` for the documents ``docs(text, ...)``.

    ``definition`` is the JSON of a byte-level tokenizer.  Each document ends
    with ``end_id``; a null text has no other id.  A document of more than
    ``capacity`` ids is cut into pieces of that length, of which the first may
    be shorter.  ``start`` counts the document's ids before the piece, and
    ``doc`` has the other columns.
    """
    others = [docs[name] for name in docs.columns if name != "text"]
    given = docs.select(F.struct(*others).alias("doc"), "text")
    fields = T._parse_datatype_string(_PIECE_FIELDS).fields
    return given.mapInArrow(_cut(definition, end_id, capacity, with_ids),
                            T.StructType([given.schema["doc"], *fields[:5 if with_ids else 4]]))


def _bands(capacity: int) -> list[tuple[int, int]]:
    """Ranges of length, longest first, whose pieces share a sequence in about equal numbers."""
    edges = [capacity // parts for parts in range(2, 9)]
    while edges[-1] > 1:
        edges.append(min(edges[-1] - 1, edges[-1] * 3 // 4))
    edges = [edge for edge in dict.fromkeys(edges) if edge > 0]
    return list(zip(edges, [*edges[1:], 0]))


def _with_balance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of a partition, and add up its gaps less its pieces so far."""
    rows, balance = 0, 0
    for batch in batches:
        step = np.where(batch.column("item").is_null().to_numpy(zero_copy_only=False), 1, -1)
        reached = balance + np.cumsum(step)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.arange(rows, rows + len(step))), pa.array(reached)],
                                         names=[*batch.schema.names, "place", "balance"])
        if len(step):
            rows, balance = rows + len(step), int(reached[-1])


def _sweep(gaps: DataFrame, pieces: DataFrame, longest: int, capacity: int, first_sequence: int) -> DataFrame:
    """Match ``pieces(item, length)`` to ``gaps(sequence, room)``.

    Returns one row per slot of a gap and per piece.  ``taken`` is what the row
    takes from the ``room`` of its ``sequence``; ``item`` is set for pieces only.
    """
    # a wide gap takes several pieces at once
    slots = F.greatest(F.lit(1), F.floor(F.col("room") / longest).cast("int"))
    none = F.lit(None)
    free = gaps.select("sequence", "room", none.cast("long").alias("item"), none.cast("int").alias("length"),
                       F.floor(F.col("room") / slots).cast("int").alias("size"),
                       F.explode(F.sequence(F.lit(1), slots)).alias("slot"))
    wanted = pieces.select(none.cast("long").alias("sequence"), none.cast("int").alias("room"), "item", "length",
                           F.col("length").alias("size"), F.lit(0).alias("slot"))
    # the ids spread a length that very many pieces have over the partitions
    order = [F.desc("size"), F.asc_nulls_first("item"), F.asc("sequence"), F.asc("slot")]
    events = (free.unionByName(wanted).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()))
    swept = materialize(events.mapInArrow(
        _with_balance, T.StructType([*events.schema.fields, T.StructField("place", T.LongType()),
                                     T.StructField("balance", T.LongType())])), "packing")
    # one row per partition
    totals = swept.groupBy("part").agg(F.sum(F.when(F.col("item").isNull(), 1).otherwise(-1)).alias("change"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    is_piece = F.col("item").isNotNull()
    level = F.col("before") + F.col("balance") + is_piece.cast("int")
    # gaps and pieces take turns at a level, so it has two rows per length at most
    turns = Window.partitionBy("level").orderBy("part", "place")
    matched = swept.join(F.broadcast(before), "part").withColumn("level", level).select(
        "item", "length", "sequence", "room", "level", F.lag("sequence").over(turns).alias("gap"),
        F.lead("length").over(turns).alias("next"))
    # the balance falls to a new low with each piece that finds no gap
    opened = first_sequence - F.floor(-F.col("level") / (capacity // longest)).cast("long")
    new = is_piece & F.col("gap").isNull()
    return materialize(matched.select(
        "item", F.when(~is_piece, F.col("sequence")).when(new, opened).otherwise(F.col("gap")).alias("sequence"),
        F.when(new, F.lit(capacity)).otherwise(F.col("room")).alias("room"),
        F.when(is_piece, F.col("length")).otherwise(F.coalesce("next", F.lit(0))).alias("taken")), "packing")


def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """``(item, sequence_id)`` for ``items(item, length)``, no sequence longer than ``capacity``.

    Items are distinct and not negative; lengths are between 1 and ``capacity``.
    """
    sizes = items.groupBy("length").agg(F.count(F.lit(1)).alias("items")).collect()  # a row per length
    alone = items.where(F.col("length") > capacity // 2)
    placed = alone.select("item", F.col("item").alias("sequence_id"))
    gaps = alone.select(F.col("item").alias("sequence"), (capacity - F.col("length")).alias("room")).where("room > 0")
    first_sequence = -1
    for longest, below in _bands(capacity):
        count = sum(row["items"] for row in sizes if below < row["length"] <= longest)
        if not count:
            continue
        band = items.where((F.col("length") > below) & (F.col("length") <= longest))
        swept = _sweep(gaps, band, longest, capacity, first_sequence)
        placed = placed.unionByName(swept.where("item is not null").select("item", F.col("sequence").alias("sequence_id")))
        gaps = (swept.where("room is not null").groupBy("sequence")
                .agg((F.max("room") - F.sum("taken")).cast("int").alias("room")).where("room > 0"))
        first_sequence -= count
    return placed


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(length, ...)``: where each lies, without gaps from 0."""
    stored = materialize(pieces.withColumn("item", F.monotonically_increasing_id()), "packing")
    placed = best_fit(stored.select("item", "length"), capacity)
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "item")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (stored.join(placed, "item")
            .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long")).drop("item"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the ids of the pieces of each sequence in a row."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))
