"""Cutting Arrow batches into slices whose texts fit in a few megabytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task handles at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of at most ``limit`` bytes of text.

    Memory that Arrow no longer uses goes back after each batch, because a
    worker process outlives its tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def joined(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts, each followed by a line feed (null: empty), and the offset after each."""
    texts = [text or b"" for text in column.cast(pa.binary()).to_pylist()]
    ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return b"\n".join([*texts, b""]), ends


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (the last may be smaller) that split no group.

    The batches must be ordered by ``key``.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        last = int(np.argmax(keys == keys[-1]))  # the last group may go on
        if last:
            yield table.slice(0, last)
        held, count = table.slice(last).to_batches(), table.num_rows - last
    if count:
        yield pa.Table.from_batches(held)
