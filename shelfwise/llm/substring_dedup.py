"""Removing word passages that an earlier document already holds.

Suffixes are split by prefix into groups that fit in memory: first by a gram
of words, and where too many share it, by the whole window.  Each group
becomes a suffix tree over its words, kept as the order of its leaves and the
depth at which neighbouring leaves part.  The internal nodes at a window's
depth or below are the passages that repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hashing import WHITE, word_bounds
from shelfwise.llm.repeats import Fragments, Units, merged, with_repeated_spans


def suffix_trees(parts: Fragments) -> tuple[np.ndarray, np.ndarray]:
    """One tree per group: its leaves in order, and the depth where each parts from the one before.

    A leaf is what follows the anchor of one fragment.
    """
    _, symbols = np.unique(parts.symbols, return_inverse=True)
    length = parts.end - parts.anchor
    columns = np.arange(int(length.max(initial=0)))
    places = np.minimum(parts.anchor[:, None] + columns, max(len(symbols) - 1, 0))
    leaves = np.where(columns < length[:, None], symbols[places], -1)
    order = np.lexsort([*leaves.T[::-1], parts.group])
    differs = (leaves[order[1:]] != leaves[order[:-1]]) | (leaves[order[1:]] < 0)
    depth = np.where(differs.any(axis=1), differs.argmax(axis=1), leaves.shape[1])
    depth[np.diff(parts.group[order]) != 0] = 0
    return order, np.concatenate([[0], depth])


def _kept_words(text: bytes, spans: list[dict] | None) -> dict:
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(data, WHITE)
    keep = np.ones(len(starts), dtype=bool)
    if spans:
        for begin, stop in zip(*merged(np.array([s["begin"] for s in spans]), np.array([s["stop"] for s in spans]))):
            keep[begin:stop] = False
    kept = b" ".join(text[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist()))
    return {"kept": kept.decode(), "n_words": len(starts), "n_removed": int(len(starts) - keep.sum())}


def _cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [_kept_words(text, found) for text, found in zip(texts.to_pylist(), spans.to_pylist())]
    return pa.array(rows, pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def remove_repeated_passages(docs: DataFrame, length: int = 50, gram: int = 20, **limits: int) -> DataFrame:
    """``(doc, n_words, kept, n_removed)`` for every row of ``docs(doc_id, text, ...)``.

    Words are runs of anything but ASCII white space.  A word goes if it lies
    in a window of ``length`` words of its document that also starts in a
    document with a smaller ``doc_id``, so the first holder keeps the passage.
    Windows are judged on the input.  ``kept`` has the remaining words, one
    blank between them; ``doc`` has the other columns as they were.  A null
    text has no words, a null id sorts first, and rows with the same id never
    remove each other's words.
    """
    found = with_repeated_spans(docs, Units(length, gram, by_words=True), suffix_trees,
                                earlier_only=True, **limits)
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    cut = F.arrow_udf(_cut_words, "kept string, n_words long, n_removed long")
    return found.select("doc", cut(text, "spans").alias("cut")).select("doc", "cut.*")
