"""SimHash fingerprints of word shingles, and groups of documents whose fingerprints nearly agree.

Two fingerprints with few differing bits agree in most of their bytes.  Each
fingerprint therefore joins one bucket per choice of bytes to leave out, and
any two close ones meet in a bucket.  Within buckets, the fingerprints are
stored as vertical bit planes, and carry-save counters add up many distances
at once, a plane at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import whole_groups
from shelfwise.llm.repeats import NO_ID, keyed_texts
from shelfwise.operators.components import connected_components
from shelfwise.working import materialize

_BITS = 64
_SEED = 42

#: Fingerprints whose distances are counted together.
_LANES = 4096

#: Links within a task that are kept before they are reduced to one per fingerprint.
_LINKS_HELD = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text, as a signed 64-bit number; zero when it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(word) + 1 for word in words])
    width = min(shingle, len(words))
    starts = np.concatenate([[0], stops[:-1]])[:len(words) - width + 1].tolist()
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b], _SEED)
                       for a, b in zip(starts, (stops[width - 1:] - 1).tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of ``count`` items by the links ``a`` to ``b``."""
    root = np.arange(count)
    while len(a):
        one, two = root[a], root[b]
        open_ = one != two
        a, b, one, two = a[open_], b[open_], one[open_], two[open_]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while True:
            further = root[root]
            if np.array_equal(further, root):
                break
            root = further
    return root


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """One packed row per bit position: bit ``i`` of row ``p`` is bit ``p`` of value ``i``."""
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(bits.T, axis=1)


def close_neighbours(values: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of items of one group that differ in at most ``radius`` bits.

    All items meet the item ``offset`` places further on at the same time:
    planes are compared with planes, and the counters hold one bit per pair.
    """
    last = np.searchsorted(group, group, side="right")
    reach = last - np.arange(len(group))
    counters = (radius + 1).bit_length()
    for low in range(0, len(values), _LANES):
        high = min(low + _LANES, len(values))
        own = _bit_planes(values[low:high])
        furthest = int(reach[low:high].max())
        others = [_bit_planes(values[low + shift:high + furthest + shift]) for shift in range(8)]
        for offset in range(1, furthest):
            open_ = np.packbits(reach[low:high] > offset)
            planes = others[offset % 8][:, offset // 8:offset // 8 + own.shape[1]]
            wide = planes.shape[1]  # the last items have no partner so far on
            count = np.zeros((counters, wide), dtype=np.uint8)
            far = ~open_[:wide]
            for plane in range(_BITS):
                carry = own[plane, :wide] ^ planes[plane]
                for digit in range(counters):
                    count[digit], carry = count[digit] ^ carry, count[digit] & carry
                far = far | carry
                if plane % 8 == 7:
                    over = far | _above(count, radius)
                    if (over == 0xFF).all():
                        break
            else:
                near = np.flatnonzero(np.unpackbits(~over)[:high - low]) + low
                yield near, near + offset


def _above(count: np.ndarray, radius: int) -> np.ndarray:
    """Where the vertical counters exceed ``radius``."""
    above, equal = np.zeros_like(count[0]), np.full_like(count[0], 255)
    for digit in range(len(count) - 1, -1, -1):
        if radius >> digit & 1:
            equal = equal & count[digit]
        else:
            above, equal = above | (equal & count[digit]), equal & ~count[digit]
    return above


def _bucket_links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", 1 << 16):
            bucket = table.column("bucket").to_numpy()
            same = bucket[1:] == bucket[:-1]
            shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            values = table.column("fingerprint").to_numpy()[shared]
            if not len(values):
                continue
            group = np.cumsum(np.concatenate([[0], bucket[shared][1:] != bucket[shared][:-1]]))
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            held = 0
            for one, two in close_neighbours(values.view(np.uint64), group, radius):
                a.append(one)
                b.append(two)
                held += len(one)
                if held > _LINKS_HELD:
                    root = local_roots(len(values), np.concatenate(a), np.concatenate(b))
                    a, b, held = [np.arange(len(values))], [root], 0
            root = local_roots(len(values), np.concatenate(a), np.concatenate(b))
            linked = root != np.arange(len(values))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])],
                                             names=["src", "dst"])
    return run


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``(src, dst)``: links that connect all distinct fingerprints within ``radius`` bits.

    Of eight bytes, ``radius`` are left out in every possible way, so a bucket
    holds at most ``256**radius`` different fingerprints however many
    documents there are.
    """
    masks = [sum(0xFF << 8 * byte for byte in range(8) if byte not in left_out)
             for left_out in combinations(range(8), radius)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    buckets = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                                  for i, mask in enumerate(signed)]))
    return (fingerprints.select("fingerprint", buckets.alias("bucket"))
            .repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
            .mapInArrow(_bucket_links(radius), "src long, dst long"))


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc, ref, version, fingerprint, component_id, kept)`` for every row of ``docs(doc_id, text, ...)``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit of the fingerprint is set if it is set in more than half of the
    hashes of all shingles, repeats included; a text of fewer words is one
    shingle, and one without words (or null) has fingerprint zero.  Documents
    whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links reach.  ``kept`` is true
    for that document; ``ref`` and ``version`` are the keys of ``keyed_texts``.
    """
    take = F.arrow_udf(lambda texts: pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64()),
                       "long")
    signed = materialize(keyed_texts(docs).select("doc", "ref", "version", take("text").alias("fingerprint")),
                         "simhash")
    distinct = materialize(signed.groupBy("fingerprint").agg(F.min(F.struct("ref", "version")).alias("first")),
                           "simhash")
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    labelled = materialize(
        distinct.join(components.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "simhash")
    heads = materialize(labelled.groupBy("component").agg(F.min("first").alias("head")), "simhash")
    by_fingerprint = materialize(labelled.join(heads, "component").select("fingerprint", "head"), "simhash")
    return signed.join(by_fingerprint, "fingerprint").select(
        "doc", "ref", "version", "fingerprint",
        F.when(F.col("head.ref") != NO_ID, F.col("head.ref")).alias("component_id"),
        ((F.col("ref") == F.col("head.ref")) & (F.col("version") == F.col("head.version"))).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id."""
    kept = simhash_groups(docs, shingle, radius).where("kept").select("ref", "version").distinct()
    return (keyed_texts(docs).join(kept, ["ref", "version"]).dropDuplicates(["ref", "version"])
            .select(*[F.col("text") if name == "text" else F.col("doc")[name].alias(name)
                      for name in docs.columns]))
