"""Groups of reviews by different people with nearly the same text.

Texts are compared by their sets of runs of consecutive words.  Reviews with
the same words count as one text.  Of each text, the smallest hashes of its
runs under many hash functions are taken in bands; texts that agree in a band
are probably similar.  Each is compared with the first text of the band only,
so a much copied text makes links in proportion to its copies, and never
pairs.  Links that hold are joined to groups.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.working import materialize

# Ship this module's task code by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words of a run.
RUN_WORDS = 5

#: Two texts of which 0.9 of all runs are shared agree in one of the bands with a probability above 0.9999.
BANDS, BAND_HASHES = 12, 5

#: Texts are told apart by so many bytes of their digests.
TEXT_ID_BYTES = 16

#: The least similarity of two linked texts.
SIMILAR = 0.7


def _runs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed runs of texts given as hashed words, and where each text begins; repeats are kept."""
    offsets = words.offsets.to_numpy()
    values = words.values.to_numpy().view(np.uint64)[:offsets[-1]]
    begins, runs = np.ones(len(values), bool), np.zeros(len(values), np.uint64)
    for place in range(RUN_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + np.roll(values, -place)
        if place:
            begins[offsets[1:] - place] = False  # the last words of a text begin no run
    return runs[begins], offsets - np.arange(len(offsets), dtype=offsets.dtype) * (RUN_WORDS - 1)


def _bands(words: pa.Array) -> pa.Array:
    """The band values of each text of at least ``RUN_WORDS`` hashed words."""
    values, offsets = _runs(words)
    rng = np.random.default_rng(1)
    keys = np.zeros((len(words), BANDS), np.uint64)
    for band in range(BANDS):
        keys[:, band] = band
        for _ in range(BAND_HASHES):
            factor, shift = rng.integers(0, 1 << 63, 2, np.uint64) * np.uint64(2) + np.uint64(1)
            mixed = values * factor
            mixed = (mixed ^ (mixed >> np.uint64(32))) * shift
            keys[:, band] = keys[:, band] * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(mixed, offsets[:-1])
    return pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))


def _run_sets(words: pa.Array) -> pa.Array:
    values, offsets = _runs(words)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _similar_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """``(src, dst)`` for texts that share ``SIMILAR`` of their runs with the first text of a band.

    Only texts that agree with another in a band are fetched for the comparison.
    """
    bands = texts.select("same", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("same").alias("first"), F.max("same").alias("last")).where("first <> last")
    pairs = materialize(bands.join(first.select("band", "first").hint("rebalance"), "band")
                        .where("same <> first").select("same", "first").distinct(), "copies")
    wanted = pairs.select("same").union(pairs.select("first")).distinct()
    found = materialize(rows.select("same", "text").join(wanted.hint("rebalance"), "same").dropDuplicates(["same"]), "copies")
    both = pairs.join(found, "same").join(
        found.select(F.col("same").alias("first"), F.col("text").alias("first_text")).hint("rebalance"), "first")
    run_sets = F.arrow_udf(_run_sets, "array<long>")
    compared = both.select("same", "first", *[F.array_distinct(run_sets(_hashed(F.split(text, " ")))).alias(runs)
                                              for text, runs in (("text", "runs"), ("first_text", "first_runs"))])
    shared = F.size(F.array_intersect("runs", "first_runs"))
    return compared.where(shared >= SIMILAR * (F.size("runs") + F.size("first_runs") - shared)).select(
        F.hex("same").alias("src"), F.hex("first").alias("dst"))


def copied_texts(reviews: DataFrame) -> DataFrame:
    """``(file, line_no, asin, reviewer_id, copy_group)`` for ``reviews(..., text)`` that others nearly repeat.

    Case and white space do not count; texts of fewer than ``RUN_WORDS`` words
    are left out.  A group has at least two reviewers, and chains of texts that
    share ``SIMILAR`` of their runs connect its members.
    """
    words = F.filter(F.split(F.lower("text"), r"(?U)\s+"), lambda word: word != "")
    split = reviews.select("file", "line_no", "asin", "reviewer_id", words.alias("words")).where(
        F.size("words") >= RUN_WORDS)
    text = F.array_join("words", " ")
    # the texts themselves compress well; their hashed runs do not, and are made again where texts are compared
    rows = materialize(split.select("file", "line_no", "asin", "reviewer_id", text.alias("text"),
                                    F.unhex(F.sha2(text, 256)).alias("digest"),
                                    F.arrow_udf(_bands, "array<long>")(_hashed(F.col("words"))).alias("bands"))
                       .withColumn("same", F.substring("digest", 1, TEXT_ID_BYTES)), "copies")
    texts = materialize(rows.groupBy("same").agg(
        F.any_value("digest").alias("digest"), F.any_value("bands").alias("bands"),
        F.min("reviewer_id").alias("one"), F.max("reviewer_id").alias("other")), "copies")
    groups = connected_components(_similar_texts(rows, texts))
    named = materialize(
        texts.select("same", "digest", "one", "other")
        .join(groups.select(F.unhex("vertex").alias("same"), F.unhex("component").alias("component")).hint("rebalance"),
              "same", "left")
        .withColumn("component", F.coalesce("component", "same")), "copies")
    by_people = named.groupBy("component").agg(
        F.min("one").alias("one"), F.max("other").alias("other"), F.min("digest").alias("first")).where("one <> other")
    copied = named.select("same", "component").join(
        by_people.select("component", F.lower(F.hex("first")).alias("copy_group")).hint("rebalance"), "component")
    return rows.select("file", "line_no", "asin", "reviewer_id", "same").join(
        copied.select("same", "copy_group").hint("rebalance"), "same").drop("same")
