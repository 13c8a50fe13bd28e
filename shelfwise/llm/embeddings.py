"""Near-duplicate vectors by collision-counting projections.

Vectors are sorted along many one-dimensional random projections.  Close
vectors lie close on most of them, so a pair is a candidate when enough of
the windows centred on one vector hold the other; the count asked for is
calibrated to the recall wanted at the cosine threshold.  Candidates are
verified exactly.  To keep the search far below all pairs, windows are only
counted within cells: a cell is one combination of sides of several
projections, and several tables of cells are used so that close pairs meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import whole_groups
from shelfwise.llm.simhash import local_roots
from shelfwise.operators.components import connected_components
from shelfwise.working import materialize

#: Vectors per cell to aim for, and at most compared with each other at once.
CELL_ROWS = 1000

#: Projections whose windows are counted.
WINDOWS = 24

#: Share of pairs at the threshold that may be missed by the cells, and by the counts.
MISSED_BY_CELLS, MISSED_BY_COUNTS = 0.01, 0.001


def cell_plan(rows: int, cosine: float) -> tuple[int, int]:
    """Sides per cell and number of tables, for the recall wanted at the threshold."""
    sides = max(1, math.ceil(math.log2(max(rows, 1) / CELL_ROWS)))
    together = (1 - math.acos(cosine) / math.pi) ** sides
    return sides, max(1, math.ceil(math.log(MISSED_BY_CELLS) / math.log(1 - together)))


def least_count(inside: float) -> int:
    """The most collisions that a pair at the threshold reaches with the recall wanted."""
    missed = 0.0
    for count in range(WINDOWS + 1):
        missed += math.comb(WINDOWS, count) * inside ** count * (1 - inside) ** (WINDOWS - count)
        if missed > MISSED_BY_COUNTS:
            return count
    return WINDOWS


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """One row per vector, zeros after the end of a shorter one."""
    values, offsets = column.flatten().to_numpy(zero_copy_only=False), np.asarray(column.offsets)
    length = np.diff(offsets)
    matrix = np.zeros((len(length), size))
    within = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], length)
    matrix[np.repeat(np.arange(len(length)), length), within] = values
    return matrix


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(size, count))


def _cells(size: int, sides: int, tables: int):
    def run(vectors: pa.Array) -> pa.Array:
        positive = _matrix(vectors, size) @ _directions(size, sides * tables, 1) > 0
        codes = positive.reshape(-1, tables, sides) @ (1 << np.arange(sides, dtype=np.int64))
        return pa.array(list(codes), pa.list_(pa.int64()))
    return run


def close_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit vectors ``left`` and ``right`` with at least this cosine."""
    directions = _directions(left.shape[1], WINDOWS, 2)
    # along a direction, two unit vectors at the threshold differ by this much on average
    width = 1.5 * math.sqrt(2 - 2 * cosine)
    needed = least_count(math.erf(1.5 / math.sqrt(2)))
    collisions = np.zeros((len(left), len(right)), np.int8)
    for along, other in zip((left @ directions).T, (right @ directions).T):
        order = np.argsort(other)
        low, high = (np.searchsorted(other[order], along + side * width) for side in (-1, 1))
        place = np.empty(len(other), np.int64)
        place[order] = np.arange(len(other))
        collisions += (place >= low[:, None]) & (place < high[:, None])
    a, b = np.nonzero(collisions >= needed)
    exact = np.concatenate([np.zeros(0, bool), *(
        np.einsum("ij,ij->i", left[a[i:i + 65536]], right[b[i:i + 65536]]) >= cosine
        for i in range(0, len(a), 65536))])
    return a[exact], b[exact]


def _cell_links(size: int, cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 1):
            task = table.column("task").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1], [True]]))
            for begin, end in zip(edges[:-1], edges[1:]):
                part = table.slice(begin, end - begin).combine_chunks()
                item, copies, second = (part.column(c).to_numpy() for c in ("item", "copies", "second"))
                number, codes = part.column("number").to_numpy(), np.stack(part.column("codes").to_numpy())
                vectors = _matrix(part.column("embedding").combine_chunks(), size)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                one, within = np.flatnonzero(~second), part.column("within")[0].as_py()
                two = one if within else np.flatnonzero(second)
                a, b = close_pairs(vectors[one], vectors[two], cosine)
                a, b = one[a], two[b]
                # a pair counts once: in one direction, and in the first table where it shares a cell
                new = (codes[a] == codes[b]).argmax(axis=1) == number[a]
                new &= (codes[a, number[a]] == codes[b, number[a]]) & ((a < b) | (not within))
                a, b = a[new], b[new]
                if not len(a):
                    continue
                links = np.bincount(a, copies[b], len(item)) + np.bincount(b, copies[a], len(item))
                root = local_roots(len(item), a, b)
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item[linked]), pa.array(item[root[linked]]),
                     pa.array(links[linked].astype(np.int64))], names=["src", "dst", "links"])
    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, ...)``.

    ``n_links`` counts the other vectors found with at least this cosine,
    ``component_id`` is the smallest id that links reach, and ``kept`` is true
    for the vector with that id.  Equal vectors are compared once, for all
    their copies.  A vector that is null, zero or empty, or holds nulls or
    non-finite numbers, links with nothing; a shorter one counts as followed
    by zeros.  Ids are unique; a null id is never kept over others.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    classes = materialize(
        rows.where("embedding is not null").groupBy("embedding")
        .agg(F.count(F.lit(1)).alias("copies"), F.coalesce(F.min("vec_id").cast("long"), F.lit(-1)).alias("item")),
        "embeddings")
    extent = classes.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("size")).first()
    sides, tables = cell_plan(extent.rows, cosine)
    size = extent["size"] or 1
    cells = (classes.withColumn("codes", F.arrow_udf(_cells(size, sides, tables), "array<long>")("embedding"))
             .select("*", F.posexplode("codes").alias("number", "cell")))
    counts = materialize(cells.groupBy("number", "cell").agg(
        F.ceil(F.count(F.lit(1)) / (2 * CELL_ROWS)).cast("int").alias("blocks")), "embeddings")
    # a large cell is compared block by block, each pair of blocks in a task of its own
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    tasks = (cells.join(counts, ["number", "cell"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("item", "copies", "embedding", "codes", "number", (F.col("own") > F.col("other")).alias("second"),
                     (F.col("own") == F.col("other")).alias("within"),
                     F.xxhash64("number", "cell", F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    found = materialize(tasks.repartition("task").sortWithinPartitions("task").mapInArrow(
        _cell_links(size, cosine), "src long, dst long, links long"), "embeddings")
    components = connected_components(found.select("src", "dst"))
    links = found.groupBy(F.col("src").alias("item")).agg(F.sum("links").alias("links"))
    labelled = materialize(
        classes.join(links, "item", "left").join(components.withColumnRenamed("vertex", "item"), "item", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "item").alias("component_id")), "embeddings")
    return (rows.join(labelled, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
