"""Mining hard negatives: vectors of another label that score nearly as high as a positive.

All vectors are candidates for every anchor, a block of anchors against a
shard of candidates per task.  The anchors of a block form a spanning tree
with short edges.  A candidate's score at an anchor differs from its score at
the parent by at most the length of the edge times the candidate's norm, so
the scores at the parent bound those at the child, and only candidates whose
bounds reach a wanted window of scores are scored again.

Scores are exact as long as the inner products are whole numbers below 2^53.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.working import materialize

#: Anchors of one tree, and candidates of one shard.
BLOCK, SHARD = 1024, 32768

#: Candidates that are bounded at once, so that their vectors stay in a core's cache.
_TILE = 2048


def spanning_tree(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors in an order that puts parents first, each one's parent, and the length of the edge to it.

    This is a minimum spanning tree, grown from the first anchor, its own parent.
    """
    count = len(anchors)
    near, parent = np.full(count, np.inf), np.zeros(count, np.int64)
    order, near[0] = np.empty(count, np.int64), 0
    edge = np.zeros(count)
    left = np.ones(count, dtype=bool)
    for i in range(count):
        node = int(np.where(left, near, np.inf).argmin())
        order[i], edge[node], left[node] = node, near[node], False
        far = np.linalg.norm(anchors - anchors[node], axis=1)
        closer = left & (far < near)
        near[closer], parent[closer] = far[closer], node
    return order, parent, edge


class Windows:
    """Per anchor, ranges of wanted scores, each with the best candidates found so far."""

    def __init__(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, anchors: int, best: int):
        self.low, self.high, self.best = low.astype(float), high.astype(float), best
        order = np.argsort(anchor, kind="stable")
        self.of = np.split(order, np.searchsorted(anchor[order], np.arange(1, anchors)))
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in low]

    def reached(self, anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which candidates, with scores from ``low`` to ``high``, may lie in a window of the anchor."""
        inside = np.zeros(len(low), dtype=bool)
        for window in self.of[anchor]:
            inside |= (high >= self.low[window]) & (low <= self.high[window])
        return inside

    def add(self, anchor: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best candidates of each window, and raise its lower end to the last of them."""
        for window in self.of[anchor]:
            inside = np.flatnonzero((scores >= self.low[window]) & (scores <= self.high[window]))
            if not len(inside):
                continue
            score, found = (np.concatenate(x) for x in zip(self.found[window], (scores[inside], ids[inside])))
            order = np.lexsort([found, -score])[:self.best]
            self.found[window] = score[order], found[order]
            if len(order) == self.best:
                self.low[window] = max(self.low[window], score[order[-1]])


def search(anchors: np.ndarray, accepts: Callable[[int, np.ndarray], np.ndarray], vectors: np.ndarray,
           ids: np.ndarray, windows: Windows) -> int:
    """Fill ``windows`` from the candidates; ``accepts`` tells which rows may serve an anchor.

    Returns how many scores were computed.
    """
    order, parent, edge = spanning_tree(anchors)
    norms = np.linalg.norm(vectors, axis=1)
    scored = 0
    for tile in range(0, len(vectors), _TILE):
        part, norm, number = vectors[tile:tile + _TILE], norms[tile:tile + _TILE], ids[tile:tile + _TILE]
        low, high = np.full((2, len(anchors), len(part)), -np.inf)
        high[:] = np.inf
        rows = np.arange(tile, tile + len(part))
        for node in order.tolist():
            # rounding of the norms must not narrow the bounds
            slack = edge[node] * norm * (1 + 1e-9) + 1e-6
            low[node], high[node] = low[parent[node]] - slack, high[parent[node]] + slack
            near = np.flatnonzero(windows.reached(node, low[node], high[node]))
            if not len(near):
                continue
            scores = part[near] @ anchors[node]
            low[node, near] = high[node, near] = scores
            scored += len(near)
            wanted = accepts(node, rows[near])
            windows.add(node, scores[wanted], number[near[wanted]])
    return scored


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search_task(same_label: bool, best: int):
    """Search one shard of candidates for the windows of one block of anchors."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("anchor_id", pa.int64()), ("window", pa.int64()), ("found_id", pa.int64()),
                            ("score", pa.float64())])
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        anchor_ids, first, which = np.unique(left.column("anchor_id").to_numpy(), return_index=True, return_inverse=True)
        anchors, anchor_labels = _matrix(left.column("anchor_vector"))[first], left.column("anchor_label").to_numpy()[first]
        ids, labels = right.column("vec_id").to_numpy(), right.column("label").to_numpy()
        windows = Windows(which, left.column("low").to_numpy(), left.column("high").to_numpy(), len(anchors), best)

        def accepts(anchor: int, rows: np.ndarray) -> np.ndarray:
            if same_label:
                return (labels[rows] == anchor_labels[anchor]) & (ids[rows] != anchor_ids[anchor])
            return labels[rows] != anchor_labels[anchor]

        search(anchors, accepts, _matrix(right.column("vector")), ids, windows)
        counts = [len(score) for score, _ in windows.found]
        window = np.repeat(np.arange(len(counts)), counts)
        score, found = (np.concatenate(x) for x in zip(*windows.found))
        return pa.table([left.column("anchor_id").to_numpy()[window], left.column("window").to_numpy()[window],
                         found, score], schema=schema)
    return run


def _best(wanted: DataFrame, rows: DataFrame, same_label: bool, best: int, shards: int, blocks: int) -> DataFrame:
    """``(anchor_id, window, rank, found_id, score)``: the best candidates of each wanted window."""
    def every(count: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    left = wanted.select("*", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("block"),
                         every(shards, "shard"))
    right = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                        every(blocks, "block"))
    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(
        _search_task(same_label, best), "anchor_id long, window long, found_id long, score double")
    place = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; the SQL condition
    ``is_anchor`` chooses the anchors.  Rows are scored by their inner product
    with the anchor, ties by id.  An anchor's positives are its best rows of
    the same label.  For each, the best rows of other labels follow that score
    at most as high as the positive and at least ``least_percent`` of it; a
    positive without any, such as one with a negative score, has no rows.
    Components must be whole numbers.  Rows with a null id, label or vector, an
    empty vector, or a null or non-finite component take no part.  Ids are
    unique; shorter vectors count as followed by zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.col("embedding").cast("array<double>").alias("vector"), F.expr(is_anchor).alias("anchor")))
    extent = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"),
                      F.max(F.size("vector")).alias("size")).first()
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(extent["size"] or 0) - F.size("vector")))
    rows = rows.withColumn("vector", padded)
    rows = materialize(rows, "negatives")
    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                                          F.col("vector").alias("anchor_vector"))
    rows = rows.drop("anchor")
    split = (max(1, math.ceil(extent.rows / SHARD)), max(1, math.ceil(extent.anchors / BLOCK)))
    everything = F.lit(float("inf"))
    best = materialize(_best(
        anchors.select("*", F.lit(0).cast("long").alias("window"), (-everything).alias("low"), everything.alias("high")),
        rows, True, positives, *split).select(
            "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives")
    # whole numbers, so the lowest score is exact too
    lowest = F.ceil(F.col("positive_score").cast("long") * least_percent / 100).cast("double")
    wanted = anchors.join(best.where("positive_score >= 0"), "anchor_id").select(
        "anchor_id", "anchor_label", "anchor_vector", F.col("positive_id").alias("window"), lowest.alias("low"),
        F.col("positive_score").alias("high"))
    found = _best(wanted, rows, False, negatives, *split).withColumnRenamed("window", "positive_id")
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
        F.col("positive_score").cast("long"), F.col("score").cast("long").alias("negative_score"))
