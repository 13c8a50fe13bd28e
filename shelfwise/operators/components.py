"""Connected components of any graph in a logarithmic number of rounds.

Randomised contraction: in each round every vertex moves to the neighbour (or
itself) with the smallest pseudo-random label.  That keeps connectivity and
removes a constant share of the vertices in expectation, whatever the shape
of the graph, so long chains need no more than a few dozen rounds.  The loop
ends when no edge is left.  Hubs are harmless: the smallest label per vertex
combines map-side, and the joins read plain tables on both sides, which lets
adaptive execution split a hot vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.working import materialize

_PRIORITY_DIGITS = 16


def _vertex(label: Column) -> Column:
    return F.substring(label, _PRIORITY_DIGITS + 1, 1 << 30)


def _label(vertex: Column, round_no: int) -> Column:
    """The vertex id behind a pseudo-random priority that changes every round."""
    priority = F.lpad(F.hex(F.xxhash64(vertex, F.lit(round_no))), _PRIORITY_DIGITS, "0")
    return F.concat(priority, vertex)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges(src, dst)``.

    ``component`` is the smallest vertex id reachable from the vertex, itself
    included.  Edges are undirected; repeated edges and loops are allowed, and
    an edge with a null end is ignored.  No edges give no rows.
    """
    kind = edges.schema["src"].dataType
    ends = edges.select(F.col("src").cast("string"), F.col("dst").cast("string")).dropna()
    current = materialize(ends.select(_label(F.col("src"), 0).alias("src"),
                                      _label(F.col("dst"), 0).alias("dst")).distinct(), "components")
    moves: list[DataFrame] = []
    while not current.isEmpty():
        round_no = len(moves) + 1
        seen_from_both = current.union(current.select("dst", "src"))
        move = materialize(
            seen_from_both.groupBy("src").agg(F.min("dst").alias("nearest"))
            .select(F.col("src").alias("node"),
                    _label(_vertex(F.least("src", "nearest")), round_no).alias("target")),
            "components")
        moves.append(move)
        current = materialize(
            current.where("src <> dst")
            .join(move.select(F.col("node").alias("src"), F.col("target").alias("a")), "src")
            .join(move.select(F.col("node").alias("dst"), F.col("target").alias("b")), "dst")
            .where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(),
            "components")
    if not moves:
        return edges.select(F.col("src").alias("vertex"), F.col("src").alias("component")).limit(0)
    roots = moves[-1]
    for move in reversed(moves[:-1]):
        later = roots.select(F.col("node").alias("target"), F.col("target").alias("root"))
        roots = (move.join(later, "target", "left")
                 .select("node", F.coalesce("root", "target").alias("target")))
    # labels of different rounds differ in their priority only
    members = materialize(roots.select(_vertex(F.col("node")).cast(kind).alias("vertex"),
                                       _vertex(F.col("target")).alias("root")), "components")
    smallest = materialize(members.groupBy("root").agg(F.min("vertex").alias("component")),
                           "components")
    return members.join(smallest, "root").select("vertex", "component")
