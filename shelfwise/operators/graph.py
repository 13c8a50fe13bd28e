"""The related-products graph: edge table, degree counts, clusters, PageRank.

PageRank runs one DataFrame step per round and cuts the lineage every round
with a reliable ``checkpoint()`` into the session's checkpoint folder, so
plans stay small and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.working import kept_partitioning, materialize


def related_edges(chosen: DataFrame) -> DataFrame:
    """(asin, position, kind, neighbour) from ``chosen_related`` rows."""
    exploded = chosen.select("asin", "bought_len", F.posexplode("related").alias("_pos", "neighbour"))
    kind = F.when(F.col("_pos") < F.col("bought_len"), F.lit("also_bought")).otherwise(F.lit("also_viewed"))
    return exploded.select("asin", (F.col("_pos") + 1).cast("int").alias("position"),
                           kind.alias("kind"), "neighbour")


def listed_counts(related: DataFrame) -> DataFrame:
    """(asin, owner, occurrences): how often ``owner``'s list names ``asin``."""
    return (related.select(F.col("asin").alias("owner"), F.explode("related").alias("asin"))
            .groupBy("asin", "owner").agg(F.count(F.lit(1)).alias("occurrences")))


def in_degree(related: DataFrame) -> DataFrame:
    """(asin, referrers, occurrences) for every listed id.

    Grouping first by (id, owner) and then by id keeps both stages combinable
    map-side, so an id listed by a large share of products is no hot group.
    """
    return listed_counts(related).groupBy("asin").agg(
        F.count(F.lit(1)).alias("referrers"), F.sum("occurrences").alias("occurrences"))


def reciprocal_pairs(related: DataFrame) -> DataFrame:
    """(a, b, a_to_b, b_to_a) for distinct ids a < b that list each other.

    An equi-join of the edge counts with their reversal on the (a, b) pair;
    no pairs are formed beyond actual edges.
    """
    edges = listed_counts(related).where(F.col("asin") != F.col("owner"))
    forward = edges.select(F.col("owner").alias("a"), F.col("asin").alias("b"),
                           F.col("occurrences").alias("a_to_b")).where(F.col("a") < F.col("b"))
    backward = edges.select(F.col("asin").alias("a"), F.col("owner").alias("b"),
                            F.col("occurrences").alias("b_to_a")).where(F.col("a") < F.col("b"))
    return forward.join(backward, ["a", "b"], "inner").select("a", "b", "a_to_b", "b_to_a")


def vertices(related: DataFrame) -> DataFrame:
    """Every product with a list and every listed id."""
    return (related.select("asin")
            .unionByName(related.select(F.explode("related").alias("asin"))).distinct())


def related_components(related: DataFrame) -> DataFrame:
    """(asin, component, size): component is the smallest id connected to it."""
    own = related.select(F.col("asin").alias("src"), F.col("asin").alias("dst"))
    edges = own.unionByName(related.select(F.col("asin").alias("src"), F.explode("related").alias("dst")))
    found = materialize(connected_components(edges), "components")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size")).hint("rebalance")
    return found.join(sizes, "component").select(F.col("vertex").alias("asin"), "component", "size")


def pagerank(related: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """(asin, rank): stationary PageRank of the directed related graph.

    Edges go to each distinct other id in a list.  Rank held by vertices
    without out-edges is spread evenly.  Power iteration stops when no rank
    moves by more than ``tolerance`` relative to its value.  Each round shrinks
    the remaining error by ``damping``, so the loop ends on any graph, within
    ``tolerance * damping / (1 - damping)`` of the true ranks.

    Edges and ranks are dealt by vertex once and stay where they are, so a
    round moves only the rank that each partition passes on to each vertex.
    """
    related = materialize(related, "pagerank")
    names = materialize(vertices(related).select("asin", F.monotonically_increasing_id().alias("id")), "pagerank")
    n = names.count()
    if n == 0:
        return names.select("asin", F.lit(0.0).alias("rank"))
    links = materialize(
        related.select("asin", F.explode("related").alias("other")).where("asin <> other").distinct()
        .join(names.select("asin", F.col("id").alias("src")), "asin")
        .join(names.select(F.col("asin").alias("other"), F.col("id").alias("dst")), "other").select("src", "dst"), "pagerank")
    with kept_partitioning(related.sparkSession):
        ranks = _stationary(names.select("id"), links, n, damping, tolerance)
    return names.join(ranks.hint("rebalance"), "id").select("asin", "rank")


def _stationary(nodes: DataFrame, links: DataFrame, n: int, damping: float, tolerance: float) -> DataFrame:
    """``(id, rank)`` of the ``n`` nodes after the last round over ``links(src, dst)``."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = links.repartition(parts, "src").sortWithinPartitions("src").checkpoint()
    out_degree = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    ranks = (nodes.join(out_degree, "id", "left").select("id", "deg", F.lit(1.0 / n).alias("rank"))
             .repartition(parts, "id").sortWithinPartitions("id").checkpoint())
    base = (1.0 - damping) / n
    while True:
        d_total = ranks.where("deg is null").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        contrib = (edges.join(ranks.select(F.col("id").alias("src"), (F.col("rank") / F.col("deg")).alias("share")), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("c")))
        new_rank = F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(d_total / n))
        updated = (ranks.join(contrib, "id", "left")
                   .select("id", "deg", new_rank.alias("rank"), F.col("rank").alias("_prev"))).checkpoint()
        worst = updated.agg(F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank"))).first()[0]
        ranks = updated.drop("_prev")
        if worst < tolerance:
            return ranks
