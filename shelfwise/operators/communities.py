"""Groups of products that belong together, by the modularity of the graph of links.

Every product starts as a group of its own.  In each round, groups join their
closest neighbour, many at a time, until no merge of two groups gains anything.
The gain is the number of links between two groups, less the number that their
link counts let expect by chance; the closeness is the one divided by the other.
A popular product that is linked with everything is close to nothing, so it
joins a group last and holds none together.

Merging adds gains: what a group gains from two others together is the sum of
both.  So the order in which a group takes others in does not matter, only how
much it holds by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.graph import vertices
from shelfwise.working import materialize

#: Gains up to this many links are rounding errors.
NOTHING = 1e-9

#: A group lets others in that are at least this close, as a share of its own closest neighbour.
CLOSE_ENOUGH = 0.5

#: Groups that want to join one other are let in by halves, quarters and so on, down to one in 2 ** SHARES.
SHARES = 20

#: The products follow their groups' moves of this many rounds at once.
JOINED_ROUNDS = 8


def _links(related: DataFrame) -> DataFrame:
    """``(a, b)``, a before b, for each two different ids of which one lists the other."""
    listed = related.select("asin", F.explode("related").alias("other")).where("asin <> other")
    return materialize(listed.select(F.least("asin", "other").alias("a"), F.greatest("asin", "other").alias("b")).distinct(),
                       "communities")


def _share(group: Column, round_no: int) -> Column:
    """0 for half of all groups, 1 for a quarter, and so on."""
    drawn = F.pmod(F.xxhash64(group, F.lit(round_no), F.lit("share")), F.lit(1 << SHARES)) + 1
    return F.floor(SHARES - F.log2(drawn)).cast("int")


def _moves(pairs: DataFrame, ends: int, round_no: int) -> DataFrame | None:
    """``(node, target)`` and the ends of both for groups that join another in this round.

    None when no merge gains anything.
    """
    def luck(group: str) -> Column:
        return F.xxhash64(F.col(group), F.lit(round_no))

    def seen_from(one: str, other: str) -> Column:
        return F.struct(F.col(one).alias("node"), F.col(f"{one}_ends").alias("node_ends"),
                        F.col(other).alias("target"), F.col(f"{other}_ends").alias("target_ends"))

    # both sides of a pair see the same closeness and tie-break, so the closest pair of all is closest for both
    by_chance = F.col("a_ends") * F.col("b_ends")
    gaining = pairs.where(F.col("links") - by_chance / F.lit(ends) > NOTHING).select(
        (F.col("links") / by_chance).alias("closeness"), F.xxhash64("a", "b", F.lit(round_no)).alias("tie"), "links",
        F.explode(F.array(seen_from("a", "b"), seen_from("b", "a"))).alias("_side"))
    closest = materialize(
        gaining.select("_side.*", "closeness", "tie", "links").groupBy("node", "node_ends")
        .agg(F.max(F.struct("closeness", "tie", "target", "links", "target_ends")).alias("best"))
        .select("node", "node_ends", "best.target", "best.closeness", "best.links", "best.target_ends"), "communities")
    if closest.isEmpty():
        return None
    stays = luck("node") > luck("target")
    hosts = closest.where(stays).select(F.col("node").alias("target"), F.col("closeness").alias("to_closest"))
    asking = (closest.where(~stays).join(hosts.hint("rebalance"), "target")
              .where(F.col("closeness") >= CLOSE_ENOUGH * F.col("to_closest"))
              .withColumn("share", _share(F.col("node"), round_no)))
    # at most SHARES + 1 rows a target
    smaller_first = Window.partitionBy("target").orderBy(F.desc("share"))
    held = asking.groupBy("target", "share").agg(F.sum("node_ends").alias("joining")).withColumn(
        "joining", F.sum("joining").over(smaller_first))
    by_then = F.col("target_ends") + F.col("joining") - F.col("node_ends")
    return materialize(
        asking.join(held.hint("rebalance"), ["target", "share"])
        .where(F.col("links") - F.col("node_ends") * by_then / F.lit(ends) > NOTHING)
        .select("node", "node_ends", "target", "target_ends"), "communities")


def _changes(moves: DataFrame) -> DataFrame:
    """``(node, to, to_ends)``: the group that each moving group and each of their hosts belongs to afterwards."""
    hosts = moves.groupBy(F.col("target").alias("to"), "target_ends").agg(F.sum("node_ends").alias("joined")).select(
        "to", (F.col("target_ends") + F.col("joined")).alias("to_ends"))
    joined = moves.select("node", F.col("target").alias("to")).join(hosts.hint("rebalance"), "to")
    return materialize(joined.select("node", "to", "to_ends").union(hosts.select("to", "to", "to_ends")), "communities")


def _merged(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """The linked pairs of groups after the changes, each once."""
    for side in ("a", "b"):
        after = changes.select(F.col("node").alias(side), F.col("to").alias("_to"), F.col("to_ends").alias("_ends"))
        pairs = (pairs.join(after.hint("rebalance"), side, "left")
                 .withColumns({side: F.coalesce("_to", side), f"{side}_ends": F.coalesce("_ends", f"{side}_ends")})
                 .drop("_to", "_ends"))
    in_order = F.col("a") < F.col("b")
    columns = {"a": "b", "a_ends": "b_ends", "b": "a", "b_ends": "a_ends"}
    return materialize(
        pairs.where("a <> b")
        .select(*[F.when(in_order, F.col(name)).otherwise(F.col(other)).alias(name) for name, other in columns.items()], "links")
        .groupBy(*columns).agg(F.sum("links").alias("links")), "communities")


def product_communities(related: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(asin, community, size)`` of every product and listed id, and one row ``(communities, quality)``.

    ``community`` is one of its members; those of a community are connected
    within it, and a product without links is alone.  The quality is the share
    of links inside communities, less the share to be expected by chance.
    """
    links = _links(related)
    ends = 2 * links.count()
    own_ends = materialize(links.select(F.explode(F.array("a", "b")).alias("asin"))
                           .groupBy("asin").agg(F.count(F.lit(1)).alias("ends")), "communities")
    members = materialize(vertices(related).where("asin is not null").join(own_ends.hint("rebalance"), "asin", "left")
                          .select("asin", F.col("asin").alias("community"), F.coalesce("ends", F.lit(0)).alias("ends")),
                          "communities")
    pairs = links.withColumn("links", F.lit(1).cast("bigint"))
    for side in ("a", "b"):
        pairs = pairs.join(own_ends.select(F.col("asin").alias(side), F.col("ends").alias(f"{side}_ends"))
                           .hint("rebalance"), side)
    pairs, round_no = materialize(pairs, "communities"), 0
    while (moves := _moves(pairs, ends, round_no)) is not None:
        round_no += 1
        after = moves.select(F.col("node").alias("community"), F.col("target").alias("_to")).hint("rebalance")
        members = members.join(after, "community", "left").select(
            "asin", F.coalesce("_to", "community").alias("community"), "ends")
        if round_no % JOINED_ROUNDS == 0:
            members = materialize(members, "communities")
        pairs = _merged(pairs, _changes(moves))
    members = materialize(members, "communities")
    sizes = materialize(members.groupBy("community").agg(F.count(F.lit(1)).alias("size"), F.sum("ends").alias("ends")),
                        "communities")
    chance = F.coalesce(F.sum((F.col("ends") / F.lit(max(ends, 1))) ** 2), F.lit(0.0))
    across = pairs.agg((2 * F.coalesce(F.sum("links"), F.lit(0))).alias("across"))
    report = (sizes.agg(F.count(F.lit(1)).alias("communities"), chance.alias("chance")).join(across)  # one row each
              .select("communities", F.when(F.lit(ends > 0), 1 - F.col("across") / F.lit(max(ends, 1)) - F.col("chance"))
                      .otherwise(0.0).alias("quality")))
    return members.select("asin", "community").join(
        sizes.select("community", "size").hint("rebalance"), "community").select("asin", "community", "size"), report
