"""Recommendations: seeds -> one-hop related ids -> distinct -> score, title, rank.

Inputs are the keyed tables ``related`` (asin, related), ``scores`` (asin,
score) and ``metadata`` (asin, title, ...).  Joins are equi-joins on the
product id.  No side is hinted for broadcast: candidate sets and catalogue
tables both grow with the data, so adaptive execution picks broadcast joins
from measured sizes at run time and splits skewed join partitions (hot
products are listed by many products and requested by many users).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.numbering import with_row_number


def plain(table: DataFrame) -> DataFrame:
    """The table without the partitioning of the aggregation that made it.

    Adaptive execution splits the hot keys of a join only if both sides are
    plain shuffles.
    """
    return table.hint("rebalance")


def request_seeds(requests: DataFrame) -> DataFrame:
    """(request_id, seed): distinct non-null seeds per request."""
    return (requests.where(F.col("asin").isNotNull())
            .select("request_id", F.col("asin").alias("seed")).distinct())


def candidates(related: DataFrame, seeds: DataFrame) -> DataFrame:
    """(request_id, asin, seeds_listing) for every id listed by a matched seed.

    ``seeds`` is (request_id, seed); ids match exactly.  ``seeds_listing``
    counts the request's distinct seeds whose list holds the id.
    """
    matched = seeds.join(plain(related.withColumnRenamed("asin", "seed")), "seed", "inner")
    listed = matched.select("request_id", F.explode(F.array_distinct("related")).alias("asin"))
    return listed.groupBy("request_id", "asin").agg(F.count(F.lit(1)).alias("seeds_listing"))


def attach_scores(ids: DataFrame, scores: DataFrame) -> DataFrame:
    """Adds ``score`` (0.0 for unscored ids), keeping every input row."""
    return (ids.join(plain(scores), "asin", "left")
            .withColumn("score", F.coalesce(F.col("score"), F.lit(0.0))))


def attach_titles(ids: DataFrame, metadata: DataFrame) -> DataFrame:
    """Adds ``title`` ('' for unknown or untitled ids), keeping every input row."""
    return (ids.join(plain(metadata.select("asin", "title")), "asin", "left")
            .withColumn("title", F.coalesce(F.col("title"), F.lit(""))))


def _best_first() -> list[Column]:
    return [F.desc("score"), F.asc("asin")]


def _rank_all(scored: DataFrame) -> DataFrame:
    """Adds ``rank`` over all rows, which are sorted in parallel."""
    ordered = scored.repartitionByRange(*_best_first()).sortWithinPartitions(*_best_first())
    return with_row_number(ordered, "rank", "ranking").withColumn("rank", F.col("rank").cast("int"))


def recommend_batch(related: DataFrame, scores: DataFrame, metadata: DataFrame,
                    requests: DataFrame) -> DataFrame:
    """(request_id, rank, asin, score, title) for every request at once.

    The ranking window is partitioned by request, and a request's candidate
    set is bounded by its seeds' list lengths.
    """
    cands = candidates(related, request_seeds(requests)).select("request_id", "asin")
    titled = attach_titles(attach_scores(cands, scores), metadata)
    return titled.select("request_id", F.row_number().over(Window.partitionBy("request_id").orderBy(*_best_first())).alias("rank"),
                         "asin", "score", "title")


def top_k(ranked: DataFrame, k: int) -> DataFrame:
    """Rows ranked at most ``k`` within their request."""
    return ranked.where(F.col("rank") <= k)


def recommend(related: DataFrame, scores: DataFrame, metadata: DataFrame,
              seeds: Iterable[str] | DataFrame) -> DataFrame:
    """(rank, asin, score, title) for one list of seeds; no seeds, no rows.

    A literal list is applied as an ``isin`` filter, which reaches the scan
    of a stored related table.
    """
    if isinstance(seeds, DataFrame):
        seed_ids = seeds.select(F.col(seeds.columns[0]).alias("asin")).where(
            F.col("asin").isNotNull()).distinct()
        lists = related.join(seed_ids, "asin", "left_semi")
    else:
        wanted = sorted({s for s in seeds if s is not None})
        if not wanted:
            return related.sparkSession.createDataFrame(
                [], "rank int, asin string, score double, title string")
        lists = related.where(F.col("asin").isin(wanted))
    cands = lists.select(F.explode("related").alias("asin")).distinct()
    titled = attach_titles(attach_scores(cands, scores), metadata)
    return _rank_all(titled).select("rank", "asin", "score", "title")


def recommend_all(related: DataFrame, scores: DataFrame) -> DataFrame:
    """(asin, recommended) with the distinct listed ids and scores, best first.

    A product with an empty list keeps its row with [].  The nested list is
    built per product and bounded by that product's list length.
    """
    edges = related.select("asin", F.explode(F.array_distinct("related")).alias("other"))
    scored = attach_scores(edges.withColumnRenamed("asin", "owner").withColumnRenamed("other", "asin"),
                           scores)
    nested = (scored.groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("neg"), F.col("asin")))).alias("_s"))
        .select(F.col("owner").alias("asin"),
                F.transform("_s", lambda e: F.struct(e["asin"].alias("asin"),
                                                     (-e["neg"]).alias("score"))).alias("recommended")))
    empty = F.array().cast("array<struct<asin:string,score:double>>")
    return (related.select("asin").join(nested, "asin", "left")
            .select("asin", F.coalesce(F.col("recommended"), empty).alias("recommended")))


def two_hop(related: DataFrame, scores: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, rank, asin, hops, score) over ids one or two hops from the seeds."""
    seeds = request_seeds(requests)
    hop1 = (seeds.join(plain(related.withColumnRenamed("asin", "seed")), "seed", "inner")
            .select("request_id", F.explode("related").alias("asin")).distinct())
    hop2 = (plain(hop1.withColumnRenamed("asin", "via"))
            .join(plain(related.withColumnRenamed("asin", "via")), "via", "inner")
            .select("request_id", F.explode("related").alias("asin")).distinct())
    reached = (hop1.withColumn("hops", F.lit(1)).unionByName(hop2.withColumn("hops", F.lit(2)))
               .groupBy("request_id", "asin").agg(F.min("hops").alias("hops")))
    scored = attach_scores(reached, scores)
    window = Window.partitionBy("request_id").orderBy(
        F.col("hops").asc(), F.col("score").desc(), F.col("asin").asc())
    return scored.select("request_id", F.row_number().over(window).alias("rank"),
                         "asin", "hops", "score")


def recommendations_json(ranked: DataFrame) -> DataFrame:
    """(request_id, json): each request's ranked rows as one JSON array."""
    ordered = F.sort_array(F.collect_list(F.struct(
        "rank", F.struct("asin", "score", "title").alias("item"))))
    return (ranked.groupBy("request_id").agg(ordered.alias("_l"))
            .select("request_id", F.to_json(F.transform("_l", lambda e: e["item"])).alias("json")))


def lookup_keys(keys: DataFrame, scores: DataFrame, related: DataFrame,
                metadata: DataFrame) -> DataFrame:
    """(asin, score, related, title, imgUrl, found) for each distinct key.

    A miss still answers, with nulls; ``found`` says whether any table knew it.
    """
    ids = keys.where(F.col("asin").isNotNull()).select("asin").distinct()
    marked = [
        scores.select("asin", "score", F.lit(True).alias("_s")),
        related.select("asin", "related", F.lit(True).alias("_r")),
        metadata.select("asin", "title", "imgUrl", F.lit(True).alias("_m")),
    ]
    out = ids
    for table in marked:
        out = out.join(table.join(ids, "asin", "left_semi"), "asin", "left")
    found = F.coalesce(F.col("_s"), F.col("_r"), F.col("_m"), F.lit(False))
    return out.select("asin", "score", "related", "title", "imgUrl", found.alias("found"))
