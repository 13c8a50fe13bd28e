"""Recommendation jobs over the request table and the derived keyed tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import recommend as rec
from shelfwise.plans import inputs
from shelfwise.plans.publish import build_catalog_tables
from shelfwise.session import new_run_dir
from shelfwise.sources import lookup

TOP_K = 10


def recommend(spark: SparkSession, tables_dir: str,
              seeds: Iterable[str] | None = None) -> DataFrame:
    """Ranked recommendations for one list of seeds.

    Without an explicit list, the list is every distinct seed id asked for in
    the request table, so the job answers "what goes with everything people
    asked about?".
    """
    chosen = seeds if seeds is not None else inputs.seed_requests(spark, tables_dir).select("asin")
    return rec.recommend(inputs.related(spark, tables_dir), inputs.scores(spark, tables_dir),
                         inputs.metadata(spark, tables_dir), chosen)


def recommend_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked recommendations for every request of the request table."""
    return rec.recommend_batch(inputs.related(spark, tables_dir), inputs.scores(spark, tables_dir),
                               inputs.metadata(spark, tables_dir),
                               inputs.seed_requests(spark, tables_dir))


def recommend_batch_top_k(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best recommendations per request."""
    return rec.top_k(recommend_batch(spark, tables_dir), k)


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct related ids per request, with how many seeds list each."""
    return rec.candidates(inputs.related(spark, tables_dir),
                          rec.request_seeds(inputs.seed_requests(spark, tables_dir)))


def recommend_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, its distinct related ids with scores, best first."""
    return rec.recommend_all(inputs.related(spark, tables_dir), inputs.scores(spark, tables_dir))


def recommendations_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's ranked list as one JSON array."""
    return rec.recommendations_json(recommend_batch(spark, tables_dir))


def two_hop_recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations widened to ids two hops from the seeds, closer first."""
    return rec.two_hop(inputs.related(spark, tables_dir), inputs.scores(spark, tables_dir),
                       inputs.seed_requests(spark, tables_dir))


def lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored score, related list and title for every requested seed id."""
    return rec.lookup_keys(inputs.seed_requests(spark, tables_dir), inputs.scores(spark, tables_dir),
                           inputs.related(spark, tables_dir), inputs.metadata(spark, tables_dir))


def request_candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: seeds given, seeds known, ids listed and distinct candidates."""
    requests = inputs.seed_requests(spark, tables_dir)
    related = inputs.related(spark, tables_dir)
    seeds = rec.request_seeds(requests)
    known = seeds.join(rec.plain(related.withColumnRenamed("asin", "seed")), "seed", "inner")
    listed = known.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("known_seeds"), F.sum(F.size("related")).alias("listed"))
    cands = (rec.candidates(related, seeds).groupBy("request_id")
             .agg(F.count(F.lit(1)).alias("candidates")))
    given = (requests.groupBy("request_id")
             .agg(F.count_distinct("asin").alias("seeds")))
    out = given.join(listed, "request_id", "left").join(cands, "request_id", "left")
    return out.select("request_id", "seeds",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("known_seeds", "listed", "candidates")])


def unknown_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested seed ids with no catalogue record, and whether a close id exists."""
    seeds = rec.request_seeds(inputs.seed_requests(spark, tables_dir))
    known = inputs.records(spark, tables_dir).select("asin").distinct()
    unknown = rec.plain(seeds).join(rec.plain(known.withColumnRenamed("asin", "seed")), "seed", "left_anti")
    close = known.select(F.col("asin").alias("_norm"), F.lit(True).alias("close_match"))
    normalized = unknown.withColumn("_norm", F.upper(F.trim(F.col("seed"))))
    return (normalized.join(rec.plain(close), "_norm", "left")
            .select("request_id", F.col("seed").alias("asin"),
                    F.coalesce(F.col("close_match"), F.lit(False)).alias("close_match")))


def recommend_from_stored(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """Answer ``requests`` from the newest complete snapshot published below ``base``."""
    run = lookup.current_run(spark, base)
    related, scores, metadata = (lookup.read_table(spark, base, name, run) for name in
                                 ("related_products", "product_scores", "product_metadata"))
    return rec.recommend_batch(related, scores, metadata, requests)


def recommend_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a lookup snapshot, then answer the request table from it alone."""
    base = new_run_dir(spark, "lookup_tables")
    build_catalog_tables(spark, tables_dir, base)
    return recommend_from_stored(spark, base, inputs.seed_requests(spark, tables_dir))
