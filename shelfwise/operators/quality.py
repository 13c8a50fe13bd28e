"""Load monitoring and data-quality reports over parsed lines and keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numbers import product_score, two_decimals, utc_date
from shelfwise.operators.catalog import card_qualifies, per_product
from shelfwise.operators.ratings import mean_rating, review_stats


def review_load_audit(parsed: DataFrame) -> DataFrame:
    """Per delivered file: lines, valid, rejected, rated, distinct products.

    Two partial aggregations (by file and product, then by file) instead of a
    distinct count, so each stage combines map-side.
    """
    valid = F.col("reject_reason").isNull()
    per_product = parsed.groupBy("file", F.when(valid, F.col("asin")).alias("_asin")).agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(valid & F.col("overall").isNotNull(), 1)).alias("rated"))
    return per_product.groupBy("file").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.sum("lines").alias("lines"), F.sum("valid").alias("valid"),
        (F.sum("lines") - F.sum("valid")).alias("rejected"),
        F.sum("rated").alias("rated"), F.count("_asin").alias("products"))


def catalog_load_audit(parsed: DataFrame) -> DataFrame:
    """Per catalogue file: lines, valid, rejected, usable per job, distinct products."""
    valid = F.col("reject_reason").isNull()
    card = card_qualifies()
    per_product = parsed.groupBy("file", F.when(valid, F.col("asin")).alias("_asin")).agg(
        F.min("dumped_at").alias("dumped_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(valid & F.col("related_ok"), 1)).alias("with_related"),
        F.count(F.when(valid & card, 1)).alias("with_card"))
    return per_product.groupBy("file").agg(
        F.min("dumped_at").alias("dumped_at"),
        F.sum("lines").alias("lines"), F.sum("valid").alias("valid"),
        (F.sum("lines") - F.sum("valid")).alias("rejected"),
        F.sum("with_related").alias("with_related"), F.sum("with_card").alias("with_card"),
        F.count("_asin").alias("products"))


def duplicate_review_lines(reviews: DataFrame) -> DataFrame:
    """Valid review lines whose exact text occurs on more than one row.

    Lines are grouped by their SHA-256 digest, so no text is shuffled.
    """
    return (reviews.groupBy(F.sha2("value", 256).alias("digest")).agg(
        F.min(F.struct("ingested_at", "file", "line_no", "asin")).alias("first"),
        F.count(F.lit(1)).alias("copies"), F.count_distinct("file").alias("files"))
        .where(F.col("copies") > 1)
        .select("first.asin", F.col("first.file").alias("first_file"),
                F.col("first.line_no").alias("first_line_no"), "copies", "files"))


def review_lateness(reviews: DataFrame, late_days: int = 30) -> DataFrame:
    """Per UTC delivery month: reviews, late reviews, largest lag in days."""
    timed = reviews.where(F.col("unix_time").isNotNull())
    lag = (F.floor(F.unix_seconds("ingested_at") / 86400)
           - F.floor(F.col("unix_time") / 86400)).cast("bigint")
    month = F.trunc(utc_date(F.col("ingested_at")), "month")
    return (timed.select(month.alias("month"), lag.alias("lag"))
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("reviews"),
                F.count(F.when(F.col("lag") > late_days, 1)).alias("late"),
                F.max("lag").alias("max_lag_days")))


def product_summary(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """One row per product known from reviews or the catalogue: one aggregation of each, and one join."""
    stats = review_stats(reviews)
    mean, n = mean_rating(stats), F.col("n")
    rated = stats.select(
        "asin", "review_count", F.when(n > 0, two_decimals(mean)).alias("average_rating"),
        F.when((n > 0) & (mean + n != 0), two_decimals(product_score(mean, n))).alias("score"))
    listed = per_product(records).select("asin", F.col("_meta.title").alias("title"), F.lit(True).alias("in_catalog"),
                                         F.col("_rel").isNotNull().alias("has_related"))
    return rated.join(listed, "asin", "full").select(
        "asin", F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"), "average_rating", "score",
        "title", *[F.coalesce(name, F.lit(False)).alias(name) for name in ("in_catalog", "has_related")])


def top_scored(scores: DataFrame, metadata: DataFrame, counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best-scored products with title and review count.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    k rows per partition; titles and counts are then joined for k ids only.
    """
    best = scores.orderBy(F.col("score").desc(), F.col("asin").asc()).limit(k)
    titled = (best.join(metadata.select("asin", "title").join(best.select("asin"), "asin", "left_semi"),
                        "asin", "left")
              .join(counts.join(best.select("asin"), "asin", "left_semi"), "asin", "left"))
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("asin").asc()))
    return titled.select(rank.alias("rank"), "asin", "score",
                         F.coalesce(F.col("title"), F.lit("")).alias("title"),
                         F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"))


def rejects_by_day(parsed: DataFrame) -> DataFrame:
    """(delivery_day, reason, lines): quarantined review lines per UTC delivery day.

    A sudden rise of one reason on one day points at a broken feed.
    """
    rejected = parsed.where(F.col("reject_reason").isNotNull())
    return (rejected.groupBy(utc_date(F.col("ingested_at")).alias("delivery_day"),
                             F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines")))
