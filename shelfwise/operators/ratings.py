"""Per-product review aggregates: counts, mean ratings, volume-aware scores.

All aggregates group by ``asin`` with Spark's partial (map-side) aggregation,
so a product holding a large share of all reviews costs one partial row per
input partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbers import product_score, two_decimals


#: A power of two, so scaling by it is exact; sums of scaled ratings stay finite.
_SCALE = 2.0 ** -64


def mean_rating(totals: DataFrame) -> Column:
    """The unrounded mean from ``n`` and ``total``.

    Where ``total`` is beyond doubles, it comes from ``scaled``; without that
    column it is infinite.
    """
    mean = F.col("total") / F.col("n")
    if "scaled" not in totals.columns:
        return mean
    return F.when(F.abs("total") < F.lit(float("inf")), mean).otherwise(F.col("scaled") / F.col("n") / F.lit(_SCALE))


def review_stats(reviews: DataFrame) -> DataFrame:
    """(asin, review_count, n, total) in one aggregation.

    review_count counts every valid review; n and total cover usable ratings
    only.  Counts, means and scores are projections of this frame, so jobs
    that need several of them share one exchange.
    """
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"), F.count("overall").alias("n"), F.sum("overall").alias("total"),
        F.sum(F.col("overall") * F.lit(_SCALE)).alias("scaled"))


def review_count(reviews: DataFrame) -> DataFrame:
    """(asin, review_count): every valid review counts, rated or not, repeats included."""
    return review_stats(reviews).select("asin", "review_count")


def rating_totals(reviews: DataFrame) -> DataFrame:
    """(asin, n, total, scaled) over usable ratings; the shared state of mean and score."""
    return review_stats(reviews).where(F.col("n") > 0).select("asin", "n", "total", "scaled")


def mean_from_totals(totals: DataFrame) -> DataFrame:
    mean = mean_rating(totals)
    return totals.select("asin", two_decimals(mean).alias("average_rating"))


def score_from_totals(totals: DataFrame) -> DataFrame:
    mean = mean_rating(totals)
    return (totals.where((mean + F.col("n")) != 0)
            .select("asin", two_decimals(product_score(mean, F.col("n"))).alias("score")))


def average_rating(reviews: DataFrame) -> DataFrame:
    """(asin, average_rating): two-decimal mean of usable ratings."""
    return mean_from_totals(rating_totals(reviews))


def product_scores(reviews: DataFrame) -> DataFrame:
    """(asin, score): (m * n) / (m + n) from the unrounded mean and rated count.

    Discounts products with few ratings and approaches the mean as n grows.
    """
    return score_from_totals(rating_totals(reviews))


def rating_median(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(asin, n, median_est): lower median of usable ratings per product.

    ``percentile_approx`` keeps a bounded quantile summary per product and
    merges partial summaries, so hot products need no single large group;
    its rank error is at most n / accuracy and it is exact for small n.
    """
    rated = reviews.where(F.col("overall").isNotNull())
    return rated.groupBy("asin").agg(
        F.count("overall").alias("n"),
        F.percentile_approx("overall", 0.5, accuracy).alias("median_est"))
