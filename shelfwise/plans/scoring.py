"""Review scoring jobs: counts, mean ratings, scores, and their variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numbers import utc_date
from shelfwise.operators import ratings, shifts, sketches
from shelfwise.plans import inputs
from shelfwise.session import shared_dir
from shelfwise.sources.reviews import valid_reviews

# As-of moment used when the caller gives none: the middle of the delivery year.
DEFAULT_AS_OF = dt.datetime(2014, 7, 1, tzinfo=dt.timezone.utc)

#: Later review times, from the year 2100 on, are taken for errors.
LAST_REVIEW_SECOND = 4_102_444_800


def review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid review lines per product, unrated and repeated reviews included."""
    return ratings.review_count(inputs.reviews(spark, tables_dir))


def average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-decimal mean of usable ratings per product."""
    return ratings.average_rating(inputs.reviews(spark, tables_dir))


def product_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(m * n) / (m + n) per product, to two decimals."""
    return ratings.product_scores(inputs.reviews(spark, tables_dir))


def product_scores_as_of(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scores from only the review files delivered by ``as_of``.

    The ``ingested_at`` filter is applied to the raw scan, so Parquet row
    groups delivered later are skipped.
    """
    lines = inputs.review_lines(spark, tables_dir).where(F.col("ingested_at") <= F.lit(as_of))
    return ratings.product_scores(valid_reviews(lines))


def approx_rating_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lower median of usable ratings per product."""
    return ratings.rating_median(inputs.reviews(spark, tables_dir))


def approx_reviewers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per product."""
    return sketches.distinct_reviewers(inputs.reviews(spark, tables_dir))


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least 1% of all valid review lines, in one pass."""
    shared_dir(spark)
    return sketches.heavy_products(inputs.reviews(spark, tables_dir))


def rating_shifts(spark: SparkSession, tables_dir: str, least: int = 10) -> DataFrame:
    """The review day that best splits each product's ratings (1 to 5 stars) into an earlier and a later level."""
    rated = inputs.reviews(spark, tables_dir).where(
        F.col("overall").between(1, 5) & F.col("unix_time").between(0, LAST_REVIEW_SECOND))
    return shifts.rating_shifts(rated.select("asin", "overall", utc_date(F.col("review_time")).alias("day")), least)
