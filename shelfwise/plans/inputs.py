"""The shared derived inputs of the jobs, built lazily from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import tables
from shelfwise.operators import catalog as cat_ops
from shelfwise.operators import ratings
from shelfwise.sources.catalog import valid_records
from shelfwise.sources.reviews import valid_reviews


def review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.REVIEW_LINES)


def catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.CATALOG_LINES)


def seed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.SEED_REQUESTS)


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews, parsed."""
    return valid_reviews(review_lines(spark, tables_dir))


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid catalogue records, parsed."""
    return valid_records(catalog_lines(spark, tables_dir))


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.product_scores(reviews(spark, tables_dir))


def related(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.related_products(records(spark, tables_dir))


def metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.product_metadata(records(spark, tables_dir))
