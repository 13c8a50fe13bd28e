"""Catalogue jobs: related lists, metadata, display cards, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog as cat_ops
from shelfwise.plans import inputs


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """also_bought then also_viewed per product, order and repeats kept."""
    return inputs.related(spark, tables_dir)


def product_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, optional title and optional image URL per product."""
    return inputs.metadata(spark, tables_dir)


def product_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and first image URL for titled products."""
    return cat_ops.product_cards(inputs.records(spark, tables_dir))


def first_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One repeatable raw record per product, with record counts."""
    return cat_ops.first_per_key(inputs.records(spark, tables_dir))


def duplicate_catalog_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with several valid records and how much they disagree."""
    return cat_ops.duplicate_catalog_keys(inputs.records(spark, tables_dir))
