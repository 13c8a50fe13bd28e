"""Jobs over the related-products graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as cat_ops
from shelfwise.operators import communities, graph
from shelfwise.plans import inputs
from shelfwise.session import new_run_dir, shared_dir


def related_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per related-list element with its position and list kind."""
    return graph.related_edges(cat_ops.chosen_related(inputs.records(spark, tables_dir)))


def related_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lists name each id, and whether the catalogue knows it."""
    records = inputs.records(spark, tables_dir)
    degree = graph.in_degree(cat_ops.related_products(records))
    known = cat_ops.catalog_asins(records).select("asin", F.lit(True).alias("in_catalog"))
    return (degree.join(known, "asin", "left")
            .select("asin", "referrers", "occurrences",
                    F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")))


def unknown_related_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ids that name no catalogue product, with their referrers."""
    records = inputs.records(spark, tables_dir)
    degree = graph.in_degree(cat_ops.related_products(records))
    return degree.join(cat_ops.catalog_asins(records), "asin", "left_anti")


def reciprocal_related_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that list each other."""
    return graph.reciprocal_pairs(inputs.related(spark, tables_dir))


def related_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of the undirected related graph."""
    shared_dir(spark)
    return graph.related_components(inputs.related(spark, tables_dir))


def related_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the directed related graph (damping 0.85)."""
    shared_dir(spark)
    return graph.pagerank(inputs.related(spark, tables_dir))


def product_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of products that belong together; their number and quality are stored beside the result."""
    run = new_run_dir(spark, "communities")
    inputs.related(spark, tables_dir).write.parquet(f"{run}/related")
    found, report = communities.product_communities(spark.read.parquet(f"{run}/related"))
    report.write.json(f"{run}/report")
    return found
