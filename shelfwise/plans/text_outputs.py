"""Jobs that publish a result as text, for readers without Parquet.

Keyed results become ``asin<TAB>value`` lines in byte order of the id, other
ones JSON lines.  Each job returns what it reads back from the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import catalog, publish, recommending, scoring
from shelfwise.session import new_run_dir
from shelfwise.sources import keyed_text as kt
from shelfwise.working import materialize


def _through_text(table: DataFrame, purpose: str, text: Column, *parsed: Column) -> DataFrame:
    """Write ``text`` by ``asin``, and read it back with ``parsed`` columns of ``value``."""
    path = new_run_dir(table.sparkSession, purpose)
    kt.write_keyed_text(table, "asin", text, path)
    return kt.read_keyed_text(table.sparkSession, path).select(F.col("key").alias("asin"), *parsed)


def _json_lines(table: DataFrame, purpose: str) -> DataFrame:
    """Write the ``json`` column as one line per row."""
    stored = materialize(table, purpose)
    stored.select("json").write.mode("errorifexists").text(new_run_dir(table.sparkSession, f"{purpose}_lines"))
    return stored


def publish_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts as ``asin<TAB>count``."""
    return _through_text(scoring.review_count(spark, tables_dir), "review_count", F.col("review_count"),
                         F.col("value").cast("bigint").alias("review_count"))


def publish_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ratings as ``asin<TAB>4.5``."""
    return _through_text(scoring.average_rating(spark, tables_dir), "average_rating", F.col("average_rating"),
                         F.col("value").cast("double").alias("average_rating"))


def publish_product_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores as ``asin<TAB>score``."""
    return _through_text(scoring.product_scores(spark, tables_dir), "product_scores", F.col("score"),
                         F.col("value").cast("double").alias("score"))


def publish_related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related lists as ``asin<TAB>[a,b,c]``."""
    return _through_text(catalog.related_products(spark, tables_dir), "related_products",
                         kt.list_text(F.col("related")), kt.parse_list_text(F.col("value")).alias("related"))


def publish_product_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and image addresses as ``asin<TAB>{"asin","title","imgUrl"}``."""
    fields = F.from_json("value", "title string, imgUrl string")
    return _through_text(catalog.product_metadata(spark, tables_dir), "product_metadata",
                         F.to_json(F.struct("asin", "title", "imgUrl")),
                         fields.title.alias("title"), fields.imgUrl.alias("imgUrl"))


def publish_product_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display cards as ``asin<TAB>{"title","imageURL"}``."""
    fields = F.from_json("value", "title string, imageURL string")
    return _through_text(catalog.product_cards(spark, tables_dir), "product_cards",
                         F.to_json(F.struct("title", "imageURL")),
                         fields.title.alias("title"), fields.imageURL.alias("imageURL"))


def publish_recommend_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's ranked list as ``asin<TAB>[{id, score},...]``."""
    ranked = F.from_json("value", "array<struct<asin: string, score: double>>")
    return _through_text(recommending.recommend_all(spark, tables_dir), "recommend_all", F.to_json("recommended"),
                         ranked.alias("recommended"))


def publish_recommendations_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's ranked list as one JSON line."""
    return _json_lines(recommending.recommendations_json(spark, tables_dir), "recommendations")


def publish_catalog_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue dump as strict JSON lines."""
    return _json_lines(publish.normalize_catalog_dump(spark, tables_dir), "catalog_dump")


def keyed_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the five keyed tables as text and join what is read back, per product."""
    joined = publish_review_count(spark, tables_dir)
    for job in (publish_average_rating, publish_product_scores, publish_related_products, publish_product_metadata):
        joined = joined.join(job(spark, tables_dir), "asin", "full")
    return joined.select("asin", "review_count", "average_rating", "score", "related", "title", "imgUrl")
