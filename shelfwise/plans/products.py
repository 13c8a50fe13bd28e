"""Finding products: by words of their titles, and by damaged ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import repair, search
from shelfwise.plans import inputs
from shelfwise.session import new_run_dir
from shelfwise.sources.catalog import string_ids

#: Phrases to try the search with: a common word, an accent, a filler word.
PHRASES = ("wireless headphones", "Café kettle", "puzzle for kids")


def search_products(spark: SparkSession, tables_dir: str, phrases: Iterable[str | None] = PHRASES) -> DataFrame:
    """Store a word index of all titles, and answer ``phrases`` from it."""
    base = new_run_dir(spark, "title_index")
    search.store_index(inputs.metadata(spark, tables_dir), base)
    return search.search(spark, base, phrases)


def repair_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product that each damaged id of a review or request means, and how often the id occurs.

    All reviews and requests are stored with the repaired id (``product``) beside the given one.
    """
    run = new_run_dir(spark, "repaired_ids")
    (inputs.reviews(spark, tables_dir).select("file", "line_no", "asin", "overall", "reviewer_id", "unix_time")
     .write.parquet(f"{run}/given_reviews"))
    given = {"reviews": spark.read.parquet(f"{run}/given_reviews"), "requests": inputs.seed_requests(spark, tables_dir)}
    known = string_ids(inputs.catalog_lines(spark, tables_dir), repair.ID_LENGTH)
    ids = given["reviews"].select("asin").union(given["requests"].select("asin"))
    repair.repaired_ids(ids, known).write.parquet(f"{run}/repairs")
    repairs = spark.read.parquet(f"{run}/repairs")
    for name, rows in given.items():
        (rows.join(repairs, "asin", "left").withColumn("product", F.coalesce("product", "asin"))
         .write.parquet(f"{run}/{name}"))
    reviews = given["reviews"].groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    requests = given["requests"].groupBy("asin").agg(F.count_distinct("request_id").alias("requests"))
    return (repairs.join(reviews, "asin", "left").join(requests, "asin", "left")
            .select("asin", "product", F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    F.coalesce("requests", F.lit(0)).alias("requests")))
