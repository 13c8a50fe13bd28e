"""The words that set a product's reviews apart from those of other products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import words
from shelfwise.working import materialize


def review_keywords(texts: DataFrame, best: int = 10) -> DataFrame:
    """``(asin, rank, word, reviews, weight)`` for ``texts(asin, text)``, one row per review.

    A word weighs the more, the more reviews of the product and the fewer
    other products have it; one that all products have weighs nothing.
    """
    # a review without words keeps its product, with a null word
    held = materialize(texts.select("asin", F.explode_outer(F.array_distinct(words(F.col("text")))).alias("word"))
                       .groupBy("asin", "word").agg(F.count(F.lit(1)).alias("reviews")), "keywords")
    products = held.select("asin").distinct().count()
    spread = held.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("products"))
    # frequent words are hot keys, which adaptive execution splits between plain shuffles only
    weighed = held.join(spread.where(F.col("products") < products).hint("rebalance"), "word").withColumn(
        "weight", F.round(F.col("reviews") * F.log(F.lit(products) / F.col("products")), 6))
    order = Window.partitionBy("asin").orderBy(F.desc("weight"), "word")
    return (weighed.where("weight > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("asin", "rank", "word", "reviews", "weight"))
