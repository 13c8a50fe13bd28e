"""How well recommendations foresee the product that a reviewer picks next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.recommend import recommend_all


def reviewed_products(reviews: DataFrame) -> DataFrame:
    """``(reviewer_id, asin, day)``: each reviewer's products, dated by their first review."""
    dated = reviews.where("reviewer_id is not null and unix_time is not null")
    return dated.groupBy("reviewer_id", "asin").agg(F.min("unix_time").alias("day"))


def hidden_products(products: DataFrame) -> DataFrame:
    """``(reviewer_id, hidden, seeds)`` for reviewers with more than one product.

    ``hidden`` is the latest product (of equal dates, the largest id), ``seeds``
    the number of the others.
    """
    return (products.groupBy("reviewer_id")
            .agg(F.max(F.struct("day", "asin")).alias("last"), (F.count(F.lit(1)) - 1).alias("seeds"))
            .where("seeds > 0").select("reviewer_id", F.col("last.asin").alias("hidden"), "seeds"))


def evaluate(products: DataFrame, related: DataFrame, scores: DataFrame) -> DataFrame:
    """``(reviewer_id, asin, seeds, candidates, hidden_rank)``, one row per hidden product.

    The rank is one more than the number of better candidates, so no list is
    ever sorted.  Related ids get their scores before they meet the reviewers,
    and both joins and counts split a reviewer with very many products.
    """
    hidden = hidden_products(products)
    goals = hidden.join(scores.hint("rebalance").withColumnRenamed("asin", "hidden"), "hidden", "left").select(
        "reviewer_id", "hidden", F.coalesce("score", F.lit(0.0)).alias("goal"))
    seeds = products.join(goals.hint("rebalance"), "reviewer_id").where("asin <> hidden")
    listed = seeds.join(recommend_all(related, scores).hint("rebalance"), "asin").select(
        "reviewer_id", "hidden", "goal", F.explode("recommended").alias("found"))
    asin, score = F.col("found.asin"), F.col("found.score")
    # a candidate's row says all that is counted
    candidates = listed.select(
        "reviewer_id", asin.alias("asin"), (asin == F.col("hidden")).alias("is_hidden"),
        ((score > F.col("goal")) | ((score == F.col("goal")) & (asin < F.col("hidden")))).alias("is_better")).distinct()
    counts = candidates.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("candidates"), F.max("is_hidden").alias("found"),
        (F.count_if("is_better") + 1).alias("rank"))
    return hidden.join(counts, "reviewer_id", "left").select(
        "reviewer_id", F.col("hidden").alias("asin"), "seeds", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("found"), F.col("rank")).alias("hidden_rank"))


def recommended_share(evaluated: DataFrame) -> DataFrame:
    """One row: reviewers, how many hidden products were recommended, and their share."""
    return evaluated.agg(F.count(F.lit(1)).alias("reviewers"), F.count("hidden_rank").alias("recommended")).withColumn(
        "share", F.try_divide("recommended", "reviewers"))
