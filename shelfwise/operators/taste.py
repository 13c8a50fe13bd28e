"""Predicting ratings from reviewers' tastes.

A rating is the overall mean, plus what is usual for the product, plus what is
usual for the reviewer, plus the product of their factors, which alternating
least squares learns from what the first three leave open.  Where ratings do
not depend on taste, factors only fit noise; how far they are trusted is
therefore measured on a part of the ratings that they were not learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.numbering import with_row_number
from shelfwise.session import shared_dir
from shelfwise.working import materialize

#: Ratings at the mean that each reviewer and product is thought to have besides its own.
PRIOR = 5

RANK, REGULARISATION, ROUNDS = 8, 0.1, 10

#: One rating in this many tells how far to trust the factors.
HELD_BACK = 5

LOWEST, HIGHEST = 1.0, 5.0


@dataclass(frozen=True)
class TasteModel:
    """``people(reviewer_id, bias, factors)`` and ``products(asin, bias, factors)`` around a mean."""

    mean: float
    trust: float
    people: DataFrame
    products: DataFrame

    def _parts(self, pairs: DataFrame) -> tuple[DataFrame, Column, Column]:
        """``pairs`` with what is known of both sides, the prediction without factors, and theirs."""
        known = pairs
        for side, key in ((self.people, "reviewer_id"), (self.products, "asin")):
            known = known.join(side.select(key, F.col("bias").alias(f"_b_{key}"), F.col("factors").alias(f"_f_{key}"))
                               .hint("rebalance"), key, "left")
        usual = F.lit(self.mean) + sum(F.coalesce(f"_b_{key}", F.lit(0.0)) for key in ("reviewer_id", "asin"))
        product = F.aggregate(F.zip_with("_f_reviewer_id", "_f_asin", lambda a, b: a.cast("double") * b),
                              F.lit(0.0), lambda total, x: total + x)
        return known, usual, F.coalesce(product, F.lit(0.0))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``pairs(reviewer_id, asin, ...)``; unknown people and products are average."""
        known, usual, taste = self._parts(pairs)
        predicted = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), usual + self.trust * taste))
        return known.select(*pairs.columns, predicted.alias("predicted"))

    def save(self, path: str) -> None:
        spark = self.people.sparkSession
        self.people.write.parquet(f"{path}/people")
        self.products.write.parquet(f"{path}/products")
        spark.createDataFrame([(self.mean, self.trust)], "mean double, trust double").write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TasteModel:
        weights = spark.read.parquet(f"{path}/weights").first()
        return cls(weights.mean, weights.trust, *[spark.read.parquet(f"{path}/{x}") for x in ("people", "products")])


def _biases(ratings: DataFrame, key: str, rest: Column) -> DataFrame:
    return ratings.groupBy(key).agg((F.sum(rest) / (F.count(F.lit(1)) + PRIOR)).alias("bias"))


def _learn(ratings: DataFrame, trust: float) -> TasteModel:
    mean = ratings.agg(F.avg("rating")).first()[0]
    products = with_row_number(_biases(ratings, "asin", F.col("rating") - mean), "number", "taste")
    without = ratings.join(products.select("asin", F.col("bias").alias("usual")).hint("rebalance"), "asin")
    people = with_row_number(_biases(without, "reviewer_id", F.col("rating") - mean - F.col("usual")), "number", "taste")
    open_ = materialize(
        without.join(people.select("reviewer_id", "bias", F.col("number").alias("person")).hint("rebalance"), "reviewer_id")
        .join(products.select("asin", F.col("number").alias("product")).hint("rebalance"), "asin")
        .select(F.col("person").cast("int"), F.col("product").cast("int"),
                (F.col("rating") - mean - F.col("usual") - F.col("bias")).cast("float").alias("rest")), "taste")
    shared_dir(ratings.sparkSession)
    factors = ALS(rank=RANK, maxIter=ROUNDS, regParam=REGULARISATION, userCol="person", itemCol="product",
                  ratingCol="rest", seed=1).fit(open_)

    def with_factors(side: DataFrame, learned: DataFrame) -> DataFrame:
        return side.join(learned.withColumnRenamed("features", "factors"), F.col("number") == F.col("id"), "left").drop(
            "number", "id")
    return TasteModel(mean, trust, materialize(with_factors(people, factors.userFactors), "taste"),
                      materialize(with_factors(products, factors.itemFactors), "taste"))


def learn_taste(ratings: DataFrame) -> TasteModel | None:
    """A model of ``ratings(reviewer_id, asin, rating)``, one row per pair; none without ratings."""
    ratings = materialize(ratings.select("reviewer_id", "asin", "rating"), "taste")
    back = F.pmod(F.xxhash64("reviewer_id", "asin"), F.lit(HELD_BACK)) == 0
    trust = 0.0
    if not ratings.where(~back).isEmpty():
        known, usual, taste = _learn(ratings.where(~back), 1.0)._parts(ratings.where(back))
        sums = known.agg(F.sum((F.col("rating") - usual) * taste).alias("both"), F.sum(taste * taste).alias("own")).first()
        trust = min(1.0, max(0.0, sums.both / sums.own)) if sums.own else 0.0
    return None if ratings.isEmpty() else _learn(ratings, trust)


def prediction_error(predicted: DataFrame, mean: float) -> DataFrame:
    """One row: the root mean square error of ``predicted``, and that of always predicting ``mean``."""
    def error(value: Column) -> Column:
        return F.sqrt(F.avg((F.col("rating") - value) ** 2))
    return predicted.agg(F.count(F.lit(1)).alias("ratings"), error(F.col("predicted")).alias("error"),
                         error(F.lit(mean)).alias("error_of_mean"))
