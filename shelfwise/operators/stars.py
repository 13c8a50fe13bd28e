"""Estimating the stars of a review from its words.

A linear model gives every word a number of stars to add or take away.  A word
that few reviews hold counts little, as if ``PRIOR`` more reviews held it that
are neither good nor bad.  How far the words are trusted as a whole is measured
on rated reviews that they were not learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import words
from shelfwise.operators.taste import HIGHEST, LOWEST, prediction_error
from shelfwise.working import materialize

PRIOR = 5

#: Words are told apart by a hash below this number.
WORD_NUMBERS = 1 << 18

#: One text in this many is kept out of learning to measure the error.
HELD_BACK = 10


def _numbers() -> HashingTF:
    return HashingTF(numFeatures=WORD_NUMBERS, binary=True, inputCol="_words", outputCol="_numbers")


@dataclass(frozen=True)
class StarModel:
    """Stars by words, around the mean rating."""

    mean: float
    trust: float
    by_words: PipelineModel

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``texts(text, ...)``; a text without words gets nearly the mean."""
        guessed = self.by_words.transform(texts.withColumn("_words", words(F.col("text"))))
        return self._with_stars(guessed, texts.columns)

    def predict_numbered(self, texts: DataFrame) -> DataFrame:
        """Add ``predicted`` to texts whose words have their numbers."""
        return self._with_stars(self.by_words.stages[-1].transform(texts), texts.columns)

    def _with_stars(self, guessed: DataFrame, kept: list[str]) -> DataFrame:
        value = F.lit(self.mean) + F.lit(self.trust) * (F.col("_guess") - F.lit(self.mean))
        return guessed.select(*kept, F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), value)).alias("predicted"))

    def save(self, path: str) -> None:
        self.by_words.save(f"{path}/words")
        spark = SparkSession.active()
        spark.createDataFrame([(self.mean, self.trust)], "mean double, trust double").write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StarModel:
        weights = spark.read.parquet(f"{path}/weights").first()
        return cls(weights.mean, weights.trust, PipelineModel.load(f"{path}/words"))


def _learn(rated: DataFrame, trust: float = 1.0) -> StarModel | None:
    reviews, mean = rated.agg(F.count(F.lit(1)), F.avg("rating")).first()
    if not reviews:
        return None
    fit = LinearRegression(featuresCol="_numbers", labelCol="rating", predictionCol="_guess", solver="l-bfgs",
                           regParam=PRIOR / reviews, standardization=False)
    return StarModel(mean, trust, PipelineModel([_numbers(), fit.fit(rated)]))


def learn_stars(rated: DataFrame) -> tuple[StarModel | None, DataFrame | None]:
    """A model of ``rated(text, rating)``, and its error on texts kept out beside that of the mean rating.

    Equal texts are kept out together.  There is no model without rated texts,
    and no error where none could be kept out.
    """
    # learning reads the texts many times, so their words are found only once
    rated = materialize(_numbers().transform(rated.select("text", "rating", words(F.col("text")).alias("_words"))).select(
        "rating", "_numbers", (F.pmod(F.xxhash64("text"), F.lit(HELD_BACK)) == 0).alias("held_back")), "stars")
    out = F.col("held_back")
    trial, trust, error = _learn(rated.where(~out)), 0.0, None
    if trial is not None:
        tried = materialize(trial.predict_numbered(rated.where(out)).select("rating", "predicted"), "stars")

        def off(name: str) -> Column:
            return F.col(name) - F.lit(trial.mean)
        sums = tried.agg(F.sum(off("rating") * off("predicted")).alias("both"), F.sum(off("predicted") ** 2).alias("own")).first()
        if sums.own is not None:
            trust = min(1.0, max(0.0, sums.both / sums.own)) if sums.own else 0.0
            shrunk = F.lit(trial.mean) + F.lit(trust) * off("predicted")
            error = prediction_error(tried.withColumn("predicted", shrunk), trial.mean)
    return _learn(rated, trust), error
