"""Jobs about the people who review: their next product, their taste, and what they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import copies, evaluation, keywords, personal, stars, taste
from shelfwise.plans import inputs
from shelfwise.session import new_run_dir
from shelfwise.sources.reviews import distinct_texts, opinions, review_texts


def evaluate_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank of each reviewer's latest product among the recommendations for the others.

    The share of hidden products that were recommended is stored beside the result.
    """
    products = evaluation.reviewed_products(inputs.reviews(spark, tables_dir))
    run = new_run_dir(spark, "evaluation")
    evaluation.evaluate(products, inputs.related(spark, tables_dir), inputs.scores(spark, tables_dir)).write.parquet(
        f"{run}/ranks")
    ranks = spark.read.parquet(f"{run}/ranks")
    evaluation.recommended_share(ranks).write.json(f"{run}/share")
    return ranks


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating of each reviewer's latest product, and what their other ratings let expect.

    The learned model is stored, and with it its error beside that of the mean rating.
    """
    rated = inputs.reviews(spark, tables_dir).where(
        (F.col("overall") >= taste.LOWEST) & (F.col("overall") <= taste.HIGHEST)
        & F.col("reviewer_id").isNotNull() & F.col("unix_time").isNotNull())
    run = new_run_dir(spark, "predictions")
    rated.groupBy("reviewer_id", "asin").agg(F.avg("overall").alias("rating"), F.min("unix_time").alias("day")).write.parquet(
        f"{run}/ratings")
    ratings = spark.read.parquet(f"{run}/ratings")
    hidden = evaluation.hidden_products(ratings).select("reviewer_id", F.col("hidden").alias("asin"))
    model = taste.learn_taste(ratings.join(hidden, ["reviewer_id", "asin"], "left_anti"))
    asked = ratings.join(hidden, ["reviewer_id", "asin"]).select("reviewer_id", "asin", "rating")
    if model is None:
        return asked.withColumn("predicted", F.col("rating"))
    model.save(f"{run}/model")
    stored = taste.TasteModel.load(spark, f"{run}/model")
    stored.predict(asked).write.parquet(f"{run}/predicted")
    predicted = spark.read.parquet(f"{run}/predicted")
    taste.prediction_error(predicted, stored.mean).write.json(f"{run}/error")
    return predicted


def personal_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each reviewer that suit their taste and that they have not reviewed yet."""
    run = new_run_dir(spark, "personal")
    (inputs.reviews(spark, tables_dir).where("reviewer_id is not null").groupBy("reviewer_id", "asin")
     .agg(F.avg(F.when(F.col("overall").between(taste.LOWEST, taste.HIGHEST), F.col("overall"))).alias("rating"))
     .write.parquet(f"{run}/reviewed"))
    reviewed = spark.read.parquet(f"{run}/reviewed")
    model = taste.learn_taste(reviewed.where("rating is not null"))
    if model is None:
        return spark.createDataFrame([], "reviewer_id string, rank int, asin string, predicted double")
    return personal.recommend_by_taste(model, reviewed)


def rate_unrated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stars that the words of each review without a usable rating let expect.

    The learned model is stored, and with it its error beside that of the mean rating.
    """
    run = new_run_dir(spark, "stars")
    opinions(inputs.review_lines(spark, tables_dir)).write.parquet(f"{run}/opinions")
    given = spark.read.parquet(f"{run}/opinions")
    model, error = stars.learn_stars(given.where(F.col("rating").between(taste.LOWEST, taste.HIGHEST)))
    if model is None:
        return spark.createDataFrame([], "file string, line_no bigint, asin string, predicted double")
    model.save(f"{run}/model")
    if error is not None:
        error.write.json(f"{run}/error")
    return stars.StarModel.load(spark, f"{run}/model").predict(given.where("rating is null")).select(
        "file", "line_no", "asin", "predicted")


def copied_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews by different people with nearly the same text, in groups."""
    return copies.copied_texts(review_texts(inputs.review_lines(spark, tables_dir)))


def review_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set each product's reviews apart."""
    return keywords.review_keywords(distinct_texts(inputs.review_lines(spark, tables_dir)))
