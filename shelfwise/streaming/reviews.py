"""Streaming review jobs: counts, ratings, scores, monthly volume, quarantine.

Sources are folders of raw review-line files (Parquet with file, line_no,
ingested_at, value) that grow as deliveries arrive.  State lives in the
checkpoint's state store (RocksDB when configured), keyed by product, so
it is the size of the output table; no watermark is used because late
reviews, however late, must still update their product and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.numbers import product_score, two_decimals, utc_date
from shelfwise.operators.ratings import mean_rating, rating_totals
from shelfwise.sources.reviews import parse_review_lines
from shelfwise.streaming import keyed_log

RAW_REVIEW_SCHEMA = "file string, line_no bigint, ingested_at timestamp, value string"


def review_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(RAW_REVIEW_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
            .parquet(source_dir))


def _start(frame: DataFrame, table_dir: str, checkpoint_dir: str, name: str, *keys: str) -> StreamingQuery:
    return (frame.writeStream.outputMode("update").queryName(name)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda batch, batch_id: keyed_log.append_batch(batch, batch_id, table_dir, list(keys)))
            .trigger(availableNow=True).start())


def start_review_counts(spark: SparkSession, source_dir: str, table_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Running valid-review counts per product."""
    valid = parse_review_lines(review_line_stream(spark, source_dir, files_per_batch)).where(
        F.col("reject_reason").isNull())
    counts = valid.groupBy("asin").agg(F.count(F.lit(1)).alias("review_count"))
    return _start(counts, table_dir, checkpoint_dir, "review_counts", "asin")


def read_review_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return keyed_log.current(spark, table_dir, ["asin"], ["review_count"])


def start_rating_totals(spark: SparkSession, source_dir: str, table_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Running (n, total) of usable ratings per product, with mean and score.

    Each changed product is written with its two-decimal mean and score; a
    product whose mean + n is zero is written with a null score.
    """
    rated = parse_review_lines(review_line_stream(spark, source_dir, files_per_batch)).where(
        F.col("reject_reason").isNull() & F.col("overall").isNotNull())
    totals = rating_totals(rated)
    mean = mean_rating(totals)
    out = totals.select("asin", "n", "total", two_decimals(mean).alias("average_rating"),
                        two_decimals(product_score(mean, F.col("n"))).alias("score"))
    return _start(out, table_dir, checkpoint_dir, "rating_totals", "asin")


def read_average_rating(spark: SparkSession, table_dir: str) -> DataFrame:
    return keyed_log.current(spark, table_dir, ["asin"], ["average_rating"])


def read_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return keyed_log.current(spark, table_dir, ["asin"], ["score"], present="score")


def start_monthly_reviews(spark: SparkSession, source_dir: str, table_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Review and rated counts per product and UTC calendar month of the review."""
    timed = parse_review_lines(review_line_stream(spark, source_dir, files_per_batch)).where(
        F.col("reject_reason").isNull() & F.col("unix_time").isNotNull())
    month = F.trunc(utc_date(F.col("review_time")), "month")
    monthly = timed.groupBy("asin", month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("rated"))
    return _start(monthly, table_dir, checkpoint_dir, "monthly_reviews", "asin", "month")


def read_monthly_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    return keyed_log.current(spark, table_dir, ["asin", "month"], ["reviews", "rated"])


def start_review_rejects(spark: SparkSession, source_dir: str, table_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Append every unusable line to the quarantine (exactly-once file sink)."""
    rejects = (parse_review_lines(review_line_stream(spark, source_dir, files_per_batch))
               .where(F.col("reject_reason").isNotNull())
               .select("file", "line_no", F.col("reject_reason").alias("reason")))
    return (rejects.writeStream.outputMode("append").format("parquet").queryName("review_rejects")
            .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_review_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir)
