"""Erasing people from stored reviews, and correcting the figures of what they reviewed.

Two tables are stored together.  ``lines`` holds typed reviews in buckets by
reviewer, so an erasure rewrites only the buckets of the people it names; lines
in quarantine have no reviewer and share the bucket of anonymous reviews.
``products`` holds the published count and score of each product.  Sums of
ratings cannot be taken apart exactly, so the figures of the products concerned
are reckoned anew from the reviews that stay.

Both tables change in one commit: a stop before it changes nothing, and a
repeated erasure finds nothing more to do.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numbers import product_score, two_decimals
from shelfwise.operators import ratings
from shelfwise.plans import inputs
from shelfwise.session import new_run_dir
from shelfwise.sources.buckets import BucketedTables, Table
from shelfwise.sources.reviews import parse_review_lines
from shelfwise.working import materialize

#: Reviewers to erase where the caller names none.
REQUESTED = ("AZQK7VHX3TPLMW", "AYRB2DNC8QJSEV", "AXWM5FPL1KHTZD")

_ERASURES = "erasures"


def _figures(reviews: DataFrame) -> DataFrame:
    stats = ratings.review_stats(reviews)
    mean = ratings.mean_rating(stats)
    scored = (F.col("n") > 0) & (mean + F.col("n") != 0)
    return stats.select("asin", "review_count", F.when(scored, two_decimals(product_score(mean, F.col("n")))).alias("score"))


def store_reviews(lines: DataFrame, base: str) -> BucketedTables:
    """Store raw review lines and the figures of their products below ``base``."""
    store = BucketedTables(lines.sparkSession, base, {
        "lines": Table("file string, line_no bigint, ingested_at timestamp, asin string, overall double, "
                       "reviewer_id string, unix_time bigint, rejected string, reason string", key="reviewer_id"),
        "products": Table("asin string, review_count bigint, score double"),
    })
    valid = F.col("reject_reason").isNull()
    typed = parse_review_lines(lines).select(
        "file", "line_no", "ingested_at",
        *[F.when(valid, F.col(name)).alias(name) for name in ("asin", "overall", "reviewer_id", "unix_time")],
        F.when(~valid, F.col("value")).alias("rejected"), F.col("reject_reason").alias("reason"))
    store.replace("lines", 1, {"lines": (typed, None)})
    store.replace("products", 1, {"products": (_figures(store.read("lines").where("reason is null")), None)})
    return store


def _of(people: list[str]) -> Column:
    """Whether a stored line is a review by one of ``people``, or a line in quarantine that names one."""
    named = reduce(or_, [F.contains("rejected", F.lit(person)) for person in people])
    return F.coalesce(F.when(F.col("reason").isNull(), F.col("reviewer_id").isin(people)).otherwise(named), F.lit(False))


def erase(store: BucketedTables, reviewers: Iterable[str | None]) -> tuple[DataFrame, list[str]]:
    """Erase ``reviewers``; returns the corrected products and the folders to delete.

    The products are ``(asin, erased, review_count, score)``.  The folders hold
    what the stored tables were before, so the people are gone from the disk
    only once they are deleted, which is left to the owner of the storage.
    Null and empty ids name nobody.
    """
    spark, people = store.spark, sorted({person for person in reviewers if person})
    if not people:
        return spark.createDataFrame([], "asin string, erased bigint, review_count bigint, score double"), []
    owners = spark.createDataFrame([(person,) for person in [*people, None]], "reviewer_id string")
    theirs = [row.bucket for row in owners.select(store.bucket("lines")).distinct().collect()]
    # counts only: no intermediate table holds what is to be erased
    gone = materialize(store.read("lines", theirs).where(_of(people)).groupBy(store.bucket("lines"), "asin")
                       .agg(F.count(F.lit(1)).alias("erased")), "erasure")
    touched = [row.bucket for row in gone.select("bucket").distinct().collect()]
    erased = gone.where("asin is not null").groupBy("asin").agg(F.sum("erased").alias("erased"))
    staying = store.read("lines").where(F.col("reason").isNull() & ~_of(people)).select("asin", "overall")
    figures = _figures(staying.join(erased.select("asin").hint("rebalance"), "asin", "left_semi"))
    corrected = materialize(erased.join(figures, "asin", "left").select(
        "asin", "erased", F.coalesce("review_count", F.lit(0)).alias("review_count"), "score"), "erasure")
    if not touched:
        return corrected, []
    products = [row.bucket for row in corrected.select(store.bucket("products")).distinct().collect()]
    kept = store.read("products", products).join(corrected, "asin", "left_anti").unionByName(
        corrected.where("review_count > 0").drop("erased"))
    replaced = store.replace(_ERASURES, (store.mark(_ERASURES) or 0) + 1, {
        "lines": (store.read("lines", touched).where(~_of(people)), touched), "products": (kept, products)})
    if not store.read("lines", theirs).where(_of(people)).isEmpty():
        raise RuntimeError("erased reviewers are still in the stored lines")
    return corrected, replaced


def erase_reviewers(spark: SparkSession, tables_dir: str, reviewers: Iterable[str | None] = REQUESTED) -> DataFrame:
    """Store all reviews, erase ``reviewers`` from them, and return the corrected products.

    The folders to delete are listed beside the stored tables.
    """
    base = new_run_dir(spark, "stored_reviews")
    corrected, replaced = erase(store_reviews(inputs.review_lines(spark, tables_dir), base), reviewers)
    if replaced:
        spark.createDataFrame([(path,) for path in replaced], "folder string").coalesce(1).write.json(f"{base}/to_delete")
    return corrected
