"""Erasing reviewers, on made-up reviews and against the batch figures of the lines that stay."""

import json

from pyspark.sql import functions as F

from edge_rows import review_lines
from shelfwise.operators import ratings
from shelfwise.plans import erasure
from shelfwise.sources.reviews import parse_review_lines, valid_reviews


def tables(store):
    return [sorted(map(tuple, store.read(name).collect()), key=repr) for name in ("lines", "products")]


def line(asin, person, **more):
    return json.dumps({"asin": asin, "reviewerID": person} | more)


LINES = [line("A", "ann", overall=5), line("A", "ann", overall=5), line("A", "bob", overall=2), line("B", "ann"),
         line("C", "bob", reviewText="as ann says", overall=4), line("C", "Ann", overall=1), line("C", " ann", overall=3),
         line("D", "", overall=3), line("D", None, overall=3), line("D", 7, overall=3), line("D", "cat", overall=1),
         "broken, by ann", '{"reviewerID":"ann"}', "broken, by dan", ""]


def test_made_up_reviews(spark, tmp_path):
    lines = review_lines(spark, LINES)
    together, apart = (erasure.store_reviews(lines, str(tmp_path / name)) for name in ("together", "apart"))
    before = tables(apart)
    got, folders = erasure.erase(together, ["ann", "cat", "ann", None, "", "nobody"])
    assert sorted(map(tuple, got.collect())) == [("A", 2, 1, 0.67), ("B", 1, 0, None), ("D", 1, 3, 1.5)]
    assert folders
    assert {row.rejected for row in together.read("lines").where("reason is not null").collect()} == {"broken, by dan", ""}
    for people in ([], [None, ""], ["nobody"]):
        changed, folders = erasure.erase(apart, people)
        assert changed.collect() == [] and folders == [] and tables(apart) == before
    for person in ("cat", "ann", "ann"):
        last, _ = erasure.erase(apart, [person])
    assert last.collect() == []
    assert tables(apart) == tables(together)


def test_given_reviews(spark, odd):
    lines = spark.read.parquet(f"{odd}/review_json.parquet")
    parsed = parse_review_lines(lines)
    people = [row.reviewer_id for row in parsed.where("reject_reason is null and reviewer_id is not null")
              .groupBy("reviewer_id").count().orderBy(F.desc("count"), "reviewer_id").limit(3).collect()]
    got = {row.asin: (row.erased, row.review_count, row.score) for row in erasure.erase_reviewers(spark, odd, people).collect()}
    valid = valid_reviews(lines)
    theirs = {row.asin: row["count"] for row in valid.where(F.col("reviewer_id").isin(people)).groupBy("asin").count().collect()}
    rest = valid.where(~F.coalesce(F.col("reviewer_id").isin(people), F.lit(False)))
    counts = {row.asin: row.review_count for row in ratings.review_count(rest).collect()}
    scores = {row.asin: row.score for row in ratings.product_scores(rest).collect()}
    assert got == {asin: (erased, counts.get(asin, 0), scores.get(asin)) for asin, erased in theirs.items()}
