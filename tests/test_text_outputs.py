"""Results published as text come back as they were."""

import pytest
from pyspark.sql import functions as F

from compare import diff
from shelfwise.operators.sketches import distinct_reviewers
from shelfwise.sources import keyed_text as kt

PUBLISHED = {f"publish_{name}": name for name in (
    "review_count", "average_rating", "product_scores", "related_products", "product_metadata", "product_cards",
    "recommend_all", "recommendations_json")} | {"publish_catalog_dump": "normalize_catalog_dump"}


def test_any_id_survives(spark, tmp_path):
    rows = [("C\tD", ["x", "", "y"]), ("", []), ("50%2C", [""]), ("line\nbreak\r", ["p,q", "[r]", "%", "%2C", "\t\\"]),
            ("é,日本", ["a b", "%25"])]
    path = str(tmp_path / "lists")
    kt.write_keyed_text(spark.createDataFrame(rows, "id string, ids array<string>"), "id", kt.list_text(F.col("ids")), path)
    read = kt.read_keyed_text(spark, path).select("key", kt.parse_list_text(F.col("value")))
    assert sorted(map(tuple, read.collect())) == sorted(rows)


def test_reviewer_estimate_ignores_row_order(spark):
    ids = spark.range(100_000).select(F.lit("A").alias("asin"), F.col("id").cast("string").alias("reviewer_id"))
    found = {distinct_reviewers(ids.repartition(3).sortWithinPartitions(order)).first().reviewers_est
             for order in (F.xxhash64("reviewer_id"), F.reverse("reviewer_id"), F.col("reviewer_id").desc())}
    assert len(found) == 1 and abs(found.pop() - 100_000) < 3_000
