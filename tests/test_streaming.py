"""Tables that streams keep: compaction, replays and stops; all rows are made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from edge_rows import review_lines
from shelfwise.streaming import reviews as stream_reviews

SCHEMA = "asin string, n int"


def test_huge_ratings_have_a_mean(spark, tmp_path):
    review_lines(spark, ['{"asin":"A","overall":1e308}'] * 2).write.parquet(str(tmp_path / "in"))
    folders = [str(tmp_path / name) for name in ("in", "table", "checkpoint")]
    stream_reviews.start_rating_totals(spark, *folders).awaitTermination()
    assert stream_reviews.read_average_rating(spark, folders[1]).select(F.max("average_rating")).first()[0] == 1e308
