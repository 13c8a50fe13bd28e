"""Sketch bounds and graph results checked against brute-force Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfwise.plans import inputs
from shelfwise.session import shared_dir
from shelfwise.working import kept_partitioning


@pytest.fixture(scope="module")
def review_rows(spark, small):
    return inputs.reviews(spark, small).select("asin", "overall", "reviewer_id").collect()


@pytest.fixture(scope="module")
def related_lists(spark, small):
    return {r["asin"]: list(r["related"]) for r in inputs.related(spark, small).collect()}


def test_kept_partitioning_spares_a_shuffle(spark):
    shared_dir(spark)
    with kept_partitioning(spark):
        dealt = spark.range(100).repartition(8, "id").sortWithinPartitions("id").checkpoint()
        plan = dealt.join(dealt.withColumnRenamed("id", "other"), F.col("id") == F.col("other"))._jdf.queryExecution()
        assert "Exchange hashpartitioning" not in plan.executedPlan().toString()
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
