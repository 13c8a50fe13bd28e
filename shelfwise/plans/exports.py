"""Jobs over the earlier system's keyed text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import tables
from shelfwise.operators import recommend as rec
from shelfwise.plans import inputs
from shelfwise.sources import exports as exp


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exp.read_exports(tables.load(spark, tables_dir, tables.TEXT_EXPORTS))


def read_text_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (export, line_no, kind, asin, value) rows of the keyed exports."""
    return _exports(spark, tables_dir)


def recommend_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the request table from the exported lists, scores and titles alone."""
    exports = _exports(spark, tables_dir)
    scores = exp.legacy_scores(exports).select(
        "asin", F.coalesce(F.col("legacy_score"), F.lit(0.0)).alias("score"))
    return rec.recommend_batch(exp.legacy_related(exports), scores, exp.legacy_metadata(exports),
                               inputs.seed_requests(spark, tables_dir))


def export_score_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported versus freshly computed scores per product."""
    legacy = exp.legacy_scores(_exports(spark, tables_dir))
    fresh = inputs.scores(spark, tables_dir).withColumnRenamed("score", "new_score")
    both = legacy.join(fresh, "asin", "full")
    return both.select("asin", "legacy_score", "new_score",
                       (F.col("new_score") - F.col("legacy_score")).alias("diff"))
