"""Keyed text exports of the earlier system: ``asin<TAB>value`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.lists import parse_id_list
from shelfwise.functions.numbers import usable_number

REVIEW_COUNT = "review-count"
PRODUCT_SCORES = "product-scores"
RELATED_PRODUCTS = "related-products"
PRODUCT_METADATA = "product-metadata"


def read_exports(lines: DataFrame) -> DataFrame:
    """(export, line_no, kind, asin, value) for lines that carry a value.

    ``kind`` is the folder holding the file.  A trailing carriage return is
    dropped; a line needs a tab and a non-empty second field; later fields
    are ignored and text is otherwise kept as is.
    """
    text = F.regexp_replace(F.col("value"), "\r$", "")
    parts = F.split(text, "\t")
    return (lines.select(
        "export", "line_no",
        F.regexp_extract(F.col("export"), r"([^/]+)/[^/]*$", 1).alias("kind"),
        F.get(parts, 0).alias("asin"), F.get(parts, 1).alias("value"))
        .where(F.col("value").isNotNull() & (F.col("value") != "")))


def first_per_kind(exports: DataFrame, kind: str) -> DataFrame:
    """(asin, value) of one kind; for a key given twice the smaller line wins."""
    pick = F.min(F.struct("line_no", "export", "value"))
    return (exports.where(F.col("kind") == kind).groupBy("asin").agg(pick.alias("_p"))
            .select("asin", F.col("_p.value").alias("value")))


def legacy_scores(exports: DataFrame) -> DataFrame:
    """(asin, legacy_score): exported score as a double, null when not a number."""
    return first_per_kind(exports, PRODUCT_SCORES).select(
        "asin", usable_number(F.col("value")).alias("legacy_score"))


def legacy_related(exports: DataFrame) -> DataFrame:
    return first_per_kind(exports, RELATED_PRODUCTS).select(
        "asin", parse_id_list(F.col("value")).alias("related"))


def legacy_metadata(exports: DataFrame) -> DataFrame:
    title = F.get_json_object(F.col("value"), "$.title")
    return first_per_kind(exports, PRODUCT_METADATA).select("asin", title.alias("title"))

