"""Latest-record-wins merge of catalogue records from several sources.

A candidate carries its lineage (dumped_at, file, line_no); per product the
largest lineage wins.  The merge is a max, so it is idempotent, commutative
and associative: merging the same records again, or in another order,
changes nothing, which is what makes reruns and incremental upserts safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import literals
from shelfwise.sources.buckets import BucketedTables, Table, newest
from shelfwise.sources.catalog import valid_records

CANDIDATE_COLUMNS = ["asin", "source", "file", "line_no", "dumped_at", "title", "imUrl",
                     "related_ok", "related"]

_LINEAGE = ["dumped_at", "file", "line_no"]


def stored_catalogue(spark: SparkSession, base: str, **options: int) -> BucketedTables:
    """The merged catalogue stored below ``base``: its table ``catalog`` has one candidate per product."""
    schema = ("asin string, source string, file string, line_no bigint, dumped_at timestamp, title string, "
              "imUrl string, related_ok boolean, related array<string>")
    return BucketedTables(spark, base, {"catalog": Table(schema, newest(CANDIDATE_COLUMNS[1:], _LINEAGE))}, **options)


def as_candidates(records: DataFrame, source: str) -> DataFrame:
    """Parsed valid records in the candidate layout, tagged with their source."""
    return records.select("asin", F.lit(source).alias("source"), "file", "line_no", "dumped_at",
                          "title", "imUrl", "related_ok", "related")


def dump_records(lines: DataFrame) -> DataFrame:
    """The parsed records with an asin of a dump of Python literals."""
    return valid_records(literals.normalize_dump(lines).withColumnRenamed("json", "value"))


def dump_candidates(lines: DataFrame) -> DataFrame:
    """The same in the candidate layout."""
    return as_candidates(dump_records(lines), "dump")


def latest_per_product(candidates: DataFrame) -> DataFrame:
    """One row per asin: the candidate with the largest (dumped_at, file, line_no)."""
    winner = F.max(F.struct("dumped_at", "file", "line_no", "source", "title", "imUrl",
                            "related_ok", "related"))
    return (candidates.groupBy("asin").agg(winner.alias("_w"))
            .select("asin", *[F.col(f"_w.{c}").alias(c) for c in CANDIDATE_COLUMNS[1:]]))


def catalogue_view(merged: DataFrame) -> DataFrame:
    """The published columns of the merged catalogue."""
    return merged.select("asin", "source", "file", "line_no", "dumped_at", "title", "imUrl")


def refreshed_related(merged: DataFrame) -> DataFrame:
    """(asin, related) from each product's winning record, if it qualifies."""
    return merged.where(F.col("related_ok")).select("asin", "related")


def catalogue_changes(candidates: DataFrame, source: str) -> DataFrame:
    """What the candidates from ``source`` change in the catalogue, per product.

    Columns: asin, change (added or changed), title_changed, image_changed,
    related_added, related_removed.  Related ids are compared as sets, those of
    a record that does not qualify for the related lists are none.
    """
    record = F.struct(*_LINEAGE, "title", "imUrl", F.when(F.col("related_ok"), F.col("related")).alias("related"))
    both = candidates.groupBy("asin").agg(
        F.max(F.when(F.col("source") != source, record)).alias("old"), F.max(record).alias("new"))

    def ids(side: str) -> Column:
        return F.coalesce(F.col(f"{side}.related"), F.array().cast("array<string>"))

    changes = both.select(
        "asin", F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
        *[(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))).alias(alias)
          for name, alias in (("title", "title_changed"), ("imUrl", "image_changed"))],
        F.array_sort(F.array_except(ids("new"), ids("old"))).alias("related_added"),
        F.array_sort(F.array_except(ids("old"), ids("new"))).alias("related_removed"))
    return changes.where((F.col("change") == "added") | F.col("title_changed") | F.col("image_changed")
                         | (F.size("related_added") > 0) | (F.size("related_removed") > 0))
