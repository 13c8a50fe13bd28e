"""Every version of a product's listing, with its period of validity.

Stored is the listing that holds from each moment at which records of a
product were dumped.  Between records of one moment the largest file and line
win, so records merge in any order and more than once.  Versions are read from
the moments, which lets a late file correct periods that were known before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sources.buckets import BucketedTables, Table, newest

#: What makes a listing a new version when it changes.
LISTING = ["title", "imUrl", "price"]

_LINEAGE = ["file", "line_no"]


def _last_of_moment(rows: DataFrame, keys: list[str]) -> DataFrame:
    return newest([*_LINEAGE, *LISTING], _LINEAGE)(rows, [*keys, "dumped_at"])


def stored_history(spark: SparkSession, base: str, **options: int) -> BucketedTables:
    """The history stored below ``base``; its table ``moments`` has one listing per product and moment."""
    schema = ("asin string, dumped_at timestamp, file string, line_no bigint, title string, imUrl string, price double")
    return BucketedTables(spark, base, {"moments": Table(schema, _last_of_moment)}, **options)


def load(history: BucketedTables, delivery: str, records: DataFrame) -> dict[str, int]:
    """Add a delivery of parsed valid records, early or late; one that is already there changes nothing."""
    return history.update(delivery, 1, {"moments": records.select("asin", "dumped_at", *_LINEAGE, *LISTING)})


def versions(moments: DataFrame) -> DataFrame:
    """``(asin, version, valid_from, valid_to, title, imUrl, price)``; ``valid_to`` is null for the last version."""
    # a product has as many rows as there were dumps, at most
    in_time = Window.partitionBy("asin").orderBy("dumped_at")

    def same(name: str) -> Column:
        return F.col(name).eqNullSafe(F.lag(name).over(in_time))

    kept = F.lag(F.lit(True)).over(in_time).isNotNull() & same("title") & same("imUrl") & same("price")
    changes = moments.withColumn("_kept", kept).where(~F.col("_kept"))
    return changes.select("asin", F.row_number().over(in_time).alias("version"), F.col("dumped_at").alias("valid_from"),
                          F.lead("dumped_at").over(in_time).alias("valid_to"), *LISTING)
