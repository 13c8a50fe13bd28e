"""The published snapshot, kept up to date from new deliveries alone.

Three tables are stored: ``scores``, ``related`` and ``metadata``.  Beside the
published value, each row keeps what merging needs: rating sums, or where the
winning catalogue record came from.  A refresh reads only lines delivered
since the last one, merges them per product, and replaces the tables together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import tables
from shelfwise.functions.numbers import product_score, two_decimals
from shelfwise.operators import ratings, upsert
from shelfwise.session import new_run_dir
from shelfwise.sources.buckets import BucketedTables, Table, newest
from shelfwise.sources.catalog import valid_records
from shelfwise.sources.reviews import valid_reviews
from shelfwise.working import materialize

#: The middle of the delivery year, up to which the first snapshot reaches.
DEFAULT_CUTOFF = dt.datetime(2014, 7, 1, tzinfo=dt.timezone.utc)

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_MICROSECOND = dt.timedelta(microseconds=1)
_FEED = "deliveries"
_SUMS = ["n", "total", "scaled"]
_LINEAGE = ["dumped_at", "file", "line_no"]


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    sums = rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _SUMS])
    mean = ratings.mean_rating(sums)
    return sums.withColumn("score", F.when(mean + F.col("n") != 0, two_decimals(product_score(mean, F.col("n")))))


def stored_snapshot(spark: SparkSession, base: str, **options: int) -> BucketedTables:
    """The snapshot tables below ``base``."""
    lineage = "asin string, dumped_at timestamp, file string, line_no bigint"
    return BucketedTables(spark, base, {
        "scores": Table("asin string, n bigint, total double, scaled double, score double", _summed),
        "related": Table(f"{lineage}, related array<string>", newest([*_LINEAGE, "related"], _LINEAGE)),
        "metadata": Table(f"{lineage}, title string, imgUrl string", newest([*_LINEAGE, "title", "imgUrl"], _LINEAGE)),
    }, **options)


def refresh(snapshot: BucketedTables, tables_dir: str, until: dt.datetime) -> dict[str, int]:
    """Apply all lines delivered up to ``until`` that the snapshot does not hold yet.

    A line counts as delivered at its ``ingested_at`` or ``dumped_at``; lines
    must not arrive with an earlier time than the last refresh.  Returns how many
    buckets of each table were rewritten.
    """
    spark, mark, end = snapshot.spark, snapshot.mark(_FEED), (until - _EPOCH) // _MICROSECOND

    def delivered(name: str, time: str) -> DataFrame:
        lines = tables.load(spark, tables_dir, name).where(F.col(time) <= F.timestamp_micros(F.lit(end)))
        return lines if mark is None else lines.where(F.col(time) > F.timestamp_micros(F.lit(mark)))

    reviews = valid_reviews(delivered(tables.REVIEW_LINES, "ingested_at"))
    records = upsert.as_candidates(valid_records(delivered(tables.CATALOG_LINES, "dumped_at")), "json").unionByName(
        upsert.dump_candidates(delivered(tables.CATALOG_DUMP, "dumped_at")))
    latest = materialize(upsert.latest_per_product(records), "updates")
    return snapshot.update(_FEED, end, {
        "scores": ratings.rating_totals(reviews).withColumn("score", F.lit(None).cast("double")),
        "related": latest.select("asin", *_LINEAGE, F.when(F.col("related_ok"), F.col("related")).alias("related")),
        "metadata": latest.select("asin", *_LINEAGE, "title", F.col("imUrl").alias("imgUrl")),
    })


def read_snapshot(snapshot: BucketedTables) -> DataFrame:
    """``(asin, score, related, title, imgUrl)``: every product with a score or a catalogue record."""
    scores = snapshot.read("scores").where("score is not null").select("asin", "score")
    related = snapshot.read("related").select("asin", "related")
    metadata = snapshot.read("metadata").select("asin", "title", "imgUrl")
    return (metadata.join(related, "asin", "left").join(scores, "asin", "full")
            .select("asin", "score", "related", "title", "imgUrl"))


def last_delivery(spark: SparkSession, tables_dir: str) -> dt.datetime | None:
    """When the newest line of the review and catalogue tables was delivered."""
    times = [tables.load(spark, tables_dir, name).agg(F.max(F.unix_micros(column)).alias("last")) for name, column in (
        (tables.REVIEW_LINES, "ingested_at"), (tables.CATALOG_LINES, "dumped_at"), (tables.CATALOG_DUMP, "dumped_at"))]
    last = times[0].union(times[1]).union(times[2]).agg(F.max("last")).first()[0]
    return None if last is None else _EPOCH + last * _MICROSECOND


def refresh_snapshot(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store a snapshot of everything delivered up to ``cutoff``, then refresh it with the later deliveries."""
    snapshot = stored_snapshot(spark, new_run_dir(spark, "snapshot"))
    refresh(snapshot, tables_dir, cutoff)
    last = last_delivery(spark, tables_dir)
    if last is not None and last > cutoff:
        refresh(snapshot, tables_dir, last)
    return read_snapshot(snapshot)
