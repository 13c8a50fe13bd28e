"""Review lines: raw delivered lines -> typed review records and rejects.

Input columns: ``file``, ``line_no``, ``ingested_at``, ``value`` (one raw
line).  A line is a valid review when it is one strict JSON object with a
non-null ``asin``.  The parse is a map-side projection: no shuffle, and the
Parquet scan reads only the columns listed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbers import usable_number, utc_date
from shelfwise.sources.json_lines import is_quoted, parsed_once, reject_reason, string_fields, string_value
from shelfwise.working import materialize

# Top-level review fields the jobs read; everything else in a line is ignored.
REVIEW_FIELDS = string_fields("asin", "overall", "reviewerID", "unixReviewTime")

_INTEGER_TEXT = r"^-?[0-9]+$"

#: Seconds since 1970 that a timestamp can hold: years 1 to 9999.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def parse_review_lines(raw: DataFrame) -> DataFrame:
    """One row per raw line with typed fields and ``reject_reason``.

    Columns: file, line_no, ingested_at, value, asin, overall (usable rating
    or null), reviewer_id, unix_time (integer seconds or null), review_time,
    reject_reason (null for a valid review).
    """
    rec = parsed_once(F.col("value"), REVIEW_FIELDS)
    parsed = raw.select("file", "line_no", "ingested_at", "value", rec.alias("_r"))
    whole = F.when(F.col("_r.unixReviewTime").rlike(_INTEGER_TEXT) & ~is_quoted(F.col("value"), "unixReviewTime"),
                   F.col("_r.unixReviewTime").try_cast("bigint"))
    unix_time = F.when(whole.between(_FIRST_SECOND, _LAST_SECOND), whole)
    return parsed.select(
        "file", "line_no", "ingested_at", "value",
        F.col("_r.asin").alias("asin"),
        usable_number(F.col("_r.overall")).alias("overall"),
        string_value(F.col("value"), F.col("_r"), "reviewerID").alias("reviewer_id"),
        unix_time.alias("unix_time"),
        F.timestamp_seconds(unix_time).alias("review_time"),
        reject_reason(F.col("value"), F.col("_r")).alias("reject_reason"),
    )


def valid_reviews(raw: DataFrame) -> DataFrame:
    """Parsed valid reviews (rejected lines removed)."""
    return parse_review_lines(raw).where(F.col("reject_reason").isNull())


def review_texts(raw: DataFrame) -> DataFrame:
    """``(file, line_no, asin, reviewer_id, text)`` of valid reviews that give reviewer and text as strings.

    Repeated rows of one file and line count once.
    """
    fields = string_fields("asin", "reviewerID", "reviewText")
    parsed = raw.select("file", "line_no", "value", parsed_once(F.col("value"), fields).alias("_r"))
    read = parsed.where("_r.asin is not null").select(
        "file", "line_no", F.col("_r.asin").alias("asin"),
        *[string_value(F.col("value"), F.col("_r"), name).alias(alias)
          for name, alias in (("reviewerID", "reviewer_id"), ("reviewText", "text"))])
    return read.where("reviewer_id is not null and text is not null").dropDuplicates(["file", "line_no"])


def distinct_texts(raw: DataFrame) -> DataFrame:
    """``(asin, text)`` of valid reviews that give a text as a string; equal lines count once."""
    parsed = raw.select("value", parsed_once(F.col("value"), string_fields("asin", "reviewText")).alias("_r"))
    text = string_value(F.col("value"), F.col("_r"), "reviewText")
    return (parsed.where("_r.asin is not null")
            .select(F.col("_r.asin").alias("asin"), text.alias("text"), F.sha2("value", 256).alias("line"))
            .where("text is not null").dropDuplicates(["line"]).drop("line"))


def opinions(raw: DataFrame) -> DataFrame:
    """``(file, line_no, asin, text, rating)`` of valid reviews that give a text as a string, repeated rows included.

    ``rating`` is null without a usable one.
    """
    fields = string_fields("asin", "overall", "reviewText")
    parsed = raw.select("file", "line_no", "value", parsed_once(F.col("value"), fields).alias("_r"))
    return parsed.where("_r.asin is not null").select(
        "file", "line_no", F.col("_r.asin").alias("asin"),
        string_value(F.col("value"), F.col("_r"), "reviewText").alias("text"),
        usable_number(F.col("_r.overall")).alias("rating")).where("text is not null")


def review_rejects(raw: DataFrame) -> DataFrame:
    """The quarantine: (file, line_no, reason) for every unusable line."""
    return (parse_review_lines(raw).where(F.col("reject_reason").isNotNull())
            .select("file", "line_no", F.col("reject_reason").alias("reason")))


#: The published record layout, without the partition column.
TYPED_REVIEW = ("file string, line_no bigint, ingested_at timestamp, asin string, overall double, "
                "reviewer_id string, review_time timestamp")


def write_typed_reviews(raw: DataFrame, path: str, rejects_path: str) -> None:
    """Store typed reviews partitioned by delivery day, and the quarantine.

    The delivery day is the UTC day of ``ingested_at``; partitioning by it
    lets later jobs prune whole days.  Each line is parsed once.
    """
    parsed = materialize(parse_review_lines(raw).drop("value", "unix_time"), "parsed_reviews")
    (parsed.where(F.col("reject_reason").isNull())
     .select("file", "line_no", "ingested_at", "asin", "overall", "reviewer_id", "review_time",
             utc_date(F.col("ingested_at")).alias("delivery_day"))
     .write.mode("errorifexists").partitionBy("delivery_day").parquet(path))
    (parsed.where(F.col("reject_reason").isNotNull())
     .select("file", "line_no", F.col("reject_reason").alias("reason"))
     .write.mode("errorifexists").parquet(rejects_path))
