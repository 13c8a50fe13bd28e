"""Catalogue lines: raw JSON lines -> typed product records and rejects.

Each consumer checks only the fields it reads: a wrongly typed ``related``
drops a record from the related lists but not from metadata.  ``related``
and ``image`` are therefore parsed a second time, from their JSON text, with
their own typed schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.lists import concat_lists
from shelfwise.functions.numbers import usable_number
from shelfwise.sources.json_lines import (STRICT_JSON, is_quoted, parsed_once, reject_reason, string_fields,
                                          string_value)
from shelfwise.working import materialize

# Top-level catalogue fields the jobs read.
CATALOG_FIELDS = string_fields("asin", "title", "imUrl", "image", "price", "related")

# The lists inside ``related`` as JSON text; other keys (bought_together, ...) are ignored.
RELATED_FIELDS = string_fields("also_bought", "also_viewed")

_IS_OBJECT = r"^\{"
_IS_LIST = r"^\["

#: A JSON list of strings, and one of strings and nulls.
_STRINGS = r'^\[\s*(?:"(?:[^"\\]++|\\.)*+"\s*(?:,\s*(?=")|(?=\])))*+\]$'
_STRINGS_OR_NULLS = r'^\[\s*(?:(?:"(?:[^"\\]++|\\.)*+"|null)\s*(?:,\s*(?=["n])|(?=\])))*+\]$'
_STRING_FIRST = r'^\[\s*"'


def _list(text: Column) -> Column:
    """The elements of a JSON list as text; null when it is no list."""
    return F.when(text.rlike(_IS_LIST), F.from_json(text, T.ArrayType(T.StringType()), STRICT_JSON))


def _usable_list(text: Column) -> Column:
    """Whether a list is absent, null, or holds only strings."""
    return text.isNull() | text.rlike(_STRINGS)


def parse_catalog_records(raw: DataFrame, keep: tuple[str, ...] = ("file", "line_no", "dumped_at")
                          ) -> DataFrame:
    """One row per raw line with typed fields and ``reject_reason``.

    Columns: the ``keep`` lineage columns, value, asin, title, imUrl, image,
    image_is_list (null when image is absent or null, false when it is not a
    list), all_images (the list if it holds only strings and nulls), also_bought, also_viewed, related_ok, related, price,
    reject_reason (null for a valid record).
    """
    parsed = raw.select(*keep, "value", parsed_once(F.col("value"), CATALOG_FIELDS).alias("_c"))
    line, record = F.col("value"), F.col("_c")
    image_is_list = record.image.rlike(_IS_LIST) & ~is_quoted(line, "image")
    related_is_object = F.coalesce(record.related.rlike(_IS_OBJECT) & ~is_quoted(line, "related"), F.lit(False))
    with_rel = parsed.select(
        *keep, "value", "_c", image_is_list.alias("image_is_list"),
        F.when(related_is_object, F.from_json(record.related, RELATED_FIELDS, STRICT_JSON)).alias("_rel"))
    bought, viewed = _list(F.col("_rel.also_bought")), _list(F.col("_rel.also_viewed"))
    related_ok = (F.col("_rel").isNotNull() & _usable_list(F.col("_rel.also_bought"))
                  & _usable_list(F.col("_rel.also_viewed")))
    # a first element of another type counts as none
    images = _list(record.image)
    image = F.when(F.col("image_is_list"), F.when(
        record.image.rlike(_STRING_FIRST) | (F.size(images) == 0), images).otherwise(F.array(F.lit(None).cast("string"))))
    return with_rel.select(
        *keep, "value",
        F.col("_c.asin").alias("asin"),
        string_value(line, record, "title").alias("title"),
        string_value(line, record, "imUrl").alias("imUrl"),
        image.alias("image"), "image_is_list",
        F.when(record.image.rlike(_STRINGS_OR_NULLS), images).alias("all_images"),
        bought.alias("also_bought"), viewed.alias("also_viewed"),
        related_ok.alias("related_ok"),
        F.when(related_ok, concat_lists(bought, viewed))
         .alias("related"),
        F.when(~is_quoted(line, "price"), usable_number(F.col("_c.price"))).alias("price"),
        reject_reason(F.col("value"), F.col("_c")).alias("reject_reason"),
    )


def valid_records(raw: DataFrame) -> DataFrame:
    """Parsed valid catalogue records (rejected lines removed)."""
    return parse_catalog_records(raw).where(F.col("reject_reason").isNull())


def string_ids(raw: DataFrame, length: int) -> DataFrame:
    """``(asin)``: the distinct ids that valid records give as strings of ``length`` characters."""
    record = raw.select("value", parsed_once(F.col("value"), string_fields("asin")).alias("_c"))
    asin = string_value(F.col("value"), F.col("_c"), "asin")
    return record.select(asin.alias("asin")).where(F.char_length("asin") == length).distinct()


def catalog_rejects(raw: DataFrame) -> DataFrame:
    return (parse_catalog_records(raw).where(F.col("reject_reason").isNotNull())
            .select("file", "line_no", F.col("reject_reason").alias("reason")))


def _published(records: DataFrame) -> DataFrame:
    return records.select(
        "file", "line_no", "dumped_at", "asin", "title", "imUrl",
        F.when(F.col("image_is_list"), F.col("all_images")).alias("image"), "also_bought", "also_viewed", "related_ok",
        "price")


def typed_catalog(raw: DataFrame) -> DataFrame:
    """Valid records in the published nested layout, with lineage."""
    return _published(valid_records(raw))


def write_typed_catalog(raw: DataFrame, path: str, rejects_path: str) -> None:
    """Store the typed records, and the quarantine of unusable lines, from one parse of each line."""
    parsed = materialize(parse_catalog_records(raw).drop("value", "related"), "parsed_catalog")
    _published(parsed.where("reject_reason is null")).write.mode("errorifexists").parquet(path)
    (parsed.where("reject_reason is not null").select("file", "line_no", F.col("reject_reason").alias("reason"))
     .write.mode("errorifexists").parquet(rejects_path))
