"""Per-product catalogue tables: related lists, metadata, display cards.

Input is parsed valid catalogue records (``shelfwise.sources.catalog``).
When a product has several records, every table picks one repeatably: the
smallest value by a stated ordering, never the first one shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def card_qualifies():
    first = F.get(F.col("image"), 0)
    return F.col("title").isNotNull() & (
        F.col("image_is_list").isNull() | (F.col("image_is_list") & first.isNotNull()))


def per_product(records: DataFrame) -> DataFrame:
    """Every per-product choice in one aggregation (one shuffle of the catalogue).

    Columns: asin, ``_rel`` (related, neg_bought) of the qualifying record
    with the smallest list, ``_meta`` (title, imgUrl), ``_card`` (title,
    imageURL); a choice is null when no record qualifies for it.  The
    related, metadata and card tables are projections of this one frame, so
    jobs reading several of them share its exchange.
    """
    bought_len = F.size(F.coalesce(F.col("also_bought"), F.array().cast("array<string>")))
    rel = F.when(F.col("related_ok"), F.struct(F.col("related"), (-bought_len).alias("neg_bought")))
    meta = F.struct(F.col("title"), F.col("imUrl").alias("imgUrl"))
    card = F.when(card_qualifies(), F.struct(
        F.col("title"), F.coalesce(F.get(F.col("image"), 0), F.lit("")).alias("imageURL")))
    return records.groupBy("asin").agg(F.min(rel).alias("_rel"), F.min(meta).alias("_meta"),
                                       F.min(card).alias("_card"))


def related_of(products: DataFrame) -> DataFrame:
    """(asin, related) from the choices of ``per_product``."""
    return products.where("_rel is not null").select("asin", F.col("_rel.related").alias("related"))


def metadata_of(products: DataFrame) -> DataFrame:
    """(asin, title, imgUrl) from the choices of ``per_product``."""
    return products.select("asin", "_meta.title", "_meta.imgUrl")


def chosen_related(records: DataFrame) -> DataFrame:
    """(asin, related, bought_len) of the record each product's list comes from.

    Among records that qualify, the smallest list wins (element by element in
    byte order, a proper prefix first); between records giving the same list,
    the one with the longest also_bought.  ``bought_len`` says how many of the
    leading elements came from also_bought.
    """
    return (per_product(records).where(F.col("_rel").isNotNull())
            .select("asin", F.col("_rel.related").alias("related"),
                    (-F.col("_rel.neg_bought")).alias("bought_len")))


def related_products(records: DataFrame) -> DataFrame:
    """(asin, related): also_bought then also_viewed, order and repeats kept."""
    return related_of(per_product(records))


def product_metadata(records: DataFrame) -> DataFrame:
    """(asin, title, imgUrl): the smallest (title, imgUrl) pair, null smallest."""
    return metadata_of(per_product(records))


def product_cards(records: DataFrame) -> DataFrame:
    """(asin, title, imageURL) for titled products with a usable image list.

    A record qualifies with a title and an image list that is absent, or
    non-empty with a non-null first entry; ``imageURL`` is that first entry
    or ''.
    """
    return (per_product(records).where(F.col("_card").isNotNull())
            .select("asin", "_card.title", "_card.imageURL"))


def first_per_key(records: DataFrame) -> DataFrame:
    """(asin, value, records, distinct_values): the smallest raw line per product."""
    return records.groupBy("asin").agg(
        F.min("value").alias("value"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("value").alias("distinct_values"))


def duplicate_catalog_keys(records: DataFrame) -> DataFrame:
    """Products with more than one valid record, and how much they disagree."""
    return (records.groupBy("asin").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_distinct("title").alias("titles"))
        .where(F.col("records") > 1))


def catalog_asins(records: DataFrame) -> DataFrame:
    """The distinct product ids that have a valid record."""
    return per_product(records).select("asin")
