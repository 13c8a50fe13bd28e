"""Damaged product ids and the catalogue products that they mean.

Ids lose their leading zeros or their last character where a program took them
for numbers, and gain blanks or lower case where people typed them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a whole id.
ID_LENGTH = 10


def _keys(*keys: tuple[int, int, Column]) -> Column:
    """Ways to find a product: how good the way is, how many characters it compares, and those."""
    return F.array(*[F.struct(F.lit(way).alias("way"), F.lit(size).alias("size"), key.alias("key"))
                     for way, size, key in keys])


def repaired_ids(given: DataFrame, known: DataFrame) -> DataFrame:
    """``(asin, product)`` for every id of ``given`` that is damaged and fits a product of ``known``.

    An id fits a product that it equals without outer blanks and in upper
    case.  If there is none, a number fits the products that begin with it
    after leading zeros, with or without a last character.  ``product`` is
    null where several products fit.
    """
    asin = F.col("asin")
    typed = F.translate(F.trim(asin), string.ascii_lowercase, string.ascii_uppercase)
    number = F.when(asin.rlike(rf"^[0-9]{{1,{ID_LENGTH - 1}}}\z"), asin)
    damaged = given.select("asin").where("asin is not null").distinct().join(known, "asin", "left_anti")
    ways = damaged.select("asin", F.inline(_keys(
        (1, ID_LENGTH, typed), (2, ID_LENGTH, F.lpad(number, ID_LENGTH, "0")),
        (2, ID_LENGTH - 1, F.lpad(number, ID_LENGTH - 1, "0"))))).where("key is not null")
    products = known.select(F.col("asin").alias("product"), F.inline(_keys(
        (0, ID_LENGTH, asin), (0, ID_LENGTH - 1, F.substring(asin, 1, ID_LENGTH - 1))))).drop("way")
    fits = ways.join(products, ["size", "key"]).groupBy("asin", "way").agg(
        F.min("product").alias("product"), F.max("product").alias("last"))
    return (fits.groupBy("asin").agg(F.min(F.struct("way", "product", "last")).alias("_fit"))
            .select("asin", F.when(F.col("_fit.product") == F.col("_fit.last"), F.col("_fit.product")).alias("product")))
