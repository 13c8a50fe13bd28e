"""Keyed text: ``key<TAB>value`` UTF-8 lines, written in byte order of the key.

The text writer is used rather than CSV, which would quote JSON values.
Writing sorts globally (a range exchange), so part files concatenate in key
order.  Ids may hold anything: characters that would end a key, a line or a
list element are written as ``%`` and two hexadecimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters with a meaning in the text and their codes; the percent sign comes first.
_KEY_CODES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D"}
_ITEM_CODES = _KEY_CODES | {",": "%2C"}

#: An empty id in a list; a percent sign never stands alone otherwise.
_EMPTY_ITEM = "%"


def _coded(text: Column, codes: dict[str, str]) -> Column:
    for plain, code in codes.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _decoded(text: Column, codes: dict[str, str]) -> Column:
    for plain, code in reversed(codes.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def write_keyed_text(df: DataFrame, key: str, value: Column, path: str) -> None:
    """Write ``key<TAB>value`` lines sorted by key; null values are written empty.

    The value must not hold line breaks.
    """
    line = F.concat_ws("\t", _coded(F.col(key), _KEY_CODES), F.coalesce(value.cast("string"), F.lit("")))
    df.orderBy(F.col(key)).select(line.alias("value")).write.mode("errorifexists").text(path)


def read_keyed_text(spark: SparkSession, path: str) -> DataFrame:
    """(key, value) per line: text before the first tab, and the rest."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(_decoded(F.get(parts, 0), _KEY_CODES).alias("key"),
                                        F.get(parts, 1).alias("value"))


def list_text(ids: Column) -> Column:
    """``[a,b,c]`` without quotes; an empty list is ``[]``."""
    items = F.transform(ids, lambda x: F.when(x == "", _EMPTY_ITEM).otherwise(_coded(x, _ITEM_CODES)))
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def parse_list_text(text: Column) -> Column:
    """The ids that ``list_text`` wrote."""
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    items = F.transform(F.split(inner, ","), lambda x: F.when(x == _EMPTY_ITEM, "").otherwise(_decoded(x, _ITEM_CODES)))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(items)
