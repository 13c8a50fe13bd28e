"""Array column expressions for related-id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_lists(first: Column, second: Column) -> Column:
    """``first`` followed by ``second``; a missing list counts as empty."""
    empty = F.array().cast("array<string>")
    return F.concat(F.coalesce(first, empty), F.coalesce(second, empty))


def parse_id_list(text: Column) -> Column:
    """Ids between the first ``[`` and the first ``]`` after it, split on commas.

    Empty pieces are dropped, so ``[]`` gives an empty list; text without a
    bracketed part gives an empty list too.
    """
    inner = F.regexp_extract(text, r"^[^\[]*\[([^\]]*)\]", 1)
    return F.filter(F.split(inner, ","), lambda s: s != F.lit(""))
