"""Words of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters, marks and decimal digits of any script.
_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order and in lower case, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))
