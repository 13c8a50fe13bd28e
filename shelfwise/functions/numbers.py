"""Numeric column expressions: rating parsing, the score formula, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  "NaN", "Infinity", "" and words
# do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def usable_number(text: Column) -> Column:
    """The finite double held by ``text``, else null.

    ``text`` is a JSON number rendered as text or a JSON string; anything that
    is not a plain decimal number, or that overflows to infinity, is null.
    """
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def two_decimals(x: Column) -> Column:
    """Round to two decimals from the exact binary value, halves to even.

    ``format_number`` with an explicit pattern formats through
    ``java.text.DecimalFormat`` (HALF_EVEN on the exact binary value, no
    grouping separators), so 9/8 -> 1.12, 43/40 -> 1.07, 49/40 -> 1.23.
    ``round`` and ``bround`` work on the decimal expansion and disagree.
    """
    finite = F.when(F.abs(x) < F.lit(float("inf")), x)
    return F.call_function("format_number", finite, F.lit("0.00")).cast("double")


def product_score(mean: Column, n: Column) -> Column:
    """(mean * n) / (mean + n), unrounded; null when mean + n is zero."""
    n = n.cast("double")
    product = mean * n
    # the same value for a product beyond the range of doubles
    return F.when(F.abs(product) < F.lit(float("inf")), F.try_divide(product, mean + n)).otherwise(n / (1 + n / mean))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
