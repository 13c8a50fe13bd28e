"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shelfwise.functions.lists import concat_lists, parse_id_list
from shelfwise.functions.numbers import product_score, two_decimals, usable_number, utc_date

__all__ = ["concat_lists", "parse_id_list", "product_score",
           "two_decimals", "usable_number", "utc_date"]
