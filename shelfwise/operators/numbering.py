"""Numbering the rows of a large table without moving them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.working import materialize

#: ``monotonically_increasing_id`` holds the row number in this many low bits.
_ROW_BITS = 33


def with_row_number(frame: DataFrame, name: str, purpose: str) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in the order of the partitions and of the rows in them.

    Each partition numbers its own rows; the sizes of the partitions before
    it, one small row each, give the rest.
    """
    numbered = materialize(frame.withColumn("_place", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("_place", _ROW_BITS).alias("_part")
    sizes = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (numbered.withColumn("_part", part).join(before, "_part")
            .withColumn(name, F.col("_before") + within + 1).drop("_part", "_place", "_before"))
