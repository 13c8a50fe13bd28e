"""When a product's ratings changed for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_shifts(ratings: DataFrame, least: int = 10) -> DataFrame:
    """The day that best splits each product's ratings into an earlier and a later level.

    ``ratings`` has ``asin``, ``overall`` and ``day``.  A split's strength is
    how much it lowers the squared deviation from the mean, rounded to six
    decimals; the earliest of equally strong days wins.  Each part must hold at
    least ``least`` ratings; a product that no day can split has no row.
    """
    # days bound the window of a product, however many ratings it has
    daily = ratings.groupBy("asin", "day").agg(F.sum("overall").alias("total"), F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("asin")
    earlier = product.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.select(
        "asin", "day", F.sum("total").over(earlier).alias("total_before"), F.sum("n").over(earlier).alias("n_before"),
        F.sum("total").over(product).alias("total"), F.sum("n").over(product).alias("n"))
    parts = sums.withColumn("n_after", F.col("n") - F.col("n_before")).where(
        (F.col("n_before") >= least) & (F.col("n_after") >= least))
    means = parts.withColumn("before", F.col("total_before") / F.col("n_before")).withColumn(
        "after", (F.col("total") - F.col("total_before")) / F.col("n_after"))
    gap = F.col("after") - F.col("before")
    strength = F.round(F.col("n_before") * F.col("n_after") / F.col("n") * gap * gap, 6)
    best = means.groupBy("asin").agg(F.max(F.struct(
        strength.alias("strength"), (-F.unix_date("day")).alias("earliness"), "day", "before", "after", "n_before",
        "n_after")).alias("_best"))
    return best.select("asin", F.col("_best.day").alias("shift_day"), "_best.before", "_best.after",
                       F.col("_best.n_before").alias("ratings_before"), F.col("_best.n_after").alias("ratings_after"),
                       "_best.strength")
