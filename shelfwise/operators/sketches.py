"""Bounded-memory estimates: distinct reviewers, heavy products.

Both are mergeable summaries: each task summarises its rows, and summaries
are combined, so a product with a large share of all reviews never becomes
one large group.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's task code by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HyperLogLog register count exponent: 2^14 registers, about 0.8% relative
# standard error; exact (list mode) for small counts.
HLL_LG_K = 14


def distinct_reviewers(reviews: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(asin, reviewers_est): HyperLogLog estimate of distinct reviewer ids.

    A sketch filled row by row estimates from its history; the union with
    itself estimates from its registers alone, which no order of rows changes.
    """
    named = reviews.where(F.col("reviewer_id").isNotNull())
    sketch = F.hll_sketch_agg(F.col("reviewer_id"), lg_k)
    return named.groupBy("asin").agg(sketch.alias("sketch")).select(
        "asin", F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).alias("reviewers_est"))


def misra_gries(keys: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition's keys, plus its exact row count.

    Keeps at most ``capacity`` counters; every estimate undercounts by at most
    rows / (capacity + 1).  Batches are counted with pandas and merged into
    the running summary by the standard merge (add, then subtract the
    (capacity+1)-th largest count).
    """
    counters = pd.Series(dtype="int64")
    rows = 0
    for batch in keys:
        rows += len(batch)
        counts = batch["asin"].value_counts()
        counters = counters.add(counts, fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    out = pd.DataFrame({"asin": counters.index.astype(object), "est": counters.values.astype("int64"),
                        "rows": 0})
    total = pd.DataFrame({"asin": [None], "est": [0], "rows": [rows]})
    yield pd.concat([out, total], ignore_index=True)


def heavy_products(reviews: DataFrame, share: float = 0.01, slack: float = 0.001,
                   capacity: int | None = None) -> DataFrame:
    """(asin, reviews_est, share) for products with at least ``share`` of rows.

    One pass over the reviews: every partition emits a Misra-Gries summary with
    ``capacity > 1/slack`` counters and its row count; summaries are summed
    per product.  Estimates undercount by at most slack * N, so keeping
    estimates >= (share - slack) * N lists every product at or above the
    share and none below share - slack.
    """
    cap = capacity or int(1.0 / slack) + 1
    summaries = reviews.select("asin").mapInPandas(
        lambda it: misra_gries(it, cap), "asin string, est long, rows long")
    # At most ``cap`` rows per input partition: small, so it is materialised
    # once (reliable checkpoint) and the total row count read as one scalar.
    totals = (summaries.groupBy("asin").agg(F.sum("est").alias("est"), F.sum("rows").alias("rows"))
              .checkpoint())
    n = totals.where(F.col("asin").isNull()).select("rows").first()
    n = n["rows"] if n else 0
    heavy = totals.where(F.col("asin").isNotNull() & (F.col("est") >= F.lit((share - slack) * n)))
    return heavy.select("asin", F.col("est").alias("reviews_est"),
                        (F.col("est") / F.lit(float(n) if n else None)).alias("share"))
