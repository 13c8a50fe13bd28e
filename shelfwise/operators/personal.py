"""The products that each reviewer is expected to like best.

Products are taken in blocks of bounded size, the most promising first.  Every
reviewer's best so far are held against what the blocks still to come can
reach at most, and a reviewer whom none of them can improve is done.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.numbering import with_row_number
from shelfwise.operators.taste import HIGHEST, LOWEST, RANK, TasteModel
from shelfwise.working import materialize

# Ship this module's task code by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Products compared at once, and reviewers that a task compares with them at once.
BLOCK, PEOPLE = 50_000, 64

#: Within this distance of the lowest and highest rating, expectations bend towards it and never reach it.
BEND = 0.5

_STATE = "reviewer_id string, bias double, factors array<float>, asins array<string>, values array<double>, open boolean"


def _within_limits(value: Column) -> Column:
    """A rating between the limits that keeps the order of expectations beyond them."""
    top, bottom = HIGHEST - BEND, LOWEST + BEND
    return (F.when(value > top, HIGHEST - BEND * F.exp((top - value) / BEND))
            .when(value < bottom, LOWEST + BEND * F.exp((value - bottom) / BEND)).otherwise(value))


def _matrix(factors: pd.Series) -> np.ndarray:
    return np.array([np.zeros(RANK) if row is None else row for row in factors], np.float64).reshape(-1, RANK)


def _improver(products: pd.DataFrame, first: int, later: np.ndarray, trust: float, best: int):
    """A function for ``mapInPandas`` that lets the products of a block into each reviewer's list.

    ``later`` has one row per later block: its largest bias and its largest length of factors.
    """
    products = products.sort_values("asin", ignore_index=True)  # of equal values, the smallest id comes first
    asins, bias, factors = products.asin.to_numpy(), products.bias.to_numpy(), _matrix(products.factors)
    place = np.empty(len(products), np.int64)
    place[products.number.to_numpy() - first] = np.arange(len(products))

    def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for people in batches:
            for start in range(0, len(people), PEOPLE):
                part = people.iloc[start:start + PEOPLE].copy()
                tastes = _matrix(part.factors)
                values = np.round(bias + trust * (tastes @ factors.T), 9)
                reach = np.max(later[:, 0] + trust * np.linalg.norm(tastes, axis=1)[:, None] * later[:, 1], axis=1,
                               initial=-np.inf)
                lists = []
                for row, (seen, old, old_values, is_open) in enumerate(zip(part.seen, part.asins, part["values"], part.open)):
                    if not is_open:
                        lists.append((old, old_values, False))
                        continue
                    own = values[row]
                    if seen is not None:
                        own[place[np.asarray(seen, np.int64) - first]] = -np.inf
                    least = np.partition(own, -best)[-best] if len(own) > best else -np.inf
                    good = np.flatnonzero((own >= least) & (own > -np.inf))
                    good = good[np.argsort(-own[good], kind="stable")[:best]]
                    both = sorted([*zip(-np.asarray(old_values), old), *zip(-own[good], asins[good])])[:best]
                    lists.append(([asin for _, asin in both], [-value for value, _ in both],
                                  len(later) > 0 and (len(both) < best or -both[-1][0] <= reach[row] + 1e-6)))
                part["asins"], part["values"], part["open"] = map(list, zip(*lists))
                yield part.drop(columns="seen")
    return improve


def recommend_by_taste(model: TasteModel, reviewed: DataFrame, best: int = 10) -> DataFrame:
    """``(reviewer_id, rank, asin, predicted)``: the ``best`` products for everyone whom the model knows.

    Products of ``reviewed(reviewer_id, asin)`` are left out for their
    reviewer.  Whoever has reviewed nearly all products gets fewer.
    """
    length = F.sqrt(F.aggregate(F.coalesce("factors", F.array().cast("array<float>")), F.lit(0.0),
                                lambda total, x: total + x.cast("double") * x))
    usual = model.people.agg(F.coalesce(F.avg(length), F.lit(0.0))).first()[0]
    promising = model.products.withColumn("length", length).orderBy(
        F.desc(F.col("bias") + F.lit(model.trust * usual) * F.col("length")), "asin")
    products = materialize(with_row_number(promising, "number", "personal"), "personal")
    seen = materialize(reviewed.select("reviewer_id", "asin").distinct()
                       .join(products.select("asin", "number").hint("rebalance"), "asin").select("reviewer_id", "number"),
                       "personal")
    block = F.floor((F.col("number") - 1) / BLOCK)
    # one row per block
    tops = products.groupBy(block.alias("block")).agg(F.max("bias"), F.max("length")).orderBy("block").collect()
    reach = np.array([row[1:] for row in tops], np.float64).reshape(-1, 2)
    state = model.people.select("reviewer_id", "bias", "factors", F.array().cast("array<string>").alias("asins"),
                                F.array().cast("array<double>").alias("values"), F.lit(True).alias("open"))
    for number in range(len(tops)):
        first = number * BLOCK + 1
        inside = F.col("number").between(first, first + BLOCK - 1)
        held = products.where(inside).select("asin", "bias", "factors", "number").toPandas()  # BLOCK rows at most
        known = seen.where(inside).groupBy("reviewer_id").agg(F.collect_list("number").alias("seen"))
        improve = _improver(held, first, reach[number + 1:], model.trust, best)
        state = materialize(state.join(known, "reviewer_id", "left").select(*state.columns, "seen")
                            .mapInPandas(improve, _STATE), "personal")
        if state.where("open").isEmpty():
            break
    listed = state.select("reviewer_id", "bias", F.explode(F.arrays_zip("asins", "values")).alias("_one"))
    rated = listed.select("reviewer_id", F.col("_one.asins").alias("asin"),
                          _within_limits(F.lit(model.mean) + F.col("bias") + F.col("_one.values")).alias("predicted"))
    order = Window.partitionBy("reviewer_id").orderBy(F.desc("predicted"), "asin")
    return rated.select("reviewer_id", F.row_number().over(order).alias("rank"), "asin", "predicted")
