"""Keyed tables stored in buckets, which an update rewrites only where it has rows.

A key's hash names its bucket.  An update merges its rows with the stored rows
of the buckets that they fall into, writes those below a new run folder, and
then commits by appending one line to the list of versions.  That line says,
for each table, which run holds each bucket, so all tables change together,
and a stop at any point before it leaves the last version in force.  Folders
that no version names any more are left for retention tooling.

Updates come from named feeds, numbered in rising order.  An update that the
current version already holds is skipped, so one can be repeated after a stop.
One writer at a time may update the tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.working import materialize

_VERSION = "version long, feeds map<string, long>, runs map<string, array<string>>"


@dataclass(frozen=True)
class Table:
    """The columns of a stored table, and how rows of one key become one row.

    A table that is only ever replaced by buckets needs no ``combine``.  ``key``
    stands where the table has another key than the tables beside it.
    """

    schema: str
    combine: Callable[[DataFrame, list[str]], DataFrame] | None = None
    key: str | None = None


class BucketedTables:
    """Tables with the column ``key``, stored together below ``base``.

    ``buckets`` counts for the first update only; a bucket should hold as much
    as one task can rewrite.
    """

    def __init__(self, spark: SparkSession, base: str, tables: dict[str, Table], key: str = "asin", buckets: int = 16):
        self.spark, self.base, self.tables, self.key = spark, base.rstrip("/"), tables, key
        self._buckets = buckets

    def _current(self) -> tuple[int, dict[str, int], dict[str, list[str | None]]]:
        try:
            versions = self.spark.read.schema(_VERSION).json(f"{self.base}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}, {name: [None] * self._buckets for name in self.tables}
        row = versions.orderBy(F.desc("version")).first()
        return row.version, row.feeds, row.runs

    def mark(self, feed: str) -> int | None:
        """The number of the feed's last update, or None before its first."""
        return self._current()[1].get(feed)

    def _stored(self, name: str, runs: list[str | None], buckets: list[int]) -> DataFrame:
        paths = [f"{self.base}/{runs[bucket]}/{name}/bucket={bucket}" for bucket in buckets if runs[bucket]]
        reader = self.spark.read.schema(self.tables[name].schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.tables[name].schema)

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its buckets."""
        runs = self._current()[2][name]
        return self._stored(name, runs, list(range(len(runs))) if buckets is None else buckets)

    def bucket(self, name: str) -> Column:
        """The bucket that a row of the table belongs to."""
        count = len(self._current()[2][name])
        return F.pmod(F.xxhash64(self.tables[name].key or self.key), F.lit(count)).cast("int").alias("bucket")

    def _commit(self, version: int, feeds: dict[str, int], runs: dict[str, list[str | None]]) -> None:
        self.spark.createDataFrame([(version, feeds, runs)], _VERSION).coalesce(1).write.mode("append").json(
            f"{self.base}/versions")

    def replace(self, feed: str, number: int, contents: dict[str, tuple[DataFrame, list[int] | None]]) -> list[str]:
        """Put rows in place of all that the buckets named beside them hold, or the whole table.

        Returns the folders that the new version does not read any more.  A key
        with very many rows is written by several tasks.
        """
        version, feeds, runs = self._current()
        if feeds.get(feed, number - 1) >= number:
            return []
        run, dropped = f"run-{uuid.uuid4().hex}", []
        for name, (rows, buckets) in contents.items():
            path, held = f"{self.base}/{run}/{name}", list(runs[name])
            (rows.select("*", self.bucket(name)).hint("rebalance", "bucket").write.mode("errorifexists")
             .partitionBy("bucket").parquet(path))
            written = self.spark.read.schema(f"{self.tables[name].schema}, bucket int").parquet(path)
            filled = {row.bucket for row in written.select("bucket").distinct().collect()}  # at most all buckets
            for number_ in range(len(held)) if buckets is None else buckets:
                if held[number_]:
                    dropped.append(f"{self.base}/{held[number_]}/{name}/bucket={number_}")
                held[number_] = run if number_ in filled else None
            runs[name] = held
        self._commit(version + 1, {**feeds, feed: number}, runs)
        return dropped

    def update(self, feed: str, number: int, changes: dict[str, DataFrame]) -> dict[str, int]:
        """Merge ``changes`` into their tables; returns how many buckets of each were rewritten."""
        version, feeds, runs = self._current()
        if feeds.get(feed, number - 1) >= number:
            return {}
        run, rewritten = f"run-{uuid.uuid4().hex}", {}
        for name, rows in changes.items():
            table, held = self.tables[name], list(runs[name])
            bucket = F.pmod(F.xxhash64(self.key), F.lit(len(held))).cast("int").alias("bucket")
            new = materialize(table.combine(rows, [self.key]), "updates")
            touched = [row.bucket for row in new.select(bucket).distinct().collect()]  # at most all buckets
            rewritten[name] = len(touched)
            if not touched:
                continue
            both = self._stored(name, held, touched).unionByName(new).select("*", bucket)
            # the grouping keeps to the partitioning by bucket
            merged = table.combine(both.repartition(len(touched), "bucket"), ["bucket", self.key])
            (merged.sortWithinPartitions("bucket", self.key).write.mode("errorifexists")
             .partitionBy("bucket").parquet(f"{self.base}/{run}/{name}"))
            for number_ in touched:
                held[number_] = run
            runs[name] = held
        self._commit(version + 1, {**feeds, feed: number}, runs)
        return rewritten


def newest(columns: list[str], by: list[str]) -> Callable[[DataFrame, list[str]], DataFrame]:
    """Keep, per key, the row that is largest in ``by``; the rest of ``columns`` breaks ties."""
    rest = [name for name in columns if name not in by]

    def combine(rows: DataFrame, keys: list[str]) -> DataFrame:
        return (rows.groupBy(*keys).agg(F.max(F.struct(*by, *rest)).alias("_row"))
                .select(*keys, *[F.col("_row")[name].alias(name) for name in columns]))
    return combine
