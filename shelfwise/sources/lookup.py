"""Key-sorted lookup tables published as one atomic snapshot.

Each table is range-partitioned and sorted by its key before it is written as
Parquet, so the min/max statistics of every file and row group let a lookup
by key skip almost all data.

A publish writes every table of a snapshot under a new run folder and then
appends one manifest line naming the run.  Readers only follow the newest
manifest entry, so a stop part-way through leaves the previous snapshot in
force: a reader never sees a mix of runs, and a rerun simply publishes an
identical snapshot.  Old run folders are left for retention tooling.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "_manifest"
_MANIFEST_SCHEMA = "run_id string, tables array<string>, published_at timestamp"


def write_lookup(df: DataFrame, path: str, key: tuple[str, ...] = ("asin",)) -> None:
    """Write ``df`` range-partitioned and sorted by ``key``."""
    (df.repartitionByRange(*[F.col(name) for name in key]).sortWithinPartitions(*key)
     .write.mode("errorifexists").parquet(path))


def publish_snapshot(spark: SparkSession, base: str, frames: dict[str, DataFrame],
                     key: str | dict[str, tuple[str, ...]] = "asin") -> str:
    """Write all ``frames`` under a new run and commit it; returns the run id.

    ``key`` sorts all tables, or names the sorting columns of each.
    """
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, df in frames.items():
        write_lookup(df, table_location(base, run_id, name), (key,) if isinstance(key, str) else key[name])
    row = [(run_id, sorted(frames), dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(
        f"{base.rstrip('/')}/{_MANIFEST}")
    return run_id


def table_location(base: str, run_id: str, name: str) -> str:
    return f"{base.rstrip('/')}/runs/{run_id}/{name}"


def current_run(spark: SparkSession, base: str) -> str | None:
    """The newest committed run id, or None before the first publish."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).json(f"{base.rstrip('/')}/{_MANIFEST}")
    return manifest.agg(F.max("run_id")).first()[0]


def read_table(spark: SparkSession, base: str, name: str, run_id: str | None = None) -> DataFrame:
    run = run_id or current_run(spark, base)
    if run is None:
        raise FileNotFoundError(f"nothing published under {base}")
    return spark.read.parquet(table_location(base, run, name))


def lookup(table: DataFrame, keys: DataFrame | list[str], key: str = "asin") -> DataFrame:
    """Rows of ``table`` for the given keys; a missed key answers with nulls.

    A literal key list becomes an ``isin`` filter that reaches the Parquet
    scan; a key table is joined (left) after narrowing the table to it.
    """
    if isinstance(keys, list):
        spark = table.sparkSession
        wanted = spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], f"{key} string")
        return wanted.join(table.where(F.col(key).isin(list(dict.fromkeys(keys)))), key, "left")
    ids = keys.select(key).distinct()
    return ids.join(table.join(ids, key, "left_semi"), key, "left")
