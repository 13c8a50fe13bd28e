"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage of an iterative job, survives lost executors
and gives the planner real sizes.  Each call writes below a fresh run folder;
the folders can be removed once the jobs that read them are over.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import new_run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ADAPTIVE = "spark.sql.adaptive.enabled"


@contextmanager
def kept_partitioning(spark: SparkSession) -> Iterator[None]:
    """Checkpoints taken within keep how their rows are dealt and sorted, so joins by that key do not move them again.

    Adaptive plans settle their partitions while they run, and their checkpoints do not tell.
    """
    before = spark.conf.get(_ADAPTIVE)
    spark.conf.set(_ADAPTIVE, "false")
    try:
        yield
    finally:
        spark.conf.set(_ADAPTIVE, before)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as Parquet in the shared folder and read it back.

    The shuffle files of the write are freed at its end, so a job of many
    steps needs disk for its largest step only.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, purpose)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
