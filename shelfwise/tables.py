"""Loading the raw input tables from a folder of Parquet files.

Each input is one Parquet dataset named after the table
(``<folder>/review_json.parquet`` and so on).  Only the columns a job uses
are read, so Parquet column pruning and filter push-down apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_LINES = "review_json"
CATALOG_LINES = "catalog_json"
CATALOG_DUMP = "catalog_dump"
SEED_REQUESTS = "seed_requests"
TEXT_EXPORTS = "text_exports"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
