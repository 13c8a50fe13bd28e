"""Command line: build the lookup snapshot, or recommend from it.

    python -m shelfwise.cli build <tables_dir> <lookup_base>
    python -m shelfwise.cli recommend <related> <scores> <metadata> <out_dir> SEED [SEED ...]

``recommend`` takes the three stored table locations (Parquet folders, as
published by ``build``) and the seed ids, and writes the ranked list as one
JSON array of {asin, score, title} to ``out_dir``.  Seeds become an ``isin``
filter that reaches the sorted related table's Parquet statistics.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import recommend as rec
from shelfwise.plans import publish
from shelfwise.session import build_session


def ranked_json(ranked: DataFrame) -> DataFrame:
    """One row: the ranked list as a JSON array (the list is bounded by the seeds' lists)."""
    items = F.sort_array(F.collect_list(F.struct("rank", F.struct("asin", "score", "title").alias("item"))))
    return ranked.agg(F.to_json(F.transform(items, lambda e: e["item"])).alias("json"))


def recommend_from_tables(spark: SparkSession, related_path: str, scores_path: str,
                          metadata_path: str, seeds: list[str]) -> DataFrame:
    return rec.recommend(spark.read.parquet(related_path), spark.read.parquet(scores_path),
                         spark.read.parquet(metadata_path), seeds)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build")
    build.add_argument("tables_dir")
    build.add_argument("lookup_base")
    recommend = sub.add_parser("recommend")
    for name in ("related", "scores", "metadata", "out_dir"):
        recommend.add_argument(name)
    recommend.add_argument("seeds", nargs="+")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "build":
        publish.build_catalog_tables(spark, args.tables_dir, args.lookup_base).show(truncate=False)
    else:
        ranked = recommend_from_tables(spark, args.related, args.scores, args.metadata, args.seeds)
        ranked_json(ranked).coalesce(1).write.mode("errorifexists").text(args.out_dir)


if __name__ == "__main__":
    main()
