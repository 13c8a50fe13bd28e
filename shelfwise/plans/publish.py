"""Publishing jobs: lookup snapshots for recommending, catalogue merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import tables
from shelfwise.operators import catalog as cat_ops
from shelfwise.operators import history, ratings, upsert
from shelfwise.plans import inputs
from shelfwise.session import new_run_dir, shared_dir
from shelfwise.sources import literals, lookup
from shelfwise.working import materialize

LOOKUP_FOLDER = "lookup_tables"
CATALOG_FOLDER = "merged_catalog"
RELATED_FOLDER = "related_lookup"


def build_catalog_tables(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """Compute scores, related lists and metadata and publish them under ``base``.

    Returns (table, rows) read back from the stored snapshot; each table is
    also probed with one key lookup.
    """
    reviews = inputs.reviews(spark, tables_dir)
    products = materialize(cat_ops.per_product(inputs.records(spark, tables_dir)), "products")
    frames = {
        "product_scores": ratings.product_scores(reviews),
        "related_products": cat_ops.related_of(products),
        "product_metadata": cat_ops.metadata_of(products),
    }
    run_id = lookup.publish_snapshot(spark, base, frames)
    counts = []
    for name in frames:
        stored = lookup.read_table(spark, base, name, run_id)
        rows = stored.count()
        probe = stored.select("asin").limit(1).collect()
        if probe and lookup.lookup(stored, [probe[0]["asin"]]).where(
                F.col(stored.columns[1]).isNotNull() | F.lit(name == "product_metadata")).count() != 1:
            raise RuntimeError(f"lookup of a stored key failed in {name}")
        counts.append((name, rows))
    return spark.createDataFrame(counts, "table string, rows bigint")


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three lookup tables the recommender reads (see above)."""
    return build_catalog_tables(spark, tables_dir, f"{shared_dir(spark).rstrip('/')}/{LOOKUP_FOLDER}")


def _dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.CATALOG_DUMP)


def normalize_catalog_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file, line_no, json): the dump's safe dict literals as strict JSON."""
    return literals.normalize_dump(_dump_lines(spark, tables_dir)).select("file", "line_no", "json")


def catalog_dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file, line_no, reason) for the dump lines the converter drops."""
    return literals.dump_rejects(_dump_lines(spark, tables_dir))


def json_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of the JSON catalogue."""
    return upsert.as_candidates(inputs.records(spark, tables_dir), "json")


def merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of both catalogue sources."""
    return json_candidates(spark, tables_dir).unionByName(upsert.dump_candidates(_dump_lines(spark, tables_dir)))


def merged_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest record per product over both catalogue sources (not stored)."""
    return upsert.latest_per_product(merge_candidates(spark, tables_dir))


def catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalogue, merge the dump into the stored table, and return that."""
    stored = upsert.stored_catalogue(spark, new_run_dir(spark, CATALOG_FOLDER))
    stored.update("json", 1, {"catalog": json_candidates(spark, tables_dir)})
    stored.update("dump", 1, {"catalog": upsert.dump_candidates(_dump_lines(spark, tables_dir))})
    return upsert.catalogue_view(stored.read("catalog"))


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the dump changes in the catalogue: new products, titles, images and related ids."""
    return upsert.catalogue_changes(merge_candidates(spark, tables_dir), "dump")


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the listings of both catalogue sources, and return each product's versions with their periods."""
    stored = history.stored_history(spark, new_run_dir(spark, "listing_history"))
    history.load(stored, "json", inputs.records(spark, tables_dir))
    history.load(stored, "dump", upsert.dump_records(_dump_lines(spark, tables_dir)))
    return history.versions(stored.read("moments"))


def refresh_related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related lists from each product's latest record, stored as a lookup table."""
    base = f"{shared_dir(spark).rstrip('/')}/{RELATED_FOLDER}"
    related = upsert.refreshed_related(merged_catalog(spark, tables_dir))
    run_id = lookup.publish_snapshot(spark, base, {"related_products": related})
    return lookup.read_table(spark, base, "related_products", run_id)
