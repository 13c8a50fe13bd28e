"""Jobs over the stored text tables, with the signature ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (decontamination, embeddings, packing, pieces, quality, simhash, substring_dedup, suffix_dedup,
                           token_counts, token_store)
from shelfwise.session import new_run_dir
from shelfwise.tables import load
from shelfwise.working import materialize


#: The id that ends each document in the token store.
END_ID = 2

#: Ids of a training sequence.
SEQUENCE_IDS = 1024

#: Characters of a token, to estimate a document's tokens before they are counted.
CHARS_PER_TOKEN = 4

#: A document is predicted to be good from this probability on.
GOOD = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "documents").select("doc_id", "text")


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings found elsewhere too."""
    cut = suffix_dedup.remove_repeated_bytes(_documents(spark, tables_dir))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-word windows of earlier documents."""
    cut = substring_dedup.remove_repeated_passages(_documents(spark, tables_dir))
    return cut.select("doc.doc_id", "n_words", "n_removed",
                      F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest document that chains of near copies lead to."""
    groups = simhash.simhash_groups(_documents(spark, tables_dir))
    return groups.select("doc.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark, and in which items."""
    found = decontamination.find_benchmark_passages(_documents(spark, tables_dir),
                                                    load(spark, tables_dir, "benchmark"))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def held_out(doc_id: str = "doc_id"):
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(docs: DataFrame, spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The classifier learned from the labels outside the held-out fifth."""
    return quality.fit_quality(docs, load(spark, tables_dir, "labels").where(~held_out()))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good text."""
    docs = _documents(spark, tables_dir)
    scored = quality.score_quality(docs, quality_model(docs, spark, tables_dir))
    return scored.select("doc.doc_id", F.coalesce(held_out("doc.doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals by source and language, of all documents and of those left without the toxic ones.

    Documents come in with an estimate by their length, which the counts then
    revise; at last those marked toxic are withdrawn.
    """
    name = "word_bpe_49k.json"
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file(name, tokenizer_dir).read_text())
    counted = materialize(token_counts.with_copy(counted.select(
        "doc_id", "source", "lang", F.coalesce("tokens", F.lit(0)).alias("tokens"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), F.md5(F.coalesce("text", F.lit(""))).alias("text_hash"))),
        "token-totals")
    totals = token_counts.TokenTotals(spark, new_run_dir(spark, "token-totals"), name.removesuffix(".json"))
    totals.commit(1, counted.withColumn("tokens", F.ceil(F.col("n_chars") / CHARS_PER_TOKEN)).drop("n_chars"))
    totals.commit(2, counted.drop("n_chars"))
    whole = materialize(totals.totals(), "token-totals")
    toxic = load(spark, tables_dir, "labels").where("toxic = 1").select("doc_id")
    totals.commit(3, counted.join(toxic, "doc_id", "left_semi").drop("n_chars")
                  .withColumn("tokens", F.lit(None).cast("long")))
    none = F.lit(0).cast("long")
    left = totals.totals().select(*token_counts.GROUP, none.alias("documents"), none.alias("tokens"),
                                  F.col("documents").alias("documents_left"), F.col("tokens").alias("tokens_left"))
    both = whole.withColumns({"documents_left": none, "tokens_left": none}).unionByName(left)
    return both.groupBy(*token_counts.GROUP).agg(*[
        F.sum(column).alias(column) for column in ("documents", "tokens", "documents_left", "tokens_left")])


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's piece ids, whether they decode to its text again, and where another library's ids differ."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir).read_bytes()
    coded = pieces.encode_and_decode(_documents(spark, tables_dir), model)
    return coded.select("doc.doc_id", F.size("ids").alias("n_tokens"), "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
                        F.col("differing").alias("n_differing"))


def embedding_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's number of near duplicates and the first vector of its group."""
    return embeddings.near_vectors(load(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def token_id_output(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids, and read back where each starts, its length and its checksum."""
    path = new_run_dir(spark, "token-ids")
    definition = tokenizer_file("word_bpe_49k.json", tokenizer_dir).read_text()
    token_store.write_token_ids(_documents(spark, tables_dir), definition, END_ID, path)
    return token_store.with_checksum(token_store.read_token_ids(spark, path)).drop("ids")


def sequence_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """In which training sequence, and where in it, each piece of each document lies."""
    definition = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).read_text()
    cut = packing.cut_into_pieces(_documents(spark, tables_dir), definition, END_ID, SEQUENCE_IDS, with_ids=False)
    return packing.pack(cut.select("doc.doc_id", "piece", "start", "length", "ids_crc32"), SEQUENCE_IDS).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")
