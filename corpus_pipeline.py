"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes and returns documents, which are written and read again
between stages, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, jobs, pieces, quality, simhash, suffix_dedup
from shelfwise.tables import load
from shelfwise.working import materialize


#: Bytes of a string that counts as repeated, and of the grams that anchor it: about 50 short words.
REPEATED, ANCHORED = 250, 125


def _documents(found: DataFrame, like: DataFrame) -> DataFrame:
    """``found(doc, text)`` with the columns of ``like``; the length follows the text."""
    def column(name: str):
        if name == "text":
            return F.col("text")
        if name == "n_chars":
            return F.char_length("text").cast(like.schema[name].dataType).alias(name)
        return F.col("doc")[name].alias(name)
    return found.select(*[column(name) for name in like.columns])


def drop_bad_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = quality.score_quality(docs, jobs.quality_model(docs, spark, tables_dir))
    return scored.where(F.col("score") >= jobs.GOOD).select(
        *[F.col("text") if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with nearly the same SimHash."""
    return simhash.drop_near_copies(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long byte strings that occur elsewhere too.

    A character that a cut runs through goes as a whole.
    """
    cut = suffix_dedup.remove_repeated_bytes(docs, REPEATED, ANCHORED, whole_characters=True)
    return _documents(cut.select("doc", F.col("kept").cast("string").alias("text")), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that the benchmark holds."""
    left = decontamination.remove_benchmark_passages(docs, load(spark, tables_dir, "benchmark"))
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, text, ids, round_trip)``: the token ids of what is left, and whether they decode to it."""
    model = jobs.tokenizer_file("piece_bpe_32k.model").read_bytes()
    coded = pieces.encode_and_decode(docs, model)
    return coded.select("doc.doc_id", "text", "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_bad_text),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_strings),
    ("benchmark decontamination", cut_benchmark_passages),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = load(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), "pipeline")
    return docs
