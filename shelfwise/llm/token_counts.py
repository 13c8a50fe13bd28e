"""Token totals by source, language and tokenizer version, kept up to date by signed deltas.

Each batch of changed documents is compared with the last known count of the
same documents, and only the differences are stored: plus for new documents,
minus for deleted ones, both for revised ones.  Totals are sums of deltas, so
no earlier text is read again.  Every attempt to commit a batch appends its
own rows and ends with one line in the list of commits; readers use the last
listed attempt of each batch, so a repeated or broken commit changes nothing.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_slices
from shelfwise.llm.encoding import encode_by_words

GROUP = ["source", "lang", "tokenizer"]

_TABLES = {
    "ledger": "doc_id long, tokens long, source string, lang string, tokenizer string, batch long, attempt string, "
              "copy string",
    "deltas": "source string, lang string, documents long, tokens long, tokenizer string, batch long, attempt string",
    "commits": "batch long, tokenizer string, attempt string, at timestamp",
}


def with_token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``tokens`` to ``docs(text, ...)``; a null text has none."""
    def count(texts: pa.Array) -> pa.Array:
        parts = [pa.array(encode_by_words(definition, part.column("text"))[1], pa.int64())
                 for part in text_slices([pa.record_batch([texts], ["text"])])]
        return pa.concat_arrays([pa.array([], pa.int64()), *parts])
    return docs.withColumn("tokens", F.arrow_udf(count, "long")("text"))


def with_copy(docs: DataFrame) -> DataFrame:
    """Replace ``text_hash`` by ``copy``, which tells rows apart that share an id or have none.

    It is the hash and, for equal rows, their number.
    """
    equal = Window.partitionBy("doc_id", "text_hash").orderBy("source", "lang")
    return docs.withColumn("copy", F.concat_ws(":", "text_hash", F.row_number().over(equal))).drop("text_hash")


class TokenTotals:
    """The stored totals below ``path``; ``tokenizer`` names the version that counts."""

    def __init__(self, spark: SparkSession, path: str, tokenizer: str):
        self.spark, self.path, self.tokenizer = spark, path.rstrip("/"), tokenizer
        for table, schema in _TABLES.items():  # an empty append makes a missing table
            self._append(spark.createDataFrame([], schema), table)

    def _append(self, frame: DataFrame, table: str) -> None:
        frame.write.mode("append").parquet(f"{self.path}/{table}")

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.schema(_TABLES[table]).parquet(f"{self.path}/{table}")

    def _read(self, table: str) -> DataFrame:
        """The rows of the last listed attempt of each batch."""
        valid = self._stored("commits").groupBy("batch", "tokenizer").agg(F.max_by("attempt", "at").alias("attempt"))
        return self._stored(table).join(valid, ["batch", "tokenizer", "attempt"], "left_semi")

    def _known(self, before: int) -> DataFrame:
        """The last count of every document from batches before the given one."""
        newest = F.max_by(F.struct("source", "lang", "tokens"), "batch")
        return (self._read("ledger").where((F.col("batch") < before) & (F.col("tokenizer") == self.tokenizer))
                .groupBy("doc_id", "copy").agg(newest.alias("last")).select("doc_id", "copy", "last.*"))

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Apply ``changes(doc_id, source, lang, tokens)``; null ``tokens`` delete the document.

        Batches are numbered in order.  Committing the newest batch again,
        after a failure or by mistake, leaves the totals as they are.  Of
        several changes of one document in a batch, the one with most tokens
        counts; a change without an id is left out, and so is the deletion of
        an unknown document.  Null sources and languages are groups of their own.
        An optional column ``copy`` tells documents apart that share an id or
        have none; see ``with_copy``.
        """
        attempt = uuid.uuid4().hex
        if "copy" not in changes.columns:
            changes = changes.withColumn("copy", F.lit(None).cast("string"))
        latest = (changes.where("doc_id is not null or copy is not null")
                  .groupBy(F.col("doc_id").cast("long").alias("doc_id"), "copy")
                  .agg(F.max(F.struct(F.col("tokens").cast("long").alias("tokens"), "source", "lang")).alias("new"))
                  .select("doc_id", "copy", "new.*", F.lit(self.tokenizer).alias("tokenizer"),
                          F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt")))
        self._append(latest, "ledger")
        written = (self._stored("ledger").where(F.col("attempt") == attempt)
                   .select("doc_id", "copy", "source", "lang", "tokens"))
        known, new = self._known(batch).alias("known"), written.select("doc_id", "copy").alias("new")
        replaced = known.join(new, F.col("known.doc_id").eqNullSafe(F.col("new.doc_id"))
                              & F.col("known.copy").eqNullSafe(F.col("new.copy")), "left_semi")
        signed = (written.withColumn("sign", F.lit(1))
                  .unionByName(replaced.withColumn("sign", F.lit(-1))).where("tokens is not null"))
        self._append(signed.groupBy("source", "lang")
                     .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
                     .select("*", F.lit(self.tokenizer).alias("tokenizer"), F.lit(batch).cast("long").alias("batch"),
                             F.lit(attempt).alias("attempt")), "deltas")
        self._append(self.spark.range(1).select(
            F.lit(batch).cast("long").alias("batch"), F.lit(self.tokenizer).alias("tokenizer"),
            F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at")), "commits")

    def totals(self) -> DataFrame:
        """``(source, lang, tokenizer, documents, tokens)`` of all documents that are left."""
        return (self._read("deltas").groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0"))
