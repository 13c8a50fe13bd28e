"""Token ids of documents as Parquet files that allow selective reads.

Rows are in ascending id order over all files.  The ids are a list column with
dictionary encoding (a vocabulary fits a dictionary page), the other columns
are delta-encoded, row groups have a fixed size, and page indexes let a reader
skip to the documents or columns it needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_slices
from shelfwise.llm.encoding import encode_by_words

#: Parquet settings: sizes in bytes; version 2 pages bring delta encoding for plain integers.
FILE_FORMAT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "compression": "snappy",
}


def _encoded(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for part in text_slices(batches):
            ids, counts = encode_by_words(definition, part.column("text"))
            stops = np.cumsum(counts)
            ids, counts = np.insert(ids, stops, end_id), counts + 1
            offsets = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("part"), pa.array(written + offsets[:-1]), pa.array(counts),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
            ], names=["doc_id", "part", "offset", "n_tokens", "ids"])
            written += int(offsets[-1])
    return run


def write_token_ids(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Encode every text of ``docs(doc_id, text)`` and write it below ``path``.

    ``definition`` is the JSON of a tokenizer of the ``tokenizers`` library
    as ``encode_by_words`` takes.  Each document ends with ``end_id``; a null text
    has no other id.  ``offset`` counts the ids before a document in its file,
    and ``part`` numbers the files in id order.  Null ids come first, and rows
    with the same id stand next to each other.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id()))
    encoded = ordered.mapInArrow(_encoded(definition, end_id),
                                 "doc_id long, part int, offset long, n_tokens long, ids array<int>")
    encoded.write.options(**FILE_FORMAT).parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``; ``start`` counts the ids of all documents before."""
    stored = spark.read.schema("doc_id long, part int, offset long, n_tokens long, ids array<int>").parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def _crc32(ids: pa.Array) -> pa.Array:
    values, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())


def with_checksum(stored: DataFrame) -> DataFrame:
    """Add ``ids_crc32``: the CRC-32 of a document's ids as little-endian 32-bit numbers."""
    return stored.withColumn("ids_crc32", F.arrow_udf(_crc32, "long")("ids"))
