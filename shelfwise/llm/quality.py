"""A text-quality classifier: random-indexing word vectors, pooled, and a small network.

A word's vector is the sum of fixed random vectors of the words around it, so
words used alike get vectors alike, in one pass and without a co-occurrence
matrix.  A document is the mean and the spread of its words' vectors.  The
vectors and the network are learned from a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import joined, text_slices
from shelfwise.llm.hashing import WHITE, words

DIMENSIONS = 32

#: Words share this many vectors by hash; words not seen in the sample use one per last byte.
BUCKETS = 1 << 14
_ROWS = BUCKETS + 256

#: Bytes of text whose word vectors are held at once; each byte takes about a hundred there.
_SLICE_BYTES = 1 << 18

#: Labelled documents to learn from, on average; a fixed bound at any corpus size.
SAMPLE_ROWS = 20_000


def _index_vectors() -> np.ndarray:
    """The fixed random vector of each word bucket: a few entries of 1 or -1."""
    rng = np.random.default_rng(11)
    return rng.choice(np.array([-1, 0, 0, 0, 1], np.float32), (_ROWS, DIMENSIONS))


def _word_rows(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start offset, bucket and last-byte row of every word."""
    data = np.frombuffer(blob, np.uint8)
    starts, ends, hashes = words(data, WHITE)
    return starts, (hashes % np.uint64(BUCKETS)).astype(np.int64), BUCKETS + data[ends - 1].astype(np.int64)


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed neighbour vectors of every word row over one partition."""
    index, sums = _index_vectors(), np.zeros((_ROWS, DIMENSIONS), np.float32)
    for part in text_slices(batches, limit=_SLICE_BYTES):
        starts, bucket, ending = _word_rows(joined(part.column("text"))[0])
        for rows in (bucket, ending):
            order = np.argsort(rows[1:-1], kind="stable")
            if len(order):
                around = (index[bucket[:-2]] + index[bucket[2:]] + index[ending[:-2]] + index[ending[2:]])[order]
                row = rows[1:-1][order]
                edge = np.flatnonzero(np.concatenate([[True], np.diff(row) != 0]))
                sums[row[edge]] += np.add.reduceat(around, edge, axis=0)
    yield pa.record_batch([pa.array([sums.tobytes()])], ["sums"])


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each text; zeros for a text without words."""
    known = vectors[:BUCKETS].any(axis=1)
    found = []
    for part in text_slices([pa.record_batch([column], ["text"])], limit=_SLICE_BYTES):
        blob, stops = joined(part.column("text"))
        starts, bucket, ending = _word_rows(blob)
        last = np.searchsorted(starts, stops)
        count = np.diff(np.concatenate([[0], last]))
        features = np.zeros((len(count), 2 * DIMENSIONS), np.float32)
        full = np.flatnonzero(count)
        if len(full):
            each = vectors[np.where(known[bucket], bucket, ending)]
            first, n = (last - count)[full], count[full, None]
            mean = np.add.reduceat(each, first, axis=0) / n
            square = np.add.reduceat(each * each, first, axis=0) / n
            features[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
        found.append(features)
    return np.concatenate(found) if found else np.zeros((0, 2 * DIMENSIONS), np.float32)


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` calibrates its probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def train(features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 30) -> Network:
    """Fit by Adam on four fifths of the rows and set the temperature on the rest."""
    rng = np.random.default_rng(7)
    size = features.shape[1]
    layers = [rng.normal(0, (2 / size) ** 0.5, (size, hidden)), np.zeros(hidden),
              rng.normal(0, (2 / hidden) ** 0.5, hidden), np.zeros(1)]
    if not len(features):
        return Network(np.zeros(size), np.ones(size), [np.zeros_like(x) for x in layers])
    net = Network(features.mean(axis=0), features.std(axis=0) + 1e-6, layers)
    order = rng.permutation(len(features))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in layers]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(len(used) // 128, 1)):
            step += 1
            x = (features[rows] - net.centre) / net.scale
            inner = np.maximum(x @ layers[0] + layers[1], 0)
            score = np.clip(inner @ layers[2] + layers[3][0], -30, 30)
            error = (1 / (1 + np.exp(-score)) - labels[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (inner > 0)
            slopes = [x.T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            for layer, slope, (mean, square) in zip(layers, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                layer -= 0.003 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits = net.logits(features[held])
        signed = np.where(labels[held] > 0, 1, -1)
        choices = np.geomspace(0.25, 8, 60)
        losses = [np.logaddexp(0, -signed * logits / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(losses))])
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.network.probabilities(pooled(texts, self.vectors)).astype(np.float64))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` marks 0 or 1.

    About ``sample_rows`` labelled rows are drawn by a hash of their id, so
    what reaches the driver (their features, and eight tables of word
    vectors) has a fixed bound.  Without labels, every score is 0.5.
    """
    marked = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).dropna()
    share = min(1.0, sample_rows / max(marked.count(), 1))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
    sums = sample.select("text").repartition(8).mapInArrow(_context_sums, "sums binary")
    total = np.zeros((_ROWS, DIMENSIONS), np.float64)
    for row in sums.toLocalIterator():
        total += np.frombuffer(row.sums, np.float32).reshape(total.shape)
    norms = np.linalg.norm(total, axis=1, keepdims=True)
    vectors = np.divide(total, norms, out=np.zeros_like(total), where=norms > 0).astype(np.float32)
    features = F.arrow_udf(lambda texts: pa.array(list(pooled(texts, vectors)), pa.list_(pa.float32())),
                           "array<float>")
    rows = sample.select(features("text").alias("features"), "quality").toArrow()
    matrix = np.array(rows.column("features").to_pylist(), np.float64).reshape(-1, 2 * DIMENSIONS)
    return QualityModel(vectors, train(matrix, rows.column("quality").to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc, text, score)``: the probability that each text is good; null and empty texts get one too."""
    others = [docs[name] for name in docs.columns if name != "text"]
    return docs.select(F.struct(*others).alias("doc"), "text",
                       F.arrow_udf(model.score, "double")("text").alias("score"))
