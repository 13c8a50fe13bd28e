"""SentencePiece models on the ``tokenizers`` library.

The model file is a protocol buffer with the pieces, their scores and kinds,
and the settings of the normaliser.  From these the same tokenizer is rebuilt:
blanks become the marker U+2581, a marker is put before each text, and
characters outside the vocabulary fall back to bytes.  Every distinct piece of
text is also encoded by the ``sentencepiece`` library to verify the parity.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from shelfwise.llm.batches import text_slices
from shelfwise.llm.encoding import in_a_row, shared_memory
from shelfwise.llm.hashing import range_hashes

MARKER = "▁"

#: Kinds of pieces and of models in the file.
NORMAL, BYTE = 1, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol-buffer message."""
    place = 0

    def varint() -> int:
        nonlocal place
        value = shift = 0
        while True:
            byte = data[place]
            place += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while place < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 2: 0, 5: 4}[kind] or varint()
        yield key >> 3, data[place:place + size]
        place += size


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]
    kind: int
    unknown: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze_blanks: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        pieces, trainer, normalizer = [], {}, {}
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece.get(2, bytes(4)))[0]
                pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normalizer = dict(_fields(value))
        return cls(pieces, trainer.get(3, UNIGRAM), trainer.get(40, 0), bool(trainer.get(35, 0)),
                   normalizer.get(2, b""), bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))

    def cuts_at_blanks(self) -> bool:
        """Whether no token reaches from a word over the blank after it."""
        return not self.charsmap and not self.squeeze_blanks and not any(
            MARKER in piece.lstrip(MARKER) for piece, _, kind in self.pieces if kind == NORMAL)

    def _merges(self) -> list[tuple[str, str]]:
        """All pairs that join to a piece, the best-scored piece first."""
        number = {piece: i for i, (piece, _, kind) in enumerate(self.pieces) if kind == NORMAL}
        pairs = [(-self.pieces[i][1], number[piece[:cut]], number[piece[cut:]], piece[:cut], piece[cut:])
                 for piece, i in number.items() for cut in range(1, len(piece))
                 if piece[:cut] in number and piece[cut:] in number]
        return [(left, right) for *_, left, right in sorted(pairs)]

    def tokenizer(self, prefix: bool = True) -> Tokenizer:
        """The model as a tokenizer; without ``prefix``, no marker is put before a text."""
        unknown = self.pieces[self.unknown][0]
        if self.kind == BPE:
            vocabulary = {piece: i for i, (piece, *_) in enumerate(self.pieces)}
            model = models.BPE(vocabulary, self._merges(), unk_token=unknown, fuse_unk=True,
                               byte_fallback=self.byte_fallback)
        elif self.kind == UNIGRAM:
            model = models.Unigram([(piece, score) for piece, score, _ in self.pieces], self.unknown,
                                   self.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_blanks:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        steps += [normalizers.Prepend(MARKER)] if prefix and self.dummy_prefix else []
        built = Tokenizer(model)
        built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
        built.decoder = decoders.Sequence(
            [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
            + ([decoders.Strip(" ", 1, 0)] if self.dummy_prefix else []))
        return built


class _VerifiedEncoder:
    """Encodes pieces of text that start with a blank, and holds them against the other library."""

    def __init__(self, data: bytes, model: PieceModel):
        self._tokenizer, self._other = model.tokenizer(prefix=False), SentencePieceProcessor(model_proto=data)
        #: hashes of the pieces that the two encode differently
        self.differing = np.zeros(0, np.uint64)

    def __call__(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        # that library puts the first blank there itself, but not before an empty text
        wanted = self._other.encode([part[1:] for part in parts], num_threads=1)
        for part, own, ids in zip(parts, found, wanted):
            if own != ids and part != " ":
                blob = np.frombuffer(part.encode(), np.uint8)
                self.differing = np.union1d(self.differing, range_hashes(blob, np.array([0]), np.array([len(blob)])))
        return in_a_row(found)


def _encode_slice(data: bytes, model: PieceModel, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts in a row, how many each has, and how many of its pieces the other library encodes differently."""
    prefixed = [b" " + text if text else b"" for text in texts]
    blob = np.frombuffer(b"".join(prefixed), np.uint8)
    stops = np.cumsum([len(text) for text in prefixed])
    first = np.zeros(len(blob) + 1, dtype=bool)
    if model.cuts_at_blanks():
        blank = blob == 32
        first[1:-1] = blank[1:] & ~blank[:-1]
    first[np.concatenate([[0], stops])] = True
    starts = np.flatnonzero(first)
    starts, ends = starts[:-1], starts[1:]
    memory = shared_memory(("pieces", data), lambda: _VerifiedEncoder(data, model))
    hashes = range_hashes(blob, starts, ends)
    ids, counts = memory.encode(blob.tobytes(), starts, ends, hashes)
    last = np.searchsorted(starts, stops)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], values]).cumsum()[last], prepend=0)
    return ids, per_text(counts), per_text(np.isin(hashes, memory.encoder.differing))


class PieceDecoder:
    """Makes texts from ids by looking up the bytes of each piece."""

    def __init__(self, model: PieceModel):
        content = [bytes([int(piece[3:-1], 16)]) if kind == BYTE else piece.replace(MARKER, " ").encode()
                   for piece, _, kind in model.pieces]
        self.data = np.frombuffer(b"".join(content), np.uint8)
        self.size = np.array([len(piece) for piece in content])
        self.start = np.cumsum(self.size) - self.size
        self.prefix = model.dummy_prefix

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        size = self.size[ids]
        ends = np.cumsum(size)
        text = self.data[np.arange(int(size.sum())) + np.repeat(self.start[ids] - ends + size, size)].tobytes()
        stops = np.concatenate([[0], ends])[np.cumsum(counts)].tolist()
        parts = [text[a:b].decode(errors="replace") for a, b in zip([0, *stops], stops)]
        return [part.removeprefix(" ") for part in parts] if self.prefix else parts


def _round_trip(data: bytes):
    model = PieceModel.parse(data)
    decoder = PieceDecoder(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 19):
            texts = [text or b"" for text in part.column("text").cast(pa.binary()).to_pylist()]
            ids, counts, differing = _encode_slice(data, model, texts)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays([
                *part.columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                pa.array(decoder.decode(ids, counts), pa.string()), pa.array(differing, pa.int32()),
            ], names=[*part.schema.names, "ids", "decoded", "differing"])
    return run


def encode_and_decode(docs: DataFrame, model_file: bytes) -> DataFrame:
    """``(doc, text, ids, decoded, differing)`` for every row of ``docs(text, ...)``.

    ``decoded`` is the text made from ``ids`` again, and ``differing`` counts
    the pieces of text that the ``sentencepiece`` library encodes otherwise.  A null or empty text has no
    ids and decodes to an empty text.  ``doc`` has the other columns.
    """
    others = [docs[name] for name in docs.columns if name != "text"]
    given = docs.select(F.struct(*others).alias("doc"), "text")
    schema = T.StructType([*given.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType()), T.StructField("differing", T.IntegerType())])
    return given.mapInArrow(_round_trip(model_file), schema)
