"""Encoding by distinct words, the token store, and SentencePiece parity on small made-up texts."""

import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm import pieces
from shelfwise.llm.jobs import token_totals
from shelfwise.llm.pieces import PieceModel, encode_and_decode
from shelfwise.llm.token_counts import TokenTotals, with_token_counts
from shelfwise.llm.token_store import read_token_ids, with_checksum, write_token_ids

SCHEMA = "doc_id long, text string, ids string, offset int"
TEXTS = ["Hello there, it's 2024!", "", None, " two  blanks ", "tabs\tand\nlines 　wide", "É é ΣΑΣ ſ", "日本語 😀👍🏽",
         "<|endoftext|> x", "a▁b", "x" * 3000, "word " * 3000, "İstanbul DON'T we'll", " ", "\x00\x85 \xa0"]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 11, text, "i", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, "no id", None, None), rows[0]], SCHEMA)


def test_store_holds_what_the_library_encodes(spark, docs, folder, tmp_path):
    definition = (folder / "word_bpe_49k.json").read_text()
    write_token_ids(docs, definition, 2, str(tmp_path / "ids"))
    got = with_checksum(read_token_ids(spark, str(tmp_path / "ids"))).orderBy("start").collect()
    whole = Tokenizer.from_str(definition)
    want = sorted([(row.doc_id is not None, row.doc_id or 0, *whole.encode(row.text or "", add_special_tokens=False).ids, 2)
                   for row in docs.collect()])
    assert sorted((row.doc_id is not None, row.doc_id or 0, *row.ids) for row in got) == want
    assert [row.doc_id is not None and row.doc_id for row in got] == sorted(
        row.doc_id is not None and row.doc_id for row in got)
    assert [row.start for row in got] == np.cumsum([0] + [row.n_tokens for row in got])[:-1].tolist()
    for row in got:
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())


def test_files_have_the_stated_encodings(docs, folder, tmp_path):
    write_token_ids(docs, (folder / "word_bpe_49k.json").read_text(), 2, str(tmp_path / "ids"))
    group = pq.ParquetFile(next((tmp_path / "ids").glob("*.parquet"))).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert any("DICTIONARY" in x for x in columns["ids.list.element"].encodings)
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(column.has_column_index and column.has_offset_index for column in columns.values())


def test_pieces_equal_the_other_library(docs, folder):
    data = (folder / "piece_bpe_32k.model").read_bytes()
    other = SentencePieceProcessor(model_proto=data)
    for row in encode_and_decode(docs, data).collect():
        assert row.ids == other.encode(row.text or "")
        assert row.differing == 0
        assert row.decoded == other.decode(row.ids) == (row.text or "").replace("▁", " ")
        assert row.doc.ids in ("i", None)


def test_rebuilt_tokenizer_encodes_whole_texts_alike(folder):
    data = (folder / "piece_bpe_32k.model").read_bytes()
    texts = [text for text in TEXTS if text]
    rebuilt = PieceModel.parse(data).tokenizer()
    assert [x.ids for x in rebuilt.encode_batch(texts)] == SentencePieceProcessor(model_proto=data).encode(texts)


def _message(*fields: tuple[int, int | float | bytes]) -> bytes:
    """A protocol-buffer message of fields that are shorter than 128 bytes or numbers below 128."""
    parts = []
    for number, value in fields:
        kind, content = ((5, struct.pack("<f", value)) if isinstance(value, float) else
                         (0, bytes([value])) if isinstance(value, int) else (2, bytes([len(value)]) + value))
        key = number << 3 | kind
        parts.append((bytes([key]) if key < 128 else bytes([key & 127 | 128, key >> 7])) + content)
    return b"".join(parts)


@pytest.fixture(scope="module")
def unigram_model():
    """A unigram model of a few pieces, made up for the test."""
    scores = {"▁": -3.0, "▁the": -1.5, "▁th": -2.5, "e": -2.0, "re": -2.2, "▁there": -6.5, "a": -2.1, "t": -2.3, "at": -2.4,
              "h": -3.1, "r": -3.2}
    pieces = [_message((1, b"<unk>"), (2, 0.0), (3, 2)), _message((1, b"<s>"), (2, 0.0), (3, 3)),
              _message((1, b"</s>"), (2, 0.0), (3, 3))]
    pieces += [_message((1, b"<0x%02X>" % byte), (2, 0.0), (3, 6)) for byte in range(256)]
    pieces += [_message((1, piece.encode()), (2, score)) for piece, score in scores.items()]
    return _message(*[(1, piece) for piece in pieces], (2, _message((3, 1), (35, 1))),
                    (3, _message((1, b"identity"), (3, 1), (4, 0), (5, 1))))


def test_unigram_pieces_take_the_best_total_score(spark, unigram_model):
    texts = ["there", "the  rate", "that tree", "", None, "zebra é", " at "]
    other = SentencePieceProcessor(model_proto=unigram_model)
    assert other.encode("there", out_type=str) == ["▁the", "re"]
    rows = encode_and_decode(spark.createDataFrame([(text,) for text in texts], "text string"), unigram_model).collect()
    assert [(row.ids, row.decoded, row.differing) for row in rows] == [
        (other.encode(text or ""), text or "", 0) for text in texts]


def test_pieces_that_the_other_library_encodes_otherwise_are_counted(spark, unigram_model, monkeypatch):
    class Other:
        def __init__(self, model_proto):
            pass

        def encode(self, parts, num_threads):
            return [[1] if part == "tree" else own.ids for part, own in zip(parts, rebuilt.encode_batch(parts))]

    rebuilt = PieceModel.parse(unigram_model).tokenizer()
    want = rebuilt.encode("tree").ids
    monkeypatch.setattr(pieces, "SentencePieceProcessor", Other)
    ids, counts, differing = pieces._encode_slice(unigram_model, PieceModel.parse(unigram_model), [
        b"tree at tree", b"", b"at the", b"tree"])
    assert counts[1] == 0 and list(differing) == [2, 0, 0, 1]
    assert list(ids[-len(want):]) == want


def test_totals_follow_changes_and_repeated_commits(spark, folder, tmp_path):
    store = TokenTotals(spark, str(tmp_path), "v1")
    kind = "doc_id long, source string, lang string, tokens long"
    totals = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in store.totals().collect()}
    assert totals() == {}
    first = [(1, "a", "en", 10), (2, "a", "en", 5), (3, "b", None, 7), (3, "b", None, 7), (None, "b", "en", 9)]
    store.commit(1, spark.createDataFrame(first, kind))
    assert totals() == {("a", "en"): (2, 15), ("b", None): (1, 7)}
    second = [(1, "b", "en", 4), (2, None, None, None), (8, None, None, None), (5, "a", "de", 0)]
    for _ in range(2):
        store.commit(2, spark.createDataFrame(second, kind))
        assert totals() == {("b", "en"): (1, 4), ("b", None): (1, 7), ("a", "de"): (1, 0)}
    store.commit(3, spark.createDataFrame([(2, "a", "en", 6)], kind))
    assert totals()["a", "en"] == (1, 6)


def test_counts_and_empty_tables(spark, docs, folder, tmp_path):
    definition = (folder / "word_bpe_49k.json").read_text()
    whole = Tokenizer.from_str(definition)
    for row in with_token_counts(docs, definition).collect():
        assert row.tokens == len(whole.encode(row.text or "", add_special_tokens=False).ids)
    none = docs.limit(0)
    write_token_ids(none, definition, 2, str(tmp_path / "ids"))
    assert read_token_ids(spark, str(tmp_path / "ids")).collect() == []
    assert encode_and_decode(none, (folder / "piece_bpe_32k.model").read_bytes()).collect() == []


def test_totals_hold_every_row_and_what_is_left(spark, folder, tmp_path):
    # made-up rows: a shared id, rows without one, and equal rows
    rows = [(1, "a b", "s", "en"), (1, "c", "s", "en"), (None, "d", "s", "en"), (None, "d", "s", "en"),
            (2, "e f g", "s", None), (3, None, "s", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 1), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    whole = Tokenizer.from_file(str(folder / "word_bpe_49k.json"))
    n = lambda *texts: sum(len(whole.encode(text, add_special_tokens=False).ids) for text in texts)
    got = {row.lang: tuple(row)[3:] for row in token_totals(spark, str(tmp_path), str(folder)).collect()}
    assert got == {"en": (5, n("a b", "c", "d", "d"), 3, n("d", "d")), None: (1, n("e f g"), 1, n("e f g"))}
