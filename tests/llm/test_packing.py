"""Packing into sequences, compared with best fit one by one, over made-up texts and lengths."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.packing import best_fit, cut_into_pieces, pack, packed_sequences

TEXTS = ["Hello  there", "", None, " a\n\n b", "x" * 3000, "word " * 700, "日本 語　 é", "<|endoftext|>  <|endoftext|> y",
         "tabs\t\tand  's", "\x85  z", "a b c " * 40]


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()


def best_fit_one_by_one(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [room for room in rooms if room >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("kind", ["mixed", "equal", "short"])
def test_as_few_sequences_as_best_fit(spark, kind):
    rng = np.random.default_rng(4)
    lengths = {"mixed": rng.integers(1, 101, 600), "equal": np.append(np.full(400, 30), rng.integers(1, 100, 200)),
               "short": rng.integers(1, 9, 600)}[kind].tolist()
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length int")
    sums = defaultdict(int)
    placed = best_fit(items, 100).collect()
    for row in placed:
        sums[row.sequence_id] += lengths[row.item]
    assert sorted(row.item for row in placed) == list(range(len(lengths)))
    assert max(sums.values()) <= 100
    assert len(sums) <= best_fit_one_by_one(lengths, 100) * 1.01 + 1


def test_sequences_hold_all_ids(spark, definition):
    # an id that two rows share, a row without one, and a column named like an output
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = pack(cut_into_pieces(docs, definition, 2, 256), 256)
    whole = Tokenizer.from_str(definition)
    ids_of = lambda text: whole.encode(text or "", add_special_tokens=False).ids + [2]
    pieces, sequences = defaultdict(list), {row.sequence_id: row.ids for row in packed_sequences(packed).collect()}
    for row in packed.collect():
        assert sequences[row.sequence_id][row.offset:row.offset + row.length] == row.ids
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        assert row.piece == 0 or row.length == 256
        pieces[row.doc.doc_id].append((row.start, row.ids))
    assert sum(map(len, sequences.values())) == sum(len(ids_of(text)) for _, text, _ in rows)
    for doc_id, text, _ in rows:
        if doc_id != 3:
            found = sorted(pieces[doc_id])
            assert [i for _, ids in found for i in ids] == ids_of(text)
            assert [start for start, _ in found] == np.cumsum([0] + [len(ids) for _, ids in found])[:-1].tolist()


def test_empty_table(spark, definition):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(cut_into_pieces(empty, definition, 2, 64), 64).collect() == []
