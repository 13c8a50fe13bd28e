"""Long words that polynomial hashes take for each other, made up for the test, stay apart."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfwise.llm.decontamination import find_benchmark_passages
from shelfwise.llm.encoding import encode_by_words
from shelfwise.llm.hashing import WHITE, range_hashes, words
from shelfwise.llm.substring_dedup import remove_repeated_passages

# the Thue-Morse word of 1,024 letters, and the same with its letters exchanged
LETTERS = "".join("ab"[i.bit_count() % 2] for i in range(1024))
EXCHANGED = LETTERS.translate(str.maketrans("ab", "ba"))


def test_hashes_differ():
    blob = np.frombuffer(f"{LETTERS} {EXCHANGED}".encode(), np.uint8)
    starts, ends, hashes = words(blob, WHITE)
    assert hashes[0] != hashes[1]
    assert len(set(range_hashes(blob, starts, ends).tolist())) == 2


def test_no_passage_is_shared(spark):
    rest = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join([*rest[:30], LETTERS, *rest[30:]])), (2, " ".join([*rest[:30], EXCHANGED, *rest[30:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [row.n_removed for row in remove_repeated_passages(docs).collect()] == [0, 0]
    items = spark.createDataFrame([("x", " ".join(["w1"] * 5 + [LETTERS] + ["w2"] * 4))], "item_id string, text string")
    other = docs.select("doc_id").limit(1).selectExpr(
        "doc_id", f"'{' '.join(['w1'] * 5 + [EXCHANGED] + ['w2'] * 4)}' as text")
    assert [row.n_hit for row in find_benchmark_passages(other, items).collect()] == [0]


def test_remembered_words_keep_their_ids():
    tokenizer = Tokenizer(models.WordLevel({LETTERS: 0, EXCHANGED: 1, "?": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    ids, counts = encode_by_words(tokenizer.to_str(), pa.array([LETTERS, EXCHANGED]))
    assert ids.tolist() == [0, 1] and counts.tolist() == [1, 1]
