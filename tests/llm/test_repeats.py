"""Repeated strings and passages, compared with brute force over small made-up texts."""

import random
from collections import defaultdict

import pytest

from shelfwise.llm.substring_dedup import remove_repeated_passages
from shelfwise.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, ref string, kept int"


def made_up_rows(seed: int) -> list[tuple]:
    """Random words with copied passages, near copies, repeats within a text and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéß日") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(15, 60))) for _ in range(4)]
    texts = []
    for _ in range(40):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30)))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages), word()]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    base = texts[0].split(" ")
    for _ in range(8):
        near = list(base)
        near[rng.randrange(len(near))] = word()
        texts.append(" ".join(near))
    # texts of just under and just over a window, next to each other
    texts += ["An " * 20, "An " * 20 + "x", ("An " * 20)[1:], ("An " * 20)[2:]]
    texts += ["", "aaaa " * 60, "-" * 300, None, "x", texts[1], texts[1]]
    rows = [(i * 3, text, "r", 1) for i, text in enumerate(texts)]
    return rows + [rows[5], (None, texts[2], None, None), (9, texts[3], "r", 1)]


def kept_bytes(rows, length):
    places = defaultdict(int)
    data = [(row[1] or "").encode() for row in rows]
    for text in data:
        for i in range(len(text) - length + 1):
            places[text[i:i + length]] += 1
    for text in data:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if places[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(text), bytes(c for c, g in zip(text, gone) if not g), sum(gone), runs


def kept_words(rows, length):
    first = {}
    split = [(row[1] or "").split() for row in rows]
    ids = [-(1 << 63) if row[0] is None else row[0] for row in rows]
    for doc, words in zip(ids, split):
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            first[key] = min(doc, first.get(key, doc))
    for doc, words in zip(ids, split):
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc:
                gone[i:i + length] = [True] * length
        yield len(words), " ".join(w for w, g in zip(words, gone) if not g), sum(gone)


@pytest.mark.parametrize("limit", [50_000, 3])
@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_equal_brute_force(spark, seed, limit):
    rows = made_up_rows(seed)
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length=60, gram=20, group_limit=limit)
    found = sorted((str(r.doc.doc_id), r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in got.collect())
    assert found == sorted((str(row[0]), *want) for row, want in zip(rows, kept_bytes(rows, 60)))
    assert any(r[3] for r in found) and any(r[1] and not r[3] for r in found)


@pytest.mark.parametrize("limit", [50_000, 3])
@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_equal_brute_force(spark, seed, limit):
    rows = made_up_rows(seed)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=12, gram=4, group_limit=limit)
    found = sorted((str(r.doc.doc_id), r.n_words, r.kept, r.n_removed) for r in got.collect())
    assert found == sorted((str(row[0]), *want) for row, want in zip(rows, kept_words(rows, 12)))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(empty).collect() == []
    assert remove_repeated_passages(empty).collect() == []
