"""Benchmark passages compared with a word-by-word search over small made-up texts."""

import random
import re

import numpy as np

from shelfwise.llm.decontamination import find_benchmark_passages, remove_benchmark_passages
from shelfwise.llm.fm_index import FmIndex

PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, spans string, doc int"


def split(text):
    return re.findall(PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct_search(text, items, window):
    words, hit, found = split(text), set(), set()
    for item, phrase in items:
        own = split(phrase)
        for start in range(max(1, len(own) - window + 1) if own else 0):
            part = own[start:start + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_hits_equal_direct_search(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "Of", "a1", "é", "x-y", "日本", "run", "it's"])
    line = lambda n: rng.choice([" ", ", "]).join(word() for _ in range(n))
    items = [(i, line(rng.randint(1, 12) + 3)) for i in range(12)]
    items += [(12, "of the"), (13, None), (14, ""), (None, "run run run"), (3, items[3][1])]
    rows = [(i, line(rng.randint(0, 60)) + " " + (rng.choice(items)[1] or "") + "." + line(3), "s", 1)
            for i in range(60)] + [(60, None, None, None), (61, "", "s", 1), (None, items[0][1], "s", 1)]
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    got = {row.doc.doc_id: row for row in find_benchmark_passages(docs, benchmark, window=5).collect()}
    for doc, text, *_ in rows:
        row = got[doc]
        assert (row.n_words, row.n_hit, row["items"]) == direct_search(text, items, 5)
    left = remove_benchmark_passages(docs, benchmark, window=5)
    assert left.columns == docs.columns
    for row in left.collect():
        found = got[row.doc_id]
        assert len(split(row.text)) <= found.n_words - found.n_hit
        if not found.n_hit:
            assert row.text == dict((r[0], r[1]) for r in rows)[row.doc_id]


def test_only_passages_are_cut(spark):
    items = spark.createDataFrame([(1, "one two three"), (2, "Four five")], "item_id long, text string")
    rows = [(1, "É one, two THREE! four-five.\n日本", "s", 1), (2, "one two", "s", 1), (3, None, "s", 1),
            (4, "one two three 日本 four five", "s", 1), (5, "", "s", 1)]
    left = remove_benchmark_passages(spark.createDataFrame(rows, SCHEMA), items)
    assert {row.doc_id: row.text for row in left.collect()} == {
        1: "É .\n日本", 2: "one two", 3: None, 4: " 日本 ", 5: ""}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", "s", 1)], SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).first().n_hit == 0
    assert find_benchmark_passages(docs.limit(0), none).collect() == []


def test_index_finds_every_place():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 4, 3000)
    index = FmIndex(text)
    patterns = np.array([[1, 2, 3], [3, 3, 3], [1, 1, 9], [2, 1, 2]])
    low, high = index.search(patterns)
    for pattern, a, b in zip(patterns, low, high):
        want = [i for i in range(len(text) - 2) if (text[i:i + 3] == pattern).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want
