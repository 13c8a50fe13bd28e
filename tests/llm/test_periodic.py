"""Periodic runs, compared with a search of every period, over small made-up texts."""

import random

import numpy as np

from shelfwise.llm.periodic import collapse_runs, find_runs


def runs_of(words, shortest):
    """Each stretch with its smallest period, by start and period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period:
                found.setdefault((start, stop + period - start), period)
            start = max(stop, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items() if n >= shortest), key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < .5:
        first = rng.randrange(len(words))
        period = rng.randint(1, len(words) - first)
        words = [words[i] if i < first else words[first + (i - first) % period] for i in range(len(words))]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(7)
    for _ in range(150):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 6))]
        symbols = np.array([word for text in texts for word in text], np.uint64)
        number = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        for shortest in (2, 12):
            got = list(zip(*[x.tolist() for x in find_runs(symbols, number, len(texts), shortest)]))
            assert got == [(k, *run) for k, text in enumerate(texts) for run in runs_of(text, shortest)]


def test_documents(spark):
    rng = random.Random(8)
    texts = [rng.choice([" ", "\n ", "\x0b"]).join(f"é{word}" for word in made_up_words(rng)) for _ in range(60)]
    texts += [None, "", " ", "x\xa0x " * 20, "long repeated line\n" * 80_000, texts[0]]
    rows = [(i, text, "r") for i, text in enumerate(texts)] + [(0, texts[0], "r"), (None, "a " * 15, None)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(got) == len(rows)
    by_id = dict((row[0], row[1]) for row in rows)
    for row in got:
        words = (by_id[row.doc.doc_id] or "").encode().split()
        runs = [(0, 240_000, 3)] if len(words) == 240_000 else runs_of(words, 12)
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        assert row.n_words == len(words) and [tuple(run) for run in row.runs] == runs
        assert row.kept.encode() == b" ".join(words[i] for i in np.flatnonzero(keep))
    assert any(row.runs for row in got)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
