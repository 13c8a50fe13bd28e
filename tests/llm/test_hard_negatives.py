"""Hard negatives, compared with scoring every pair, over made-up vectors."""

import numpy as np
import pytest

from shelfwise.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def all_pairs(rows, positives, negatives):
    usable = [(i, np.array(v), label) for i, v, label, _ in rows
              if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-int(vector[:len(v)] @ v[:len(vector)]), i, other) for i, v, other in usable)
        best = [(i, -s) for s, i, other in scored if other == label and i != anchor][:positives]
        for positive, score in best:
            found = [(i, -s) for s, i, other in scored if other != label and 80 * score <= -100 * s <= 100 * score]
            for rank, (i, s) in enumerate(found[:negatives], 1):
                yield anchor, positive, rank, i, score, s


@pytest.mark.parametrize("shard, block", [(32768, 1024), (100, 7)])
def test_equal_to_scoring_all_pairs(spark, monkeypatch, shard, block):
    monkeypatch.setattr(mining, "SHARD", shard)
    monkeypatch.setattr(mining, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 40, (6, 8))
    vectors = np.floor(centres[rng.integers(0, 6, 400)] + rng.normal(0, 12, (400, 8)))
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    # equal vectors of both labels tie; odd rows take no part
    rows += [(400 + i, rows[10][1], i % 3, None) for i in range(20)]
    rows += [(430, None, 1, ""), (440, [1.0, None], 1, ""), (450, [float("nan")] * 8, 1, ""), (460, [1.0] * 8, None, ""),
             (470, [], 1, ""), (480, [0.0] * 8, 1, ""), (490, [5.0, 7.0], 2, ""), (500, [float("inf")] * 8, 0, "")]
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0").collect()
    want = list(all_pairs(rows, 5, 5))
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_bounds_save_scores_of_clustered_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 100, (20, 16))
    vectors = np.floor(np.repeat(centres, 100, axis=0) + rng.normal(0, 1, (2000, 16)))
    anchors = vectors[::50]
    best = np.sort(anchors @ vectors.T, axis=1)[:, -5]
    windows = mining.Windows(np.arange(40), best, np.full(40, np.inf), 40, 5)
    scored = mining.search(anchors, lambda anchor, rows: np.ones(len(rows), bool), vectors, np.arange(2000), windows)
    assert scored < 0.6 * anchors.shape[0] * len(vectors)
    assert all(len(score) == 5 for score, _ in windows.found)


def test_no_anchors(spark):
    rows = spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA)
    assert mining.hard_negatives(rows, "vec_id % 10 = 0").collect() == []
    assert mining.hard_negatives(rows.limit(0), "vec_id % 10 = 0").collect() == []
