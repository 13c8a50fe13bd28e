"""Near-duplicate vectors against all pairs, over vectors that the test makes."""

import numpy as np
import pytest

from shelfwise.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, copies int"


def made_up_vectors(count: int) -> list[tuple]:
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=24) for _ in range(count)]
    for i in range(count // 2):
        vectors.append(vectors[i] * rng.uniform(0.5, 2) + rng.normal(size=24) * rng.choice([0.05, 0.2, 0.4, 0.5]))
    vectors += [vectors[0]] * 5
    rows = [(i, [float(np.float32(x)) for x in vector], 1) for i, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0]]
    return rows + [(len(rows) + i, vector, None) for i, vector in enumerate(odd)]


@pytest.mark.parametrize("cell_rows", [1000, 40])
def test_links_equal_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(embeddings, "CELL_ROWS", cell_rows)
    rows = made_up_vectors(400)
    good = [row for row in rows[:-7]] + [rows[-1]]
    matrix = np.array([(row[1] + [0.0] * 24)[:24] for row in good])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    close = (matrix @ matrix.T >= 0.9) & ~np.eye(len(good), dtype=bool)
    got = {row.vec_id: row for row in embeddings.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for row in rows[-7:-1]:
        assert (got[row[0]].n_links, got[row[0]].component_id, got[row[0]].kept) == (0, row[0], True)
    found = np.array([got[row[0]].n_links for row in good])
    assert (found <= close.sum(axis=1)).all()
    assert found.sum() >= 0.97 * close.sum() > 0
    assert all(row.kept == (row.vec_id == row.component_id) for row in got.values())
    assert {got[i].component_id for i in range(600, 605)} == {got[0].component_id}


def test_empty_table(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
