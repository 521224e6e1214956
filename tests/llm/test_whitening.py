"""Whitened embeddings against numpy on all rows."""

import numpy as np
import pytest

from candlekit.llm import whitening

SCHEMA = "vec_id long, v array<float>, white string, x int, n int"


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors, a third of them equal, with rows that cannot be used."""
    rng = np.random.default_rng(4)
    rows = (rng.normal(0, 1, (200, 12)) * np.arange(1, 13)).astype(np.float32).tolist()
    bad = [None, [None] + [0.5] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    return rows + [rows[0]] * 100 + bad


def test_components_equal_those_of_all_rows(spark, vectors):
    table = spark.createDataFrame([(i, v, "w", 1, 2) for i, v in enumerate(vectors)], SCHEMA)
    found = {r.vec_id: r.white for r in whitening.whiten(table, "v").collect()}
    grid = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in v] for v in vectors[:300]])
    n, sums = len(grid), grid.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(grid.T.astype(float), bias=True))
    order = np.argsort(-variances)[:8]
    white = (grid - sums / n) @ axes[:, order] / np.sqrt(variances[order])
    assert sorted(found) == list(range(300))
    assert [found[i].deviation for i in range(n)] == ((n * grid - sums) ** 2).sum(axis=1).tolist()
    own = np.array([found[i].whitened for i in range(n)])
    signs = np.sign((own * white).sum(axis=0))
    assert np.abs(own * signs - white).max() < 1e-8
    assert np.allclose(found[0].explained, variances[order] / variances.sum())
    assert found[0].n == n and found[0].identity_error < 1e-9


def test_short_vectors_end_in_zeros(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (3, [3.0, 0.0]), (None, []), (5, [1.0, 0.0])]
    found = {r.vec_id: r.white for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, v array<double>"), "v").collect()}
    assert len(found) == 5 and found[2] == found[5] and len(found[None].whitened) == 2


def test_equal_vectors_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, v array<double>")
    assert [(r.white.n, r.white.deviation, r.white.whitened) for r in whitening.whiten(table, "v").collect()] == [(2, 0, [])] * 2
    assert whitening.whiten(table.limit(0), "v").collect() == []
