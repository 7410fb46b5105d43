"""Whitened embeddings equal those of a dense eigendecomposition."""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.whitening import whitened

SCHEMA = "vec_id bigint, embedding array<double>, n int"
ODD = [None, [], [1.0], [0.5, float("nan"), 1.0, 1.0, 1.0], [0.5, None, 1.0, 1.0, 1.0],
       [float("inf"), 0.0, 0.0, 0.0, 0.0], [1e300, 0.0, 0.0, 0.0, 0.0]]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA).repartition(4)


def made_up(rows=300, seed=4):
    """Five dimensions: two close to each other, one constant."""
    c = np.random.default_rng(seed).normal(0, 1, (rows, 5)) * [30, 3, 0.5, 1, 1]
    c[:, 1] = c[:, 0] + c[:, 1] / 300
    c[:, 4] = 2.5
    return c.tolist()


def test_equals_a_dense_eigendecomposition(spark):
    good = made_up()
    vectors = good + good[:40] + ODD  # copies get results but carry no weight
    rows = whitened(table(spark, vectors)).collect()
    x = np.floor(64 * np.array(good + good[:40])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert len(rows) == 4 * len(x) and {r.component for r in rows} == {1, 2, 3, 4}
    got = np.zeros((len(x), 4))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - sums)
        assert np.isclose(r.explained, values[r.component - 1] / values.sum(), rtol=1e-9)
        assert r.identity_error < 1e-9
    want = (x - sums / n) @ directions / np.sqrt(values)
    signs = np.sign((want * got).sum(axis=0))
    assert np.allclose(got, want * signs, atol=1e-6)


def test_dependent_dimensions_have_no_component_of_their_own(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(-50, 50, (200, 3)) / 8
    vectors = np.hstack([a, a[:, :1] + a[:, 1:2], a[:, :1]]).tolist()
    rows = whitened(table(spark, vectors)).collect()
    assert {r.component for r in rows} == {1, 2, 3}
    assert max(r.identity_error for r in rows) < 1e-9


def test_tables_without_variance_are_empty(spark):
    for vectors in (ODD, [[1.0, 2.0]] * 3, [[1.0, 2.0]]):
        assert whitened(table(spark, vectors)).count() == 0
    assert whitened(table(spark, ODD).filter("false")).count() == 0


def test_deviation_beyond_64_bits_is_null(spark):
    rows = whitened(table(spark, [[2.0 ** 40, 0.0], [0.0, 1.0], [1.0, 0.0]])).collect()
    assert {r.deviation for r in rows} == {None}
