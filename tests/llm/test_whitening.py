"""Whitening against exact integer arithmetic over small vectors made up for the test."""

from fractions import Fraction

import numpy as np
import pytest

from retailflow.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


@pytest.mark.parametrize("top", [1, 300, 1 << 40, 1 << 61])
def test_counted_products_are_exact(top):
    x = np.random.default_rng(top % 97).integers(-top, top, (133, 7))
    x[:, 3] = 5
    whole = x.astype(object)
    sums, products = cross_products(x)
    assert (sums == whole.sum(axis=0)).all() and (products == whole.T @ whole).all()


def check(got, rows):
    """Compares the result with fractions, without bits or Spark."""
    x = {i: [int(np.floor(256 * c)) for c in v] for i, v in rows}
    fit = [list(v) for v in {tuple(v) for v in x.values()}]
    n, dims = len(fit), len(fit[0])
    sums = [sum(v[d] for v in fit) for d in range(dims)]
    cov = np.array([[float(Fraction(sum((n * v[a] - sums[a]) * (n * v[b] - sums[b]) for v in fit), n ** 3)) for b in range(dims)] for a in range(dims)])
    values = np.linalg.eigvalsh(cov)[::-1]
    whitened = {(r.vec_id, r.component): r.whitened for r in got}
    assert set(whitened) == {(i, k + 1) for i in x for k in range(min(4, dims))}
    for r in got:
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(cov), rel=1e-6) and r.identity_error < 1e-8
    one_each = {tuple(v): i for i, v in x.items()}.values()
    w = np.array([[whitened[i, k + 1] for k in range(min(4, dims))] for i in one_each])
    assert np.allclose(np.cov(w.T, bias=True), np.eye(w.shape[1]), atol=1e-8)
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(x[i], sums)] for i in one_each])
    # Projecting back gives the eigenvectors, which the covariance only stretches.
    axes = centred.T @ w / n
    assert np.allclose(cov @ axes, axes * values[: w.shape[1]], rtol=1e-6, atol=1e-6 * values[0] ** 1.5)


def test_whitened_vectors_equal_exact_arithmetic(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(0, [3, 2, 1, .7, .5, .2], (300, 6)) @ np.linalg.qr(rng.standard_normal((6, 6)))[0] + 1000
    rows = list(enumerate(x.tolist()))
    rows += [(1000 + k, rows[7][1]) for k in range(400)]
    odd = [(1, None), (2, [None] + [1.0] * 5), (3, [float("nan")] * 6), (4, [float("-inf")] + [0.0] * 5), (5, [])]
    docs = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(5)
    got = whiten(docs).collect()
    assert len(got) == 4 * len(rows)
    check(got, rows)


def test_few_dimensions_and_lengths_apart(spark):
    pairs = [(k, [float(k % 7), float(k * k % 11)]) for k in range(40)]
    other = [(100 + k, [float(k), float(-k), 1.0]) for k in range(3)]
    got = whiten(spark.createDataFrame([(i, v, None) for i, v in pairs + other], SCHEMA)).collect()
    check([r for r in got if r.vec_id < 100], pairs)
    flat = sorted((r.component, r.whitened is None, r.explained) for r in got if r.vec_id == 101)
    assert [f[:2] for f in flat] == [(1, False), (2, True), (3, True)] and flat[0][2] == pytest.approx(1)


def test_one_vector_and_none(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5], "x"), (None, [0.5, -0.5], "x")], SCHEMA)
    assert {(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in whiten(one).collect()} == {
        (1, 1, 0, None, None, None), (2, 1, 0, None, None, None)}
    assert whiten(one.limit(0)).count() == 0
