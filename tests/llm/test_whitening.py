"""Exact components and whitening against NumPy's decomposition and Python's integers, on vectors made for the tests."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from ratewise.llm import whitening


def _frame(spark, rows):
    return spark.createDataFrame(
        [(i, v, 5) for i, v in rows], "vec_id bigint, embedding array<double>, n int"
    ).repartition(3)


def _determinant(matrix, x):
    """det(x - matrix) in fractions."""
    m = [[Fraction(int(x) * (i == j) - int(v)) for j, v in enumerate(row)] for i, row in enumerate(matrix)]
    result = Fraction(1)
    for k in range(len(m)):
        pivot = next((i for i in range(k, len(m)) if m[i][k]), None)
        if pivot is None:
            return Fraction(0)
        if pivot != k:
            m[k], m[pivot], result = m[pivot], m[k], -result
        result *= m[k][k]
        for i in range(k + 1, len(m)):
            factor = m[i][k] / m[k][k]
            m[i] = [a - factor * b for a, b in zip(m[i], m[k], strict=True)]
    return result


def test_polynomial_is_exact(spark):
    r = np.random.default_rng(1)
    for size in (1, 2, 3, 7):
        half = r.integers(-10**6, 10**6, (size, size + 1))
        half[-1] = half[0]  # equal rows: a root is 0
        matrix = (half @ half.T).astype(object)
        polynomial = whitening.characteristic_polynomial(spark, matrix)
        for x in (0, 5, -3, 10**9):
            assert sum(c * x ** k for k, c in enumerate(polynomial)) == _determinant(matrix, x)


def test_repeated_and_missing_roots():
    polynomial = np.polynomial.polynomial.polyfromroots([0, 0, 3, 3, 3, 10, 11]).round().astype(int).tolist()
    roots, shift = whitening.largest_roots(polynomial, 32)
    assert [(root / 2**shift, n) for root, n in roots] == [(11, 1), (10, 1), (3, 3)]
    roots, shift = whitening.largest_roots(polynomial, 4)
    assert [(root / 2**shift, n) for root, n in roots] == [(11, 1), (10, 1), (3, 2)]
    axes = whitening.null_vectors(np.diag([3, 10, 3, 3, 11]).astype(object), whitening.Decimal(3), 3)
    assert np.allclose(axes @ axes.T, np.eye(3), atol=1e-15) and np.allclose(axes[:, [1, 4]], 0)


def test_moments_are_exact_for_large_entries(spark):
    rows = [[2**62, -5], [-(2**61) - 1, 7], [3, -(2**40)]]
    frame = spark.createDataFrame([(v,) for v in rows], "entries array<bigint>")
    wide = [[1, *v] for v in rows]
    want = [[sum(v[i] * v[j] for v in wide) for j in range(3)] for i in range(3)]
    assert whitening.moments(frame, 2).tolist() == want


def test_whitening_matches_a_dense_decomposition(spark):
    r = np.random.default_rng(2)
    x = r.standard_normal((300, 6)) @ r.standard_normal((6, 6))
    x[:, 5] = 0.25  # nothing varies here
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    frame = _frame(spark, [*rows, rows[0], (None, rows[1][1]), *odd])
    got = whitening.whiten(frame, components=4).collect()
    used = np.vstack([x, x[0], x[1]])
    whole = np.floor(64 * used)
    n, sums = len(whole), whole.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    want = (whole - sums / n) @ axes / np.sqrt(values)
    assert len(got) == n and {row.vec_id for row in got} == {*range(300), None}
    for row in got:
        at = 301 if row.vec_id is None else row.vec_id
        assert row.n == n and row.identity_error < 1e-9
        assert row.deviation == sum(int(n * a - s) ** 2 for a, s in zip(whole[at], sums, strict=True))
        assert np.allclose(np.abs(row.whitened), np.abs(want[at]), atol=1e-9)
        assert np.allclose(row.explained, values / np.trace(np.cov(whole.T, bias=True)), rtol=1e-12)


def test_each_length_by_itself_and_equal_vectors(spark):
    rows = [(i, [float(i), float(i * i)]) for i in range(6)] + [(10 + i, [1.0, 2.0, 3.0]) for i in range(3)]
    got = {r.vec_id: r for r in whitening.whiten(_frame(spark, rows)).collect()}
    assert [got[i].n for i in (0, 10)] == [6, 3] and len(got[0].whitened) == 2
    assert got[11].whitened == [] and got[11].identity_error is None and got[11].deviation == 0
    assert math.isclose(sum(got[0].explained), 1)
    assert whitening.whiten(_frame(spark, rows).where(F.col("vec_id") < 0)).count() == 0
