"""Whitening against NumPy's eigenvectors and exact fractions."""

from __future__ import annotations

import numpy as np
import pytest

from reelframe.llm import spectrum
from reelframe.llm.whitening import exact_products, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def made_vectors() -> list[tuple]:
    """Invented vectors: repeated ones, ties in variance, and rows that can't be used."""
    rng = np.random.default_rng(8)
    rows = [(k, [float(x) for x in row], "x") for k, row in enumerate(rng.normal(0, [1, .5, .5, .1, .01], (300, 5)).astype(np.float32))]
    rows += [(1000 + k, rows[k % 3][1], "x") for k in range(200)] + [(None, rows[0][1], None), (5, rows[5][1], "x")]
    return rows + [(2000, None, "x"), (2001, [], "x"), (2002, [1.0, None, 0.0, 0.0, 0.0], "x"), (2003, [float("nan")] * 5, "x"),
                   (2004, [float("inf"), 0.0, 0.0, 0.0, 0.0], "x"), (2005, [1.0, 2.0], "x"), (2006, [1e30, 0.0, 0.0, 0.0, 0.0], "x")]


def test_whitening_equals_numpy(spark):
    rows = made_vectors()
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), components=4).collect()
    used = [(k, np.floor(np.array(v) * 64).astype(int)) for k, v, _ in rows[:502]]
    fit = np.array(sorted({tuple(x.tolist()) for _, x in used}))
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    n, sums = len(fit), fit.sum(0)
    assert len(got) == 4 * len(used)
    wanted = {}
    for k, x in used:
        wanted.setdefault(k, (int(((n * x - sums) ** 2).sum()), (x - fit.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])))
    signs = {}
    for r in got:
        deviation, place = wanted[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9)
        sign = signs.setdefault(r.component, np.sign(r.whitened * place[r.component - 1]))
        assert r.whitened == pytest.approx(sign * place[r.component - 1], abs=1e-6)


def test_tables_without_variance_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame(made_vectors()[-7:-2], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(k, [0.5, 0.25], "") for k in range(9)], SCHEMA)).count() == 0


def test_polynomial_and_roots_are_exact():
    rng = np.random.default_rng(3)
    for size, rank in ((1, 1), (2, 1), (5, 3), (9, 9)):
        half = rng.integers(-9, 10, (size, rank))
        matrix = np.array((half @ half.T).tolist(), object)
        primes = spectrum.primes_for(2 * spectrum.polynomial_bound(matrix))
        found = spectrum.join_remainders([spectrum.polynomial_modulo(matrix, p) for p in primes], primes)
        # Every matrix is a root of its own polynomial.
        value, power = np.zeros((size, size), object), np.diag([1] * size).astype(object)
        for c in found:
            value, power = value + c * power, power @ matrix
        assert found[-1] == 1 and not value.any()
        roots = spectrum.largest_roots(found, size, 64)
        floats = np.linalg.eigvalsh(matrix.astype(float))[::-1]
        assert len(roots) == np.linalg.matrix_rank(matrix.astype(float))
        assert np.allclose([r / 2**64 for r in roots], floats[:len(roots)], rtol=1e-9)


def test_eigenvectors_of_repeated_and_close_values():
    turn = np.array([[1, 1, 0], [1, -1, 0], [0, 0, 1]])
    matrix = np.array((turn @ np.diag([3, 3, 6]) @ turn.T).tolist(), object)  # 6 three times
    vectors = np.array(list(spectrum.eigenvectors(matrix, [6 << 64] * 3, 64)))
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-14)
    near = np.array([[10**15, 1], [1, 10**15]], object)  # the two values differ in the last of 15 digits
    first, second = spectrum.eigenvectors(near, [10**15 + 1 << 64, 10**15 - 1 << 64], 64)
    assert np.allclose(np.abs([first, second]), np.sqrt(0.5), atol=1e-15) and first[0] * first[1] > 0 > second[0] * second[1]


def test_products_of_large_integers():
    rows = np.random.default_rng(4).integers(-2**61, 2**61, (5000, 3))
    wide = rows.astype(object)
    assert (exact_products(rows) == wide.T @ wide).all()
