"""Whitened vectors against NumPy over the whole table."""

from __future__ import annotations

import math

import numpy as np
import pytest

from llm import whitening
from llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "own") for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("rows", [7, 1024])
def test_against_numpy(spark, monkeypatch, rows):
    monkeypatch.setattr(whitening, "ROWS", rows)
    rng = np.random.default_rng(1)
    values = (rng.normal(size=(300, 20)) * np.linspace(0.1, 2, 20)).astype(np.float32)
    vectors = list(enumerate(values)) + [(1000 + i, values[5]) for i in range(200)] + [(None, values[6])]
    odd = [(2000, None), (2001, []), (2002, [None] * 20), (2003, [math.nan] * 20), (2004, [math.inf] * 20), (2005, [1.0] * 3)]
    got = whiten(table(spark, vectors + odd), 16).collect()
    assert len(got) == 501 * 16

    x = np.floor(values.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, ddof=0)
    e, axes = np.linalg.eigh(covariance)
    by_row = {(r.vec_id, r.component): r for r in got}
    for component in (1, 2, 16):
        expected = (x - total / n) @ axes[:, -component] / math.sqrt(e[-component])
        found = np.array([by_row[i, component].whitened for i in range(300)])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-8
        assert math.isclose(by_row[0, component].explained, e[-component] / e.sum(), rel_tol=1e-9)
        assert by_row[1000, component].whitened == pytest.approx(by_row[5, component].whitened)
        assert by_row[None, component].whitened == pytest.approx(by_row[6, component].whitened)
    for i in range(300):
        assert by_row[i, 1].deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], total, strict=True))
    assert {r.n for r in got} == {n}
    assert {r.identity_error for r in got}.pop() < 1e-9


def test_tables_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, None)])).count() == 0
    assert whiten(table(spark, [(1, [1, 2]), (2, [1, 2])])).count() == 0
    line = whiten(table(spark, [(1, [0, 0]), (2, [1, 1])])).collect()
    assert sorted(abs(r.whitened) for r in line) == pytest.approx([1, 1])
    assert [r.explained for r in line] == pytest.approx([1, 1])


def test_deviations_beyond_64_bits():
    x = np.array([[0, 1], [5, 5]])
    got = whitening.deviations(x, 10**10, np.array([0, 0])).to_pylist()
    assert [int(v) for v in got] == [10**20, 50 * 10**20]
