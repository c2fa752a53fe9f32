"""Whitening against one matrix computation over all distinct vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from visitlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x int, weight string"


def table(spark, vectors):
    """Embeddings with columns whose names also occur inside the operator."""
    return spark.createDataFrame([(i, v, 1, "a") for i, v in enumerate(vectors)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(3)
    base = (pick.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.4, 0.3] + 0.7).astype(np.float32).tolist()
    odd = [None, [1.0, None] + [0.0] * 4, [math.nan] + [0.0] * 5, [0.0] * 5 + [-math.inf], [-0.0] * 6, [0.0] * 6, [0.001] * 6]
    return base + odd + [base[0]] * 200 + base[:20]


@pytest.mark.parametrize("by_count", [False, True])
def test_every_row_is_whitened(spark, vectors, by_count):
    usable = {i: v for i, v in enumerate(vectors) if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    whole = {i: tuple(math.floor(256 * c) for c in v) for i, v in usable.items()}
    fit = np.array([*whole.values()] if by_count else [*{*whole.values()}])
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = {(r["vec_id"], r["component"]): r for r in whiten(table(spark, vectors), by_count=by_count).collect()}
    assert {*got} == {(i, c) for i in usable for c in range(1, 5)}
    for c in range(1, 5):
        column = np.array([got[i, c]["whitened"] for i in usable])
        want = np.array([(np.array(x) - sums / n) @ directions[:, -c] / math.sqrt(values[-c]) for x in whole.values()])
        assert np.allclose(column, want, atol=1e-8) or np.allclose(column, -want, atol=1e-8)
    for (i, c), r in got.items():
        assert (r["n"], r["deviation"]) == (n, sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[i], sums)))
        assert math.isclose(r["explained"], values[-c] / values.sum(), rel_tol=1e-9) and r["identity_error"] < 1e-9


def test_directions_without_variance_are_null(spark):
    rows = whiten(table(spark, [[1.0, 2.0], [1.0, 3.0], [1.0]])).collect()
    assert {(r["component"], r["whitened"] is None, r["explained"] > 0) for r in rows} == {(1, False, True), (2, True, False)}
    assert {r["whitened"] for r in whiten(table(spark, [[1.0, 2.0]] * 3)).collect()} == {None}


def test_huge_entries(spark):
    """Sums of integers near the limit stay exact; a deviation too large for a long is null."""
    rows = whiten(table(spark, [[1e16], [-1e16], [3e16], [1e38]])).collect()
    assert len(rows) == 4 and {r["deviation"] for r in rows} == {None}


@pytest.mark.parametrize("vectors", [[], [None], [[]]])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).count() == 0
