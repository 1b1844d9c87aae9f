"""Whitened components against NumPy's eigenvectors, and vectors that need a defined result."""

import numpy as np
import pytest

from kpisentry.llm.whitening import fit_whitening, identity_error, triangular_solve, whiten


@pytest.fixture(scope="module")
def table(spark):
    return lambda rows: spark.createDataFrame(rows, "id long, vector array<long>, whitened int")


def test_components_match_eigenvectors(table):
    rng = np.random.default_rng(5)
    # Dimension 5 is the sum of two others, dimension 6 is constant.
    x = rng.integers(-1000, 1000, (400, 5)) * np.array([1, 7, 3, 50, 2]) + 100_000
    x = np.column_stack([x, x[:, 0] + x[:, 1], np.full(400, 9)])
    vectors = table([(i, v.tolist(), 0) for i, v in enumerate(x)])
    model = fit_whitening(vectors)
    centred = x - x.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert np.allclose(model.variances, variances[::-1][:5], rtol=1e-10) and np.isclose(model.total, variances.sum())
    assert np.allclose(np.abs((model.components * axes[:, ::-1][:, :5]).sum(0)), 1, atol=1e-9)
    found = np.array([r.whitened for r in whiten(vectors, model, 4).orderBy("id").collect()])
    assert np.abs(found.T @ found / len(x) - np.eye(4)).max() < 1e-9 and identity_error(vectors, model, 4) < 1e-9


def test_odd_vectors(table):
    odd = [(5, None, 0), (6, [1], 0), (7, [], 0), (8, [1, None, 2], 0)]
    vectors = table([(1, [1, 2, 3], 0), (2, [3, 2, 7], 0), (None, [4, 2, 9], 0), (1, [4, 2, 9], 0), *odd])
    model = fit_whitening(vectors)
    assert model.n == 4 and model.sums.tolist() == [12, 8, 28] and len(model.variances) == 1
    assert sorted(str(r.id) for r in whiten(vectors, model).collect()) == ["1", "1", "2", "None"]


@pytest.mark.parametrize("rows", [[], [(1, [4, 5], 0)], [(1, [4, 5], 0), (2, [4, 5], 0)]])
def test_no_variance_gives_no_component(table, rows):
    vectors = table(rows)
    model = fit_whitening(vectors)
    assert len(model.variances) == 0 and identity_error(vectors, model) == 0
    assert [r.whitened for r in whiten(vectors, model).collect()] == [[]] * len(rows)


def test_triangular_solve():
    factor = np.triu(np.arange(1.0, 10).reshape(3, 3))
    rows = np.array([[1.0, 2, 3], [4, 5, 6]])
    assert np.allclose(triangular_solve(rows, factor) @ factor, rows)
