"""Whitening against numpy's eigenvectors, and its eigenvalue solver on matrices with equal eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from armature.llm.eigen import leading_eigenpairs
from armature.llm.whitening import fit_whitening, grid_vectors, with_whitened


def symmetric(values: list[float], seed: int = 0) -> np.ndarray:
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [
    [5.0, 4, 3, 2, 1], [3.0, 3, 3, 1, 1, 1], [1.0] * 7, [0.0] * 4, [7.0], [2.0, -5], [1e12, 1e12 * (1 - 1e-9), 1, 1e-9, 0], [1.0 / (k + 1) for k in range(90)],
])
def test_leading_eigenpairs(values):
    matrix = symmetric(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 8)
    k, size = min(8, len(values)), max(np.abs(values).max(), 1e-300)
    assert np.allclose(found, sorted(values, reverse=True)[:k], atol=1e-13 * size * len(values), rtol=0)
    assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * size * len(values))


def test_diagonal_and_block_matrices():
    """Matrices that fall apart into blocks have zeros beside the diagonal."""
    blocks = np.zeros((9, 9))
    for i in range(0, 9, 3):
        blocks[i: i + 3, i: i + 3] = symmetric([4.0, 2, 1], 1)
    for matrix in (np.diag([3.0, 1, 2, 3]), (blocks + blocks.T) / 2):
        found, vectors = leading_eigenpairs(matrix, 9)
        assert np.allclose(found, np.sort(np.linalg.eigvalsh(matrix))[::-1])
        assert np.allclose(vectors @ matrix @ vectors.T, np.diag(found), atol=1e-10)


def test_whitened_rows_equal_numpy(spark):
    r = np.random.default_rng(3)
    vectors = (r.standard_normal((700, 12)) @ r.standard_normal((12, 12))).astype(np.float32)
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    # Made-up odd rows: repeated, null, empty, with null or non-finite entries, and of another length.
    rows += rows[:200]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    given = spark.createDataFrame(rows + [(None, v, 0.5) for v in odd], "vec_id long, embedding array<float>, whitened double").repartition(5)
    grid = grid_vectors(given, "embedding")
    model = fit_whitening(grid, components=5)
    x = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    got = with_whitened(grid, model).collect()
    assert len(got) == model.n == len(rows) and model.identity_error < 1e-9
    assert np.allclose(model.variances, values) and np.isclose(sum(model.explained()), values.sum() / np.cov(x.T, bias=True).trace())
    wanted = (x - x.mean(axis=0)) @ directions / np.sqrt(values)
    signs = np.sign((directions * model.components.T).sum(axis=0))
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    apart = {i: sum((n * int(c) - s) ** 2 for c, s in zip(x[i], sums)) for i in range(700)}
    for row in got:
        assert np.allclose(row.whitened, wanted[row.vec_id] * signs, atol=1e-9) and row.deviation == apart[row.vec_id]


def test_directions_without_spread_and_tables_without_vectors(spark):
    rows = [(i, [float(i % 2), 1.0, 1.0]) for i in range(10)]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    grid = grid_vectors(given, "embedding")
    got = with_whitened(grid, fit_whitening(grid)).collect()
    assert {(abs(r.whitened[0]), *r.whitened[1:]) for r in got} == {(1.0, None, None)}
    one = grid.where("vec_id = 1")
    assert with_whitened(one, fit_whitening(one)).first().whitened == [None] * 3
    for none in (grid.limit(0), grid_vectors(spark.createDataFrame([(1, None)], given.schema), "embedding")):
        model = fit_whitening(none)
        assert model.n == 0 and with_whitened(none, model).collect() == []
