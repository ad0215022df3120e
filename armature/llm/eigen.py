"""Leading eigenvectors of a symmetric matrix that fits on one machine.

Householder reflections make the matrix tridiagonal.  Counting the negative
pivots of a shifted tridiagonal matrix (a Sturm count) tells how many
eigenvalues lie below the shift, so bisection finds any of them to the last
bit without the others.  Inverse iteration then gives each eigenvector;
within a cluster of close eigenvalues every iterate is made orthogonal to the
vectors already found.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues nearer to each other than this share of the matrix norm form a cluster.
CLUSTER = 1e-3
ITERATIONS = 6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the tridiagonal form, and the reflections that lead to it."""
    a = np.array(matrix, float)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        size = np.sqrt(v @ v)
        if np.any(v[1:]):
            v[0] += np.copysign(size, v[0])
            a[k + 1, k] = -np.copysign(size, v[0])
            v /= np.sqrt(v @ v)
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            w = p - (v @ p) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        else:
            v = np.zeros(len(v))
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each ``x``."""
    tiny = np.finfo(float).tiny * max(1.0, float(np.max(off * off, initial=0.0)))
    squares = np.concatenate([[0.0], off * off])
    below, pivot = np.zeros(len(x), int), np.ones(len(x))
    for d, e2 in zip(diagonal, squares):
        pivot = d - x - e2 / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues by bisection, greatest first."""
    n = len(diagonal)
    radius = np.concatenate([[0.0], np.abs(off)]) + np.concatenate([np.abs(off), [0.0]])
    spread = 1e-14 * float(np.max(np.abs(diagonal) + radius))
    low = np.full(k, float(np.min(diagonal - radius)) - spread)
    high = np.full(k, float(np.max(diagonal + radius)) + spread)
    at_most = n - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if not np.any((low < middle) & (middle < high)):
            return middle
        up = count_below(diagonal, off, middle) <= at_most
        low, high = np.where(up, middle, low), np.where(up, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = b by elimination with row exchanges; pivots are ``least`` at least."""
    n = len(b)
    d, lower = (diagonal - shift).tolist(), off.tolist()
    up, far, x = off.tolist() + [0.0], [0.0] * n, b.tolist()
    for i in range(n - 1):
        if abs(d[i]) >= abs(lower[i]):
            factor = lower[i] / (d[i] if abs(d[i]) > least else least)
            d[i + 1] -= factor * up[i]
            x[i + 1] -= factor * x[i]
        else:
            factor = d[i] / lower[i]
            d[i], up[i], d[i + 1], far[i], up[i + 1] = (
                lower[i], d[i + 1], up[i] - factor * d[i + 1], up[i + 1], -factor * up[i + 1])
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
    for i in range(n - 1, -1, -1):
        known = (up[i] * x[i + 1] if i + 1 < n else 0.0) + (far[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (d[i] if abs(d[i]) > least else least)
    return np.array(x)


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    The entry of greatest size of every eigenvector is positive.
    """
    k = min(k, len(matrix))
    scale = float(np.max(np.abs(matrix), initial=0.0)) or 1.0
    diagonal, off, reflections = tridiagonal(np.asarray(matrix, float) / scale)
    values = leading_eigenvalues(diagonal, off, k)
    norm = float(np.max(np.abs(diagonal), initial=0.0) + 2 * np.max(np.abs(off), initial=0.0)) or 1.0
    least = np.finfo(float).eps * norm
    random = np.random.default_rng(1)
    vectors = np.zeros((k, len(matrix)))
    for j in range(k):
        first = j
        while first and values[first - 1] - values[first] < CLUSTER * norm:
            first -= 1
        x = random.standard_normal(len(matrix))
        for _ in range(ITERATIONS):
            x = _solve(diagonal, off, values[j], x / np.max(np.abs(x)), least)
            x /= np.max(np.abs(x))
            for _ in range(2):
                x -= vectors[first:j].T @ (vectors[first:j] @ x)
            x /= np.sqrt(x @ x)
        vectors[j] = x
    for i in range(len(reflections) - 1, -1, -1):
        v = reflections[i]
        vectors[:, i + 1:] -= 2 * np.outer(vectors[:, i + 1:] @ v, v)
    signs = np.sign(vectors[np.arange(k), np.argmax(np.abs(vectors), axis=1)])
    return values * scale, vectors * signs[:, None]
