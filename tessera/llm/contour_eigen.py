"""The largest eigenvalues of a symmetric matrix by contour integration (the FEAST method).

The eigenvectors of an interval are found by projecting onto it: an integral of shifted solves around the interval, in the
complex plane, removes all others. Counts of eigenvalues above a shift choose the interval and prove that none is missing.
"""

from __future__ import annotations

import numpy as np

#: Points on the half circle, and projections before the search is widened.
POINTS, ROUNDS = 16, 40
#: Largest error of an eigenpair, and the smallest eigenvalue that counts, both against the size of the matrix.
PRECISION, SMALLEST = 1e-14, 1e-12


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``: the positive pivots of a symmetric elimination (Sylvester's law)."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i, (row, column) = int(diagonal.argmax()), divmod(int(np.abs(rest).argmax()), len(rest))
        largest = abs(rest[row, column])
        if largest == 0:
            break
        single = diagonal[i] >= 0.64 * largest
        pivot = [i] if single else [row, column]  # a pair of pivots has one sign each
        above += int(rest[i, i] > 0) if single else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def _project(matrix: np.ndarray, low: float, high: float, vectors: np.ndarray) -> np.ndarray:
    """Remove from ``vectors`` nearly all that belongs to eigenvalues outside of the interval."""
    middle, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    total = np.zeros_like(vectors)
    for place, weight in zip(places, weights):
        turn = radius * np.exp(-0.5j * np.pi * (place - 1))
        total += weight / 2 * (turn * np.linalg.solve((middle + turn) * np.eye(len(matrix)) - matrix, vectors)).real
    return total


def largest_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    The matrix must have no eigenvalue below zero, as covariances do. Those that are zero up to rounding are left out, so there may be fewer than ``k``.
    """
    high = float(np.abs(matrix).sum(axis=0).max(initial=0)) * 1.01  # above every eigenvalue
    low = high * SMALLEST
    inside = eigenvalues_above(matrix, low) if high > 0 else 0
    k = min(k, inside)
    if not k:
        return np.zeros(0), np.zeros((len(matrix), 0))
    beyond = high
    while inside > k and beyond - low > 1e-9 * high:
        middle = (low + beyond) / 2
        if (count := eigenvalues_above(matrix, middle)) >= k:
            low, inside = middle, count
        else:
            beyond = middle
    size = min(len(matrix), 2 * inside + 8)
    while True:
        vectors = np.random.default_rng(1).standard_normal((len(matrix), size))
        for _ in range(ROUNDS):
            basis, _ = np.linalg.qr(_project(matrix, low, high, vectors))
            values, parts = np.linalg.eigh(basis.T @ matrix @ basis)
            values, vectors = values[::-1], basis @ parts[:, ::-1]
            errors = np.linalg.norm(matrix @ vectors[:, :inside] - vectors[:, :inside] * values[:inside], axis=0)
            if errors.max() <= PRECISION * high and (values > low).sum() == inside:
                return values[:k], vectors[:, :k]
        if size == len(matrix):  # the basis spans everything, so nothing can be missing
            return values[:k], vectors[:, :k]
        size = min(len(matrix), 2 * size)
