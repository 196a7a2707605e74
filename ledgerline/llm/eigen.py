"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal. How many eigenvalues lie below a
number is read off the signs of the pivots there (Sturm count), so that bisection closes in on
each wanted eigenvalue. Inverse iteration then gives its vector; vectors of close
eigenvalues are made orthogonal to each other in every step.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps
CLOSE = 1e-3  # eigenvalues nearer than this share of the matrix's size share a cluster
ITERATIONS = 6


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of T, and the orthogonal Q with ``symmetric`` = Q T Q'."""
    a = np.array(symmetric, float)
    turn = np.eye(len(a))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        if not mirror[1:].any():
            continue
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(-1).copy(), turn


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray, least: float) -> np.ndarray:
    """How many eigenvalues are below each number of ``at``."""
    pivot = diagonal[0] - at
    count = (pivot < 0).astype(int)
    for entry, beside in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = entry - at - beside * beside / pivot
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues, falling."""
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low, high = np.full(wanted, (diagonal - reach).min()), np.full(wanted, (diagonal + reach).max())
    size = max(abs(low[0]), abs(high[0]))
    least = size * EPSILON**2 + np.finfo(float).tiny
    low, high = low - size * EPSILON * 4, high + size * EPSILON * 4
    rank = len(diagonal) - 1 - np.arange(wanted)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= EPSILON * np.maximum(np.abs(middle), size * EPSILON))).all():
            return middle
        above = count_below(diagonal, off, middle, least) > rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """x with (T - ``shift``) x = ``right``, by elimination with row exchanges; pivots are at least ``least``."""
    size = len(diagonal)
    rows, right = [], right.copy()
    now = [diagonal[0] - shift, off[0] if size > 1 else 0.0, 0.0]
    for i in range(size - 1):
        below = [off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < size else 0.0]
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            right[i], right[i + 1] = right[i + 1], right[i]
        if abs(now[0]) < least:
            now[0] = least
        factor = below[0] / now[0]
        right[i + 1] -= factor * right[i]
        rows.append(now)
        now = [below[1] - factor * now[1], below[2] - factor * now[2], 0.0]
    rows.append([now[0] if abs(now[0]) >= least else least, 0.0, 0.0])
    x = np.zeros(size + 2)
    for i in range(size - 1, -1, -1):
        pivot, first, second = rows[i]
        x[i] = (right[i] - first * x[i + 1] - second * x[i + 2]) / pivot
    return x[:size]


def leading_eigenpairs(symmetric: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Each vector's largest entry is positive. Equal eigenvalues get some orthonormal basis of
    their space.
    """
    wanted = min(wanted, len(symmetric))
    diagonal, off, turn = tridiagonal(symmetric)
    values = leading_values(diagonal, off, wanted)
    size = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    random = np.random.default_rng(1)
    vectors: list[np.ndarray] = []
    first = 0  # of the cluster
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLOSE * size:
            first = i
        vector = random.normal(size=len(diagonal))
        for _ in range(ITERATIONS):
            vector = solve_shifted(diagonal, off, value, vector / np.linalg.norm(vector), max(size * EPSILON, np.finfo(float).tiny))
            vector /= np.abs(vector).max()
            for _ in range(2):  # once more, for what rounding leaves
                for other in vectors[first:]:
                    vector = vector - (other @ vector) * other
            vector /= np.linalg.norm(vector)
        vectors.append(vector)
    found = turn @ np.array(vectors).T
    return values, found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(wanted)])
