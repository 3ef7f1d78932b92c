"""Singular values and right singular vectors of a square matrix.

The matrix is made bidiagonal by Householder reflections.  The quotient difference
algorithm with shifts (dqds) then finds every singular value to high relative
accuracy, and a twisted factorisation at each of them gives its vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPS = np.finfo(float).eps


def _reflection(x: np.ndarray) -> np.ndarray | None:
    """Unit vector of the reflection that maps ``x`` onto its first axis."""
    size = np.linalg.norm(x)
    if size == np.abs(x[0]):
        return None
    v = x.copy()
    v[0] += np.copysign(size, x[0])
    return v / np.linalg.norm(v)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``a, b, p``: diagonal and upper diagonal of ``q.T @ matrix @ p``."""
    m, p = matrix.astype(float), np.eye(len(matrix))
    for i in range(len(m)):
        v = _reflection(m[i:, i])
        if v is not None:
            m[i:, i:] -= 2 * np.outer(v, v @ m[i:, i:])
        if i + 1 < len(m):
            v = _reflection(m[i, i + 1:])
            if v is not None:
                m[i:, i + 1:] -= 2 * np.outer(m[i:, i + 1:] @ v, v)
                p[:, i + 1:] -= 2 * np.outer(p[:, i + 1:] @ v, v)
    return m.diagonal().copy(), m.diagonal(1).copy(), p


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]]:
    """One quotient difference transform; the last ``q`` is negative if the shift was too large."""
    out_q, out_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        total = d + off
        if d < 0 or total == 0 and shift:
            return [-np.inf], []
        ratio = q[i + 1] / total if total else 1.0
        out_q.append(total)
        out_e.append(off * ratio)
        d = (d * ratio if total else q[i + 1]) - shift
    return [*out_q, d], out_e


def _shifted(q: list[float], e: list[float]) -> tuple[list[float], list[float], float]:
    """A transform with a shift just below the least value, and that shift."""
    total = q[-2] + e[-1] + q[-1]
    # The smaller eigenvalue of the last two rows: close to the least of all, or above it.
    root = np.sqrt(max(total * total - 4 * q[-2] * q[-1], 0.0))
    shift = float(2 * q[-2] * q[-1] / (total + root)) * (1 - 4 * _EPS)
    for _ in range(4):
        new_q, new_e = _step(q, e, shift)
        if new_q[-1] >= 0:
            return new_q, new_e, shift
        late = shift + new_q[-1]
        shift = late * (1 - 4 * _EPS) if late > 0 else shift / 4
    return *_step(q, e, 0.0), 0.0


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    found, parts = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while e:
            # Small values are found at the end, so they should not start at the top.
            if q[0] < q[-1] / 4:
                q, e = q[::-1], e[::-1]
            cut = next((i for i in range(len(e) - 1, -1, -1)
                        if e[i] <= (8 * _EPS) ** 2 * (min(q[i], q[i + 1]) + moved)), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            q, e, shift = _shifted(q, e)
            moved += shift
        found.append(q[0] + moved)
    return np.sort(np.array(found))[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, square: float) -> Iterator[np.ndarray]:
    """Unit vectors ``z`` with ``(B.T @ B - square) @ z`` close to zero, the closest first.

    The matrix is factorised from the top and from the end; each vector solves the
    two factorisations where they meet, at another row.
    """
    n, tiny = len(a), _EPS ** 4
    d, low = a * a, b / a[:-1]
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    top, end = np.full(n, -square), np.full(n, d[-1] - square)
    for i in range(n - 1):
        pivot = top[i] + d[i]
        pivot = pivot if abs(pivot) > tiny else -tiny
        down[i] = d[i] * low[i] / pivot
        top[i + 1] = down[i] * low[i] * top[i] - square
    for i in range(n - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + end[i + 1]
        if abs(pivot) <= tiny:
            end[i + 1] -= max(2 * tiny, _EPS * abs(end[i + 1]))
            pivot = d[i] * low[i] ** 2 + end[i + 1]
        up[i] = low[i] * d[i] / pivot
        end[i] = end[i + 1] * d[i] / pivot - square
    for at in np.argsort(np.abs(top + end + square), kind="stable"):
        z = np.zeros(n)
        z[at] = 1
        for i in range(at - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(at, n - 1):
            z[i + 1] = -up[i] * z[i]
        size = np.linalg.norm(z)
        if np.isfinite(size):
            yield z / size


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, and the first ``count`` right vectors.

    Vectors are columns.  Where values are equal or nearly so, their vectors are
    made perpendicular to each other.
    """
    scale = float(np.abs(matrix).max())
    if scale == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))[:, :count]
    a, b, p = bidiagonal(matrix / scale)
    a = np.where(np.abs(a) < _EPS, _EPS, a)
    squares = squared_singular_values(a, b)
    vectors = np.zeros((len(a), 0))
    for i in range(min(count, len(a))):
        close = vectors[:, squares[:i] <= squares[i] * (1 + 1e-3) + _EPS * squares[0]]
        best, rest = None, 0.0
        for z in _twisted(a, b, squares[i]):
            for _ in range(2):
                z = z - close @ (close.T @ z)
            if np.linalg.norm(z) > rest:
                best, rest = z, np.linalg.norm(z)
            if rest > 0.5:
                break
        vectors = np.column_stack([vectors, best / rest])
    return squares * scale ** 2, p @ vectors
