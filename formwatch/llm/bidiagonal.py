"""Singular values and right singular vectors of one small square matrix.

The matrix is brought to upper bidiagonal form by Householder reflections. The
quotient-difference algorithm with shifts (dqds) finds the squares of the
singular values with high relative accuracy, and a twisted factorisation gives
the vector of each of them.
"""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)
TINY = float(np.finfo(float).tiny)
CLOSE = 1e-3        # neighbouring values nearer than this, relatively, form a cluster


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """The unit vector whose reflection turns ``x`` onto its first axis."""
    size = float(np.linalg.norm(x))
    if size == 0.0:
        return None
    v = x.copy()
    v[0] += math.copysign(size, x[0])
    return v / np.linalg.norm(v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of ``matrix`` = U B V'."""
    work, n = np.array(matrix, dtype=float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(work[k:, k])
        if v is not None:
            work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k + 2 < n:
            v = _reflector(work[k, k + 1:])
            if v is not None:
                work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ v, v)
                right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds sweep: new q and e, and the differences on the way."""
    d, ds, new_q, new_e = q[0] - shift, [], [], []
    for i, off in enumerate(e):
        ds.append(d)
        top = d + off
        ratio = q[i + 1] / top if top else 0.0
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift
    ds.append(d)
    return [*new_q, d], new_e, ds


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first.

    The inverse of the sum of 1/d over an unshifted sweep is a lower bound of the
    smallest value left, so shifting by it keeps everything positive; it
    is Newton's step from below and ends quadratically.
    """
    found: list[float] = []
    waiting = [((np.asarray(diagonal, dtype=float) ** 2).tolist(),
                (np.asarray(upper, dtype=float) ** 2).tolist(), 0.0)]
    while waiting:
        q, e, shifted = waiting.pop()
        while q:
            if len(q) == 1:
                found.append(q[0] + shifted)
                break
            cut = next((i for i in range(len(e) - 1, -1, -1)
                        if e[i] <= EPS * EPS * (shifted + min(q[i], q[i + 1])) + TINY), None)
            if cut is not None:     # two independent matrices
                waiting.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            plain_q, plain_e, ds = _transform(q, e, 0.0)
            bound = 0.0 if min(ds) <= 0 else 1.0 / sum(1.0 / d for d in ds)
            if bound <= EPS * shifted:      # nothing of the smallest value is left
                q, e = plain_q, plain_e
                e[-1] = 0.0 if q[-1] <= EPS * shifted else e[-1]
                continue
            shift = bound * (1 - 4 * EPS * len(q))
            next_q, next_e, ds = _transform(q, e, shift)
            if min(ds) < 0:
                q, e = plain_q, plain_e
            else:
                q, e, shifted = next_q, next_e, shifted + shift
    return np.array(sorted(found, reverse=True))


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, ...]:
    """Both factorisations of B'B - value: multipliers from above and below, and the twists."""
    n = len(diagonal)
    q, ratio = diagonal ** 2, upper / diagonal[:-1]
    small = EPS * EPS * float(q.max()) + TINY
    above, below = np.zeros(n), np.zeros(n)
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    above[0] = -value
    for i in range(n - 1):
        pivot = above[i] + q[i]
        down[i] = q[i] * ratio[i] / (pivot or small)
        above[i + 1] = down[i] * ratio[i] * above[i] - value
    below[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = q[i] * ratio[i] ** 2 + below[i + 1]
        part = q[i] / (pivot or small)
        up[i] = ratio[i] * part
        below[i] = below[i + 1] * part - value
    return down, up, above + below + value


def singular_vector(diagonal: np.ndarray, upper: np.ndarray, value: float,
                    others: list[np.ndarray]) -> np.ndarray:
    """The right singular vector of a squared singular value, at right angles to ``others``.

    The factorisations meet where the twist is smallest; from there the entries
    follow by multiplication alone. In a cluster, where that vector may lie
    among ``others``, the next best places are tried.
    """
    down, up, twists = _twisted(diagonal, upper, value)
    best, most = None, -1.0
    for place in np.argsort(np.abs(twists), kind="stable"):
        vector = np.zeros(len(diagonal))
        vector[place] = 1.0
        for i in range(place - 1, -1, -1):
            vector[i] = -down[i] * vector[i + 1]
        for i in range(place, len(up)):
            vector[i + 1] = -up[i] * vector[i]
        vector /= np.linalg.norm(vector)
        left = vector
        for _ in range(2):
            for other in others:
                left = left - (other @ left) * other
        size = float(np.linalg.norm(left))
        if size > most:
            best, most = left / (size or 1.0), size
        if size > 0.5:
            break
    return best


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values and their right singular vectors (rows).

    Directions whose singular value is zero to rounding are left out.
    """
    n = len(matrix)
    if not n or not np.any(matrix):
        return np.zeros(0), np.zeros((0, n))
    scale = float(np.abs(matrix).max())
    diagonal, upper, right = bidiagonalise(matrix / scale)
    norm = float(max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0)))
    # What is below rounding is nothing: it parts the matrix into blocks.
    upper[np.abs(upper) <= EPS * norm * 0.01] = 0.0
    diagonal = np.where(np.abs(diagonal) <= EPS * norm * 0.01, EPS * norm * 0.01, diagonal)
    edges = [0, *(np.flatnonzero(upper == 0.0) + 1).tolist(), n]
    found = []
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        block = diagonal[first:last], upper[first:last - 1]
        values = squared_singular_values(*block)[:count]
        vectors: list[np.ndarray] = []
        for i, value in enumerate(values):
            cluster = [v for v, other in zip(vectors, values[:i], strict=True) if other - value <= CLOSE * other]
            vectors.append(singular_vector(*block, float(value), cluster))
            whole = np.zeros(n)
            whole[first:last] = vectors[-1]
            found.append((float(value), right @ whole))
    found.sort(key=lambda f: -f[0])
    kept = [(v, x) for v, x in found[:count] if v > (n * EPS) ** 2 * found[0][0]]
    return np.array([v for v, _ in kept]) * scale ** 2, np.array([x for _, x in kept])
