"""Singular values and right singular vectors of a small square matrix, by its bidiagonal form.

Householder reflections reduce the matrix to an upper bidiagonal one, the differential quotient
difference algorithm with shifts (dqds) finds the squares of its singular values to high relative
accuracy, and a twisted factorisation at each square gives the vector.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
#: Neighbours closer than this, relative to the larger one, count as a cluster: their vectors are made orthogonal.
CLUSTER_GAP = 1e-3


def _reflector(column: np.ndarray) -> np.ndarray:
    """The vector v, of length sqrt(2), for which ``I - v v'`` turns ``column`` on its first axis."""
    largest = np.abs(column).max()
    if largest == 0:
        return np.zeros_like(column)
    v = column / largest
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v * (np.sqrt(2.0) / np.linalg.norm(v))


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' matrix V``, and the orthogonal V."""
    work, size = np.array(matrix, dtype=float), len(matrix)
    right = np.eye(size)
    for k in range(size - 1):
        v = _reflector(work[k:, k])
        work[k:, k:] -= np.outer(v, v @ work[k:, k:])
        if k < size - 2:
            v = _reflector(work[k, k + 1 :])
            work[k:, k + 1 :] -= np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ v, v)
    return np.diagonal(work).copy(), np.diagonal(work, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None if ``shift`` exceeds the smallest eigenvalue."""
    d, heads, links = q[0] - shift, [], []
    for following, link in zip(q[1:], e, strict=True):
        head = d + link
        if d < 0 or head <= 0:
            return None
        ratio = following / head
        heads.append(head)
        links.append(link * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*heads, d], links)


def _corner(q: list[float], e: list[float]) -> float:
    """The smaller eigenvalue of the last two rows, an estimate of the smallest one of all."""
    above = e[-2] if len(e) > 1 else 0.0
    first, last = q[-2] + above, q[-1] + e[-1]
    half = (first + last) / 2
    return (first * last - q[-2] * e[-1]) / (half + max(half * half - first * last + q[-2] * e[-1], 0.0) ** 0.5)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squares of an upper bidiagonal matrix's singular values, falling, by dqds."""
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        cut = next((i for i in reversed(range(len(e))) if e[i] <= (8 * EPS) ** 2 * (shifted + min(q[i], q[i + 1]))), None)
        if cut is not None:
            blocks += [(q[: cut + 1], e[:cut], shifted), (q[cut + 1 :], e[cut + 1 :], shifted)]
        elif len(q) == 1:
            found.append(q[0] + shifted)
        else:
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            shift = max(_corner(q, e), 0.0) * (1 - 4 * EPS)
            for tried in (shift, shift / 2, shift / 8, 0.0):
                if swept := _sweep(q, e, tried):
                    blocks.append((*swept, shifted + tried))
                    break
            else:  # only where the first entries are zero, which makes a singular value zero
                blocks.append((q, [0.0, *e[1:]], shifted))
    return np.array(sorted(found, reverse=True))


def _twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, value: float):
    """Approximate eigenvectors of ``B'B`` at ``value``, the one with the smallest residual first.

    A top-down and a bottom-up factorisation of ``B'B - value`` meet at the twist.
    """
    size, tiny = len(diagonal), EPS * EPS * max(value, np.finfo(float).tiny)
    d, cross, square = (diagonal**2).tolist(), (diagonal[:-1] * upper).tolist(), (upper**2).tolist()
    safe = lambda x: x if abs(x) > tiny else tiny
    down, below = [-value], []
    for i in range(size - 1):
        pivot = safe(d[i] + down[i])
        below.append(cross[i] / pivot)
        down.append(square[i] * down[i] / pivot - value)
    up, above = [0.0] * size, [0.0] * (size - 1)
    up[-1] = d[-1] - value
    for i in reversed(range(size - 1)):
        pivot = safe(square[i] + up[i + 1])
        above[i] = cross[i] / pivot
        up[i] = (up[i + 1] * d[i] / pivot if square[i] else d[i]) - value
    residual = np.abs(np.array(down) + np.array(up) + value)
    for twist in np.argsort(residual, kind="stable"):
        z = np.zeros(size)
        z[twist] = 1.0
        for i in reversed(range(twist)):
            z[i] = -below[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -above[i] * z[i]
        yield z / np.linalg.norm(z)


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values, falling, and their right singular vectors as rows.

    Values within rounding of zero are given as zero, with a zero vector.
    """
    scale = float(np.abs(matrix).max(initial=0.0))
    if scale == 0:
        return np.zeros(min(count, len(matrix))), np.zeros((min(count, len(matrix)), len(matrix)))
    diagonal, upper, right = bidiagonalise(matrix / scale)
    upper[np.abs(upper) <= EPS * np.hypot(diagonal, np.append(upper, 0.0)).max()] = 0.0
    values = squared_singular_values(diagonal, upper)[:count]
    values[values <= (16 * EPS * len(matrix)) ** 2 * values[0]] = 0.0
    vectors = np.zeros((len(values), len(matrix)))
    for k, value in enumerate(values):
        if value == 0:
            break
        first = k
        while first and values[first - 1] - values[first] < CLUSTER_GAP * values[first - 1]:
            first -= 1
        near = vectors[first:k]
        for z in _twisted_vectors(diagonal, upper, value):
            left = z - near.T @ (near @ z)
            length = np.linalg.norm(left)
            if length > 0.1:
                left -= near.T @ (near @ left)
                vectors[k] = left / np.linalg.norm(left)
                break
    return values * scale**2, vectors @ right.T
