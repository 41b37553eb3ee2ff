"""Largest eigenvalues of a symmetric matrix, found interval by interval with contour integrals."""

from __future__ import annotations

import numpy as np

# Quadrature points on the upper half of a contour, and rounds of refinement at most.
POINTS = 8
ROUNDS = 40
# Eigenvalues that one contour should hold at most, unless they lie too close together to part.
PER_INTERVAL = 8


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``, by reflections."""
    a = np.array(a, float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        if not norm:
            continue
        v[0] += norm if v[0] >= 0 else -norm
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix, by Sylvester's law of inertia."""
    tiny = np.finfo(float).tiny ** 0.5
    above, pivot = 0, 1.0
    for d, e in zip(diagonal, np.r_[0.0, off]):
        pivot = d - shift - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def _intervals(diagonal: np.ndarray, off: np.ndarray, top: float, count: int) -> list[tuple[float, float, int]]:
    """``low, high, number`` of intervals from the top down that hold the ``count`` largest eigenvalues.

    Each is cut until it holds few eigenvalues. Cuts keep a distance from all eigenvalues, so that each lies
    clearly inside one interval; one without such a gap stays whole.
    """
    out, todo, found = [], [(-top, top, len(diagonal))], 0
    while todo and found < count:
        low, high, inside = todo.pop()
        if not inside:
            continue
        gap = max(1e-3 * (high - low), 1e-8 * top)
        for share in () if inside <= PER_INTERVAL or high - low < 100 * gap else (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8):
            cut = low + share * (high - low)
            above = count_above(diagonal, off, cut + gap)
            if above == count_above(diagonal, off, cut - gap):
                upper = above - count_above(diagonal, off, high)
                todo += [(low, cut, inside - upper), (cut, high, upper)]
                break
        else:
            out.append((low, high, inside))
            found += inside
    return out


def _inside(a: np.ndarray, low: float, high: float, inside: int, scale: float) -> np.ndarray:
    """Eigenvectors of the ``inside`` eigenvalues between ``low`` and ``high``.

    The integral of the resolvent around the interval, as a sum over points of the contour, turns
    random vectors into ones that lie in the wanted eigenspace but for a small part. Rayleigh-Ritz
    on their span gives eigenpairs; repeating both steps makes the rest vanish.
    """
    size = len(a)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi * (1 - nodes) / 2
    around = np.exp(1j * angles)
    solved = [np.linalg.inv((middle + radius * z) * np.eye(size) - a) for z in around]
    block = np.random.default_rng(7).standard_normal((size, min(size, 2 * inside + 8)))
    for _ in range(ROUNDS):
        summed = sum(w * (radius * z * (inverse @ block)).real for w, z, inverse in zip(weights, around, solved)) / 2
        base, _ = np.linalg.qr(summed)
        values, mixed = np.linalg.eigh(base.T @ a @ base)
        block = base @ mixed
        # Mixtures of outer eigenvectors may fall inside too, but they leave a residual.
        residual = np.abs(a @ block - block * values).max(axis=0)
        residual[np.abs(values - middle) > radius + 1e-10 * scale] = np.inf
        chosen = np.sort(np.argsort(residual, kind="stable")[:inside])
        if residual[chosen].max() < 1e-13 * scale * size:
            return block[:, chosen]
    raise ArithmeticError(f"{inside} eigenvalues between {low} and {high} were not all found")


def largest_eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = float(np.abs(a).sum(axis=1).max()) if len(a) else 0.0
    count = min(count, len(a))
    if not count or not scale:
        return np.zeros(count), np.eye(len(a))[:, :count]
    diagonal, off = tridiagonal(a)
    found = [_inside(a, low, high, inside, scale) for low, high, inside in _intervals(diagonal, off, 1.01 * scale, count)]
    # Eigenvalues on either side of a border may be close; a last step over all makes their vectors orthogonal.
    base, _ = np.linalg.qr(np.hstack(found))
    values, mixed = np.linalg.eigh(base.T @ a @ base)
    return values[::-1][:count], (base @ mixed)[:, ::-1][:, :count]
