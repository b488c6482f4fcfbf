"""Eigenvalues and eigenvectors of a symmetric matrix of whole numbers, to any
precision.

The characteristic polynomial is computed modulo many primes, each by bringing
the matrix to Hessenberg form, and put together by Chinese remaindering: its
coefficients are exact. All its roots are real, so the sign changes among the
coefficients of the shifted polynomial count the roots above the shift
exactly; halving intervals isolates the largest ones and narrows them down.
An eigenvector spans the null space of the matrix less its root, which inverse
iteration finds in decimals long enough for the full precision of a double.

The work grows with the fourth power of the number of rows: 64 rows take a
second, some hundreds are the most that is sensible.
"""

from __future__ import annotations

import random
from decimal import Decimal, localcontext
from functools import cache

import numpy as np

# Residues below 2**31 keep products within 64 bits.
PRIME_BITS = 31
# Roots are known to 2 to the power of minus this.
ROOT_BITS = 64


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Primes whose product exceeds twice any coefficient. The eigenvalues are
    not negative and sum up to the trace, which bounds the coefficients by
    ``(1 + trace / rows) ** rows``."""
    rows = len(matrix)
    trace = sum(matrix[i][i] for i in range(rows))
    bits = rows * (1 + trace // rows + 1).bit_length() + 2
    limit = int(2 ** (PRIME_BITS / 2)) + 1
    sieve = np.ones(limit, bool)
    sieve[:2] = False
    for i in range(2, int(limit**0.5) + 1):
        sieve[i * i :: i] &= not sieve[i]
    small, found, candidate = np.flatnonzero(sieve), [], 2**PRIME_BITS - 1
    while len(found) * (PRIME_BITS - 1) < bits:
        if (candidate % small).all():
            found.append(candidate)
        candidate -= 2
    return found


def characteristic_residues(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """Coefficients of the characteristic polynomial, the constant first,
    modulo each prime."""
    p = np.array(primes)
    h = np.array([[[x % q for x in row] for row in matrix] for q in primes])
    each, rows = np.arange(len(primes)), len(matrix)
    for m in range(1, rows - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        h[each, m], h[each, pivot] = h[each, pivot], h[each, m]
        h[each, :, m], h[each, :, pivot] = h[each, :, pivot], h[each, :, m]
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(h[:, m, m - 1], p)])
        factors = h[:, m + 1 :, m - 1] * inverse[:, None] % p[:, None]
        h[:, m + 1 :] = (h[:, m + 1 :] - factors[:, :, None] * h[:, m, None]) % p[:, None, None]
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * factors[:, None] % p[:, None, None]).sum(axis=2)) % p[:, None]

    # polynomials[k] belongs to the first k rows and columns.
    polynomials = np.zeros((rows + 1, len(primes), rows + 1), "int64")
    polynomials[0, :, 0] = 1
    for k in range(1, rows + 1):
        before = polynomials[k - 1]
        now = -before * h[:, k - 1, k - 1, None] % p[:, None]
        now[:, 1:] += before[:, :-1]
        below = np.ones(len(primes), "int64")
        for i in range(k - 2, -1, -1):
            below = below * h[:, i + 1, i] % p
            now -= polynomials[i] * (below * h[:, i, k - 1] % p)[:, None] % p[:, None]
        polynomials[k] = now % p[:, None]
    return polynomials[rows]


def combined(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The whole numbers nearest to zero that leave these residues."""
    values, product = [0] * residues.shape[1], 1
    for row, prime in zip(residues.tolist(), primes):
        inverse = pow(product, -1, prime)
        values = [v + product * ((r - v) * inverse % prime) for v, r in zip(values, row)]
        product *= prime
    return [v - product if 2 * v > product else v for v in values]


def largest_roots(coefficients: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The ``count`` largest roots above 0, repeated ones repeated, falling, in
    units of ``2 ** -bits`` and rounded up. Every root must be real."""
    degree = len(coefficients) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(coefficients)]
    count = min(count, next(degree - k for k, c in enumerate(coefficients) if c))

    @cache
    def above(place: int) -> int:
        shifted = scaled[:]
        for start in range(degree):
            for k in range(degree - 1, start - 1, -1):
                shifted[k] += place * shifted[k + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(place: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * place + c
        return total

    roots: list[int] = []
    # Every root lies below the sum of all.
    open_ = [(0, 1 - scaled[-2])]
    while open_ and len(roots) < count:
        low, high = open_.pop()
        inside = above(low) - above(high)
        if inside == 1:
            falls = above(high) % 2
            while high - low > 1:
                middle = (low + high) // 2
                at = value(middle)
                if at == 0 or (at < 0) == bool(falls):
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            roots += [high] * inside
        elif inside:
            middle = (low + high) // 2
            open_ += [(low, middle), (middle, high)]
    return roots[:count]


def eigenvectors(matrix: list[list[int]], roots: list[int], bits: int = ROOT_BITS) -> np.ndarray:
    """A unit eigenvector for each root, as rows; those of a repeated root are
    at right angles to each other."""
    rows, rng, found = len(matrix), random.Random(0), []
    with localcontext() as context:
        context.prec = 2 * len(str(max(roots))) + 30
        for root in roots:
            lower = np.array([[Decimal(x) for x in row] for row in matrix])
            lower[range(rows), range(rows)] -= Decimal(root) / 2**bits
            order = list(range(rows))
            for k in range(rows):
                pivot = k + int(np.abs(lower[k:, k]).argmax())
                lower[[k, pivot]] = lower[[pivot, k]]
                order[k], order[pivot] = order[pivot], order[k]
                lower[k, k] = lower[k, k] or Decimal(2) ** -(2 * bits)
                lower[k + 1 :, k] /= lower[k, k]
                lower[k + 1 :, k + 1 :] -= lower[k + 1 :, k, None] * lower[k, k + 1 :]
            same = [v for r, v in zip(roots, found) if r == root]
            vector = np.array([Decimal(rng.randint(-1000, 1000)) for _ in range(rows)])
            for _ in range(4):
                vector = vector[order]
                for k in range(rows):
                    vector[k] -= lower[k, :k].dot(vector[:k]) if k else 0
                for k in reversed(range(rows)):
                    vector[k] = (vector[k] - (lower[k, k + 1 :].dot(vector[k + 1 :]) if k + 1 < rows else 0)) / lower[k, k]
                vector /= np.abs(vector).max()
                for other in same:
                    vector = vector - other * other.dot(vector)
                vector /= vector.dot(vector).sqrt()
            found.append(vector)
    return np.array(found).astype(float)
