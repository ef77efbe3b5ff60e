"""Eigenvalues and eigenvectors of an integer matrix by way of its exact characteristic polynomial.

The polynomial is found modulo many primes and put together by the Chinese remainder theorem. A
symmetric matrix has real eigenvalues only, so the sign changes among the coefficients of the
shifted polynomial count the eigenvalues above the shift exactly, repeated ones included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np


def _is_prime(n: int) -> bool:
    """Exact for odd numbers from 9 to 2**32."""
    low = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 7, 61):
        x = pow(base, n - 1 >> low, n)
        if x in (1, n - 1):
            continue
        for _ in range(low - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


def primes_for(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_bound(matrix: np.ndarray) -> int:
    """Above every coefficient of the polynomial of a matrix without negative eigenvalues."""
    size = len(matrix)
    return (2 + int(matrix.trace()) // size) ** size


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, constant first."""
    a = (matrix % prime).astype(np.int64)
    size = len(a)
    for k in range(1, size - 1):  # reduce to Hessenberg form, which keeps the polynomial
        rows = np.flatnonzero(a[k:, k - 1])
        if not len(rows):
            continue
        pivot = k + int(rows[0])
        if pivot != k:
            a[[k, pivot]] = a[[pivot, k]]
            a[:, [k, pivot]] = a[:, [pivot, k]]
        factor = a[k + 1:, k - 1] * pow(int(a[k, k - 1]), -1, prime) % prime
        a[k + 1:] = (a[k + 1:] - factor[:, None] * a[k] % prime) % prime
        a[:, k] = (a[:, k] + (a[:, k + 1:] * factor % prime).sum(1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    below = np.ones(size, np.int64)  # product of the entries below the diagonal from each column on
    for k in range(size):
        if k:
            below[:k] = below[:k] * a[k, k - 1] % prime
        leading[k + 1, 1:] = leading[k, :-1]
        weight = a[:k + 1, k] * below[:k + 1] % prime
        leading[k + 1] = (leading[k + 1] - (weight[:, None] * leading[:k + 1] % prime).sum(0)) % prime
    return leading[size]


def join_remainders(remainders: Sequence[np.ndarray], primes: Sequence[int]) -> list[int]:
    """The integers nearest to 0 that leave these remainders, one row per prime."""
    product = math.prod(primes)
    parts = [product // p * pow(product // p, -1, p) for p in primes]
    sums = [sum(int(r) * part for r, part in zip(column, parts)) % product for column in zip(*remainders)]
    return [x - product if 2 * x > product else x for x in sums]


def roots_above(polynomial: list[int], shift: int) -> int:
    """How many roots of a polynomial with real roots only lie above ``shift``."""
    shifted = polynomial[::-1]
    for stop in range(len(shifted), 1, -1):
        value = 0
        for k in range(stop):
            value = shifted[k] = value * shift + shifted[k]
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int) -> list[int]:
    """The ``count`` largest positive roots times ``2**bits``, rounded down; repeated ones repeat."""
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    top = 1
    while roots_above(scaled, top):
        top <<= 1
    known = {0: roots_above(scaled, 0), top: 0}
    found = []
    for wanted in range(1, min(count, known[0]) + 1):
        low = max(x for x, above in known.items() if above >= wanted)
        high = min(x for x, above in known.items() if above < wanted)
        while high - low > 1:
            middle = low + high >> 1
            known[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if known[middle] >= wanted else (low, middle)
        found.append(high)
    return found


def _solver(matrix: np.ndarray, bits: int):
    """Solves linear equations with ``matrix``, whose entries are integers over ``2**bits``."""
    a, size = matrix.copy(), len(matrix)
    order = np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or 1
        a[k + 1:, k] = (a[k + 1:, k] << bits) // a[k, k]
        a[k + 1:, k + 1:] -= a[k + 1:, k, None] * a[k, None, k + 1:] >> bits

    def solve(right: np.ndarray) -> np.ndarray:
        x = right[order]
        for k in range(size):
            x[k + 1:] -= a[k + 1:, k] * x[k] >> bits
        for k in range(size - 1, -1, -1):
            x[k] = (x[k] << bits) // a[k, k]
            x[:k] -= a[:k, k] * x[k] >> bits
        return x
    return solve


def _unit(vector: np.ndarray, bits: int) -> np.ndarray:
    return (vector << bits) // max(1, math.isqrt(int((vector * vector).sum())))


def eigenvectors(matrix: np.ndarray, roots: list[int], bits: int) -> Iterator[np.ndarray]:
    """A unit vector for each eigenvalue, given times ``2**bits`` in falling order.

    Each is the null space of the matrix less the eigenvalue, reached by inverse iteration in
    fixed-point numbers; those of a repeated eigenvalue are at right angles to each other.
    """
    if not roots:
        return
    # In units of about the largest eigenvalue, the matrix and the roots have this many binary places.
    places = max(roots[0].bit_length(), bits + 64)
    start, earlier, last = np.random.default_rng(1), [], None
    for root in roots:
        if root != last:
            solve, last = _solver((matrix << bits) - np.diag(np.array([root] * len(matrix), object)), places), root
        vector = np.array(start.integers(1, 2**20, len(matrix)).tolist(), object) << places
        for _ in range(3):
            vector = _unit(solve(_unit(vector, places)), places)
            for other in earlier:
                vector = vector - (other * (int((vector * other).sum()) >> places) >> places)
        vector = _unit(vector, places)
        earlier.append(vector)
        yield (vector >> places - 62).astype(np.float64) / 2.0**62
