"""Eigendecomposition of an integer scatter matrix using its exact characteristic polynomial.

Matrices are symmetric, positive semidefinite NumPy arrays of Python integers. Polynomial coefficients are listed in
descending order of degree. Arithmetic is exact until the roots are found, so the rank and eigenvalue multiplicities
are exact, and small eigenvalues have the same relative accuracy as large ones.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

PRECISION_BITS = 128
INVERSE_ITERATIONS = 2


class Root(NamedTuple):
    """A strict upper bound on a root, with relative error of about ``2**-PRECISION_BITS``, and its multiplicity."""

    value: Fraction
    multiplicity: int


def select_primes(matrix: np.ndarray) -> list[int]:
    """Select enough primes to reconstruct every coefficient, each small enough that row dot products fit in 63 bits.

    Each coefficient is a sum of principal minors, and each such minor is bounded by the product of its diagonal.
    """
    remaining_bound = 2 * math.prod(matrix.diagonal() + 1)
    primes = []
    candidate = math.isqrt(2**63 // (len(matrix) + 1))
    divisors = np.arange(2, math.isqrt(candidate) + 1)
    while remaining_bound:
        if (candidate % divisors).all():
            primes.append(candidate)
            remaining_bound //= candidate
        candidate -= 1
    return primes


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the characteristic polynomial modulo a prime by recurrence over the Hessenberg form's leading blocks."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    leading_polys = np.zeros((size + 1, size + 1), np.int64)
    subdiagonal_products = np.ones(size, np.int64)
    leading_polys[0, -1] = 1
    for k in range(size):
        subdiagonal_products[:k] = (
            subdiagonal_products[:k] * hessenberg[k, k - 1] % prime
        )
        weights = hessenberg[: k + 1, k] * subdiagonal_products[: k + 1] % prime
        leading_polys[k + 1] = (
            np.roll(leading_polys[k], -1) - weights @ leading_polys[: k + 1]
        ) % prime
    return leading_polys[size].tolist()


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero the entries below the subdiagonal in place. Similarity transforms preserve the characteristic polynomial."""
    for row in range(1, len(matrix) - 1):
        if len(pivot_offsets := np.flatnonzero(matrix[row:, row - 1])):
            swap = [row, row + pivot_offsets[0]]
            matrix[swap] = matrix[swap[::-1]]
            matrix[:, swap] = matrix[:, swap[::-1]]
            factors = (
                matrix[row + 1 :, row - 1]
                * pow(int(matrix[row, row - 1]), -1, prime)
                % prime
            )
            matrix[row + 1 :] = (
                matrix[row + 1 :] - np.outer(factors, matrix[row])
            ) % prime
            matrix[:, row] = (matrix[:, row] + matrix[:, row + 1 :] @ factors) % prime
    return matrix


def combine_residues(
    primes: Sequence[int], residues: Sequence[Sequence[int]]
) -> list[int]:
    """Return the integers of smallest magnitude with the given residues, using the Chinese remainder theorem."""
    values, modulus = np.zeros(len(residues[0]), object), 1
    for prime, prime_residues in zip(primes, residues):
        values += (
            (np.array(prime_residues, object) - values % prime)
            * pow(modulus, -1, prime)
            % prime
            * modulus
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def find_positive_roots(polynomial: Sequence[int]) -> Iterator[Root]:
    """Yield the positive roots in descending order, isolating and refining them by integer bisection.

    All roots are real, so the number of sign changes in the Taylor expansion at a point equals the number of roots
    above it. Once an interval contains a single root, only the sign of the polynomial is needed.
    """
    nonzero_coeffs = [coefficient for coefficient in polynomial if coefficient]
    if len(nonzero_coeffs) == 1:
        return
    # The last two coefficients give the sum of the roots' reciprocals, which determines the fixed-point scale needed.
    scale_bits = (
        PRECISION_BITS
        + 1
        + (abs(nonzero_coeffs[-2]) // abs(nonzero_coeffs[-1])).bit_length()
    )
    scaled_coeffs = [
        coefficient << scale_bits * i for i, coefficient in enumerate(nonzero_coeffs)
    ]
    intervals = [(0, 1 << scaled_coeffs[1].bit_length(), len(nonzero_coeffs) - 1, 0)]
    while intervals:
        low, high, roots_above_low, roots_above_high = intervals.pop()
        if high - low <= high >> PRECISION_BITS:
            # Any rational root is an integer, so adding half a unit guarantees the value is not an exact root.
            yield Root(
                Fraction(2 * high + 1, 2 << scale_bits),
                roots_above_low - roots_above_high,
            )
            continue
        middle = (low + high) // 2
        terms = _taylor_coefficients(scaled_coeffs, middle)
        if roots_above_low - roots_above_high == 1:
            roots_above_middle = roots_above_high + (
                next(terms) * (-1) ** roots_above_high < 0
            )
        else:
            roots_above_middle = sum(
                a != b for a, b in pairwise(term > 0 for term in terms if term)
            )
        halves = (low, middle, roots_above_low, roots_above_middle), (
            middle,
            high,
            roots_above_middle,
            roots_above_high,
        )
        intervals += [half for half in halves if half[2] > half[3]]


def _taylor_coefficients(polynomial: Sequence[int], point: int) -> Iterator[int]:
    """Yield the Taylor coefficients at ``point``, starting with the constant term."""
    while polynomial:
        *polynomial, value = accumulate(
            polynomial, lambda acc, coefficient: acc * point + coefficient
        )
        yield value


def eigenvectors(matrix: np.ndarray, root: Root) -> np.ndarray:
    """Return an orthonormal basis for the eigenspace of ``root``, as ``root.multiplicity`` rows.

    Uses inverse iteration from random vectors with a fixed seed. Each vector's largest-magnitude entry is positive.
    """
    size = len(matrix)
    with decimal.localcontext(
        prec=(2 * PRECISION_BITS + int(matrix.trace() / root.value).bit_length()) // 3
    ):
        lu = matrix * decimal.Decimal(1)
        row_order = np.arange(size)
        lu[np.diag_indices(size)] -= (
            decimal.Decimal(root.value.numerator) / root.value.denominator
        )
        for i in range(size):
            swap = [i, i + np.argmax(abs(lu[i:, i]))]
            lu[swap], row_order[swap] = lu[swap[::-1]], row_order[swap[::-1]]
            lu[i + 1 :, i] /= lu[i, i]
            lu[i + 1 :, i + 1 :] -= np.outer(lu[i + 1 :, i], lu[i, i + 1 :])

        basis = (
            np.random.default_rng(0)
            .integers(-(2**62), 2**62, (size, root.multiplicity))
            .astype(object)
        )
        for _ in range(INVERSE_ITERATIONS):
            basis = basis[row_order]
            for i in range(size):
                basis[i + 1 :] -= np.outer(lu[i + 1 :, i], basis[i])
            for i in reversed(range(size)):
                basis[i] /= lu[i, i]
                basis[:i] -= np.outer(lu[:i, i], basis[i])
            for i, vector in enumerate(basis.T):
                vector /= (vector @ vector).sqrt().copy_sign(max(vector, key=abs))
                basis[:, i + 1 :] -= np.outer(vector, vector @ basis[:, i + 1 :])
    return basis.T.astype(np.float64)
