"""Exact integer matrix multiplication at single-precision BLAS speed, using a residue number system.

The matrices are multiplied modulo each of several small primes, so every sum fits in the 24-bit significand of a
float32. The signed results are reconstructed with the Chinese remainder theorem (Garner's mixed-radix algorithm).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# The largest primes below 256. Their product is large enough to represent every 64-bit integer uniquely.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
# A sum of this many residue products stays below 2**22, where float32 division by a prime also rounds correctly.
_EXACT_COLUMNS = 256


def select_primes(left: np.ndarray, right: np.ndarray) -> Sequence[int]:
    """Select the fewest primes that uniquely represent all inner products between rows of ``left`` and ``right``."""
    max_norms = (
        np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64).max(initial=0))
        for matrix in (left, right)
    )
    value_range = 2.001 * math.prod(max_norms) + 1
    return next(
        (
            PRIMES[:count]
            for count in range(1, len(PRIMES))
            if math.prod(PRIMES[:count]) > value_range
        ),
        PRIMES,
    )


def to_residues(matrix: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """Convert an integer matrix to zero-centered residues, stacked as one float32 matrix per prime."""
    return np.stack(
        [
            _centered_mod((matrix % np.int16(prime)).astype(np.float32), prime)
            for prime in primes
        ]
    )


def _centered_mod(values: np.ndarray, prime: int) -> np.ndarray:
    return values - prime * np.rint(values / prime)


def inner_products(
    left: np.ndarray, right: np.ndarray, primes: Sequence[int]
) -> np.ndarray:
    """Compute pairwise int64 inner products between the rows of two matrices encoded by :func:`to_residues`."""
    digits = []
    for prime, left_residues, right_residues in zip(primes, left, right):
        digit = np.float32(0)
        for start in range(0, left_residues.shape[1], _EXACT_COLUMNS):
            columns = slice(start, start + _EXACT_COLUMNS)
            digit = _centered_mod(
                digit + left_residues[:, columns] @ right_residues[:, columns].T, prime
            )
        for lower_prime, lower_digit in zip(primes, digits):
            digit = _centered_mod(
                (digit - lower_digit) * pow(lower_prime, -1, prime), prime
            )
        digits.append(digit)
    # Balanced mixed-radix digits represent negative values directly, so no sign correction is needed.
    products = digits.pop().astype(np.int64)
    for prime, digit in reversed(list(zip(primes, digits))):
        products *= prime
        products += digit.astype(np.int8)
    return products
