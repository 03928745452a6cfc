"""Tail probabilities of the test statistics."""

from collections.abc import Iterable
from math import comb, erfc, exp, lgamma, log, sqrt

import numpy as np


def normal_tail(z: float) -> float:
    """Return the standard normal survival function, P(Z > z)."""
    return erfc(z / sqrt(2)) / 2


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square survival function at `statistic`, summing one term per two degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    tail_prob = erfc(sqrt(half_stat)) if dof % 2 else 0.0
    for k in range(dof % 2, dof, 2):
        tail_prob += exp(k / 2 * log(half_stat) - half_stat - lgamma(k / 2 + 1))
    return min(tail_prob, 1.0)


def exact_u_cdf(u: int, n_small: int, n_large: int) -> float:
    """Return the exact Mann-Whitney CDF, P(U <= u), for the given group sizes, assuming no ties.

    The number of orderings with U <= u is the coefficient of q^u in the Gaussian binomial
    [n_small + n_large, n_small] divided by 1 - q. The Bostan-Mori algorithm (2021) extracts a coefficient
    in O(log u) steps, so the larger group can be any size.
    """
    numerator = {0: 1}
    for power in range(n_large + 1, n_large + n_small + 1):
        for exponent, coefficient in list(numerator.items()):
            numerator[exponent + power] = (
                numerator.get(exponent + power, 0) - coefficient
            )
    denominator = _product_of_differences([1, *range(1, n_small + 1)])
    num_orderings = sum(
        coefficient * _reciprocal_coefficient(denominator, u - exponent)
        for exponent, coefficient in numerator.items()
        if exponent <= u
    )
    return num_orderings / comb(n_small + n_large, n_small)


def _product_of_differences(powers: Iterable[int]) -> np.ndarray:
    """Return the exact integer coefficients of the product of (1 - q^power) over `powers`."""
    product = np.array([1], dtype=object)
    for power in powers:
        product = np.convolve(
            product, np.array([1, *[0] * (power - 1), -1], dtype=object)
        )
    return product


def _reciprocal_coefficient(denominator: np.ndarray, index: int) -> int:
    """Return the coefficient of q^index in 1 / denominator. The denominator's constant term must be 1."""
    numerator = np.array([1], dtype=object)
    while index:
        conjugate = denominator.copy()
        conjugate[1::2] *= -1
        numerator = np.convolve(numerator, conjugate)[index % 2 :: 2]
        denominator = np.convolve(denominator, conjugate)[::2]
        index //= 2
    return numerator[0]
