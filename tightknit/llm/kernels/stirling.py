"""Generalized Stirling numbers: the total weight of all seatings of n customers at t tables in a Pitman-Yor process."""

from __future__ import annotations

import math

import numpy as np

# Use a lookup table up to this many customers, and numerical integration beyond it. Both are exact up to rounding.
TABLE_SIZE = 1024

# Number of quadrature points on half the contour, and the barrier weight that keeps its radius off the branch point.
_N_POINTS = 40
_BARRIER = 6


class LogStirlingNumbers:
    """Compute ``log(S(n, t) / n!)`` for a fixed discount d, where ``S(n + 1, t) = S(n, t - 1) + (n - d t) S(n, t)``."""

    def __init__(self, discount: float, n_tabulated: int = TABLE_SIZE):
        self._discount = discount
        self._table = np.full((n_tabulated + 1, n_tabulated + 1), -np.inf)
        self._table[0, 0] = 0
        for n, (row, next_row) in enumerate(zip(self._table, self._table[1:])):
            next_row[1 : n + 1] = row[1 : n + 1] + np.log(
                n - discount * np.arange(1, n + 1)
            )
            next_row[1 : n + 2] = np.logaddexp(
                next_row[1 : n + 2], row[: n + 1]
            ) - math.log(n + 1)

    def __call__(self, n: np.ndarray, t: np.ndarray) -> np.ndarray:
        """Return ``log(S(n, t) / n!)`` for ``1 <= t <= n``."""
        max_n = len(self._table) - 1
        log_values = self._table[np.minimum(n, max_n), np.minimum(t, max_n)]
        if len(untabulated := np.flatnonzero(n > max_n)):
            log_values[untabulated] = self._integrated(
                n[untabulated].astype(float), t[untabulated].astype(float)
            )
        return log_values

    def _integrated(self, n: np.ndarray, t: np.ndarray) -> np.ndarray:
        """Evaluate ``log(S(n, t) / n!)`` with Cauchy's integral formula.

        ``S(n, t) d^t t! / n!`` is the coefficient of ``z^n`` in ``(1 - (1 - z)^d)^t``. With ``1 - z = (1 - x)^2``, the
        contour is a circle in x near the saddle point, on which the integrand decays like a Gaussian, so the midpoint
        rule converges geometrically.
        """
        d = self._discount

        def slope(odds: np.ndarray) -> np.ndarray:
            """Differentiate the log integrand plus barrier with respect to ``log(r)``, at ``odds = r / (1 - r)``."""
            complement = 1 / (1 + odds)
            table_term = 2 * d * odds / np.expm1(2 * d * np.log1p(odds))
            return (
                t * table_term
                - n * 2 * complement / (1 + complement)
                + _BARRIER * odds
                - 1
            )

        odds, log_step = np.ones(len(n)), 16.0
        while log_step > 1e-9:
            odds, log_step = (
                odds
                * np.where(slope(odds) < 0, math.exp(log_step), math.exp(-log_step)),
                log_step / 2,
            )
        curvature = (slope(odds * 1.001) - slope(odds / 1.001)) / 0.002 * (1 + odds)
        step = np.minimum(np.pi / _N_POINTS, 0.45 / np.sqrt(curvature))

        x = (odds / (1 + odds))[:, None] * np.exp(
            1j * step[:, None] * (np.arange(_N_POINTS) + 0.5)
        )
        log_complement = _log_one_minus(x, 1 - x)
        per_table, per_customer = (
            _log_one_minus(np.exp(k * log_complement), -np.expm1(k * log_complement))
            for k in (2 * d, 2)
        )
        log_values = t[:, None] * per_table - n[:, None] * per_customer
        peak = log_values[:, :1].real
        integral = (
            (np.exp(log_values - peak) * (2 - 2 * x) / (2 - x)).real.sum(axis=1)
            * step
            / np.pi
        )
        return (
            peak[:, 0]
            + np.log(integral)
            - t * math.log(d)
            - np.array([math.lgamma(n_tables + 1) for n_tables in t])
        )


def _log_one_minus(x: np.ndarray, complement: np.ndarray) -> np.ndarray:
    """Compute the complex ``log(1 - x)`` from ``x`` or from ``complement = 1 - x``, whichever is more accurate."""
    abs_squared = x.real**2 + x.imag**2
    is_small = np.abs(x) < 0.5
    log_modulus = np.where(
        is_small,
        np.log1p(is_small * (abs_squared - 2 * x.real)) / 2,
        np.log(np.abs(complement)),
    )
    return log_modulus + 1j * np.angle(complement)
