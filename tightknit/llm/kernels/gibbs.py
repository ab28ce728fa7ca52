"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process, exact for any customer count.

Each restaurant first samples an auxiliary gamma variable, its new-table *rate*. Given the rate and the parent
probabilities, dishes are independent, and the probability that a dish's n customers occupy t tables is proportional to
``S(n, t) * (rate * parent)^t``. Every random number is a hash of its ``key``, so a dish's sample does not depend on
which task or batch processes it.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from tightknit.llm.kernels.arrays import combine_hashes
from tightknit.llm.kernels.stirling import TABLE_SIZE, LogStirlingNumbers

# Enumerate the full distribution for dishes with up to this many customers. Above that, rejection sampling is faster.
LISTED_CUSTOMERS = 64


@dataclass(frozen=True)
class Prior:
    """The parameters of a Pitman-Yor process."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def own_weight(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
    ) -> np.ndarray:
        """Return the probability that a new customer joins an existing table serving this dish."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def parent_weight(
        self, total_tables: np.ndarray | int, total_customers: np.ndarray | int
    ) -> np.ndarray | float:
        """Return the backoff weight: the probability of a new table, whose dish is sampled from the parent."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def first_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return the Markov chain's initial table counts, a power law of the customer counts."""
        return np.floor(customers**self.discount).astype(np.int64)

    def draw_rates(self, total_tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sample each restaurant's rate given its total table count. Rates of empty restaurants are never used."""
        return self.discount * _sample_gamma(
            self.strength / self.discount + np.maximum(total_tables, 1), keys
        )

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Resample each dish's table count, given its restaurant's rate times the parent probability."""
        stirling = LogStirlingNumbers(
            self.discount, min(int(customers.max(initial=0)), TABLE_SIZE)
        )
        samples = np.minimum(customers, 1)
        sizes = np.minimum(customers, LISTED_CUSTOMERS + 1).astype(np.uint8)
        order = np.argsort(sizes, kind="stable")
        *by_size, large = np.split(
            order, np.searchsorted(sizes[order], np.arange(1, LISTED_CUSTOMERS + 2))
        )
        for size, dishes in enumerate(by_size):
            if size > 1 and len(dishes):
                tables = np.arange(1, size + 1)
                log_probs = stirling(np.full(size, size), tables)[:, None] + tables[
                    :, None
                ] * np.log(rates[dishes])
                cdf = np.exp(log_probs - log_probs.max(axis=0)).cumsum(axis=0)
                samples[dishes] += (
                    cdf < cdf[-1] * _sample_uniform(keys[dishes], 0)
                ).sum(axis=0)
        samples[large] = self._draw_by_rejection(
            customers[large], rates[large], keys[large], stirling
        )
        return samples

    def _draw_by_rejection(
        self,
        n: np.ndarray,
        rates: np.ndarray,
        keys: np.ndarray,
        stirling: LogStirlingNumbers,
    ) -> np.ndarray:
        """Sample table counts by rejection sampling with a two-sided geometric envelope.

        The log probability is concave in t, so the line through any two adjacent points is an upper bound. One such
        line on each side of ``centre`` gives a geometric proposal for that side. A poor estimate of the centre lowers
        the acceptance rate but does not change the sampled distribution.
        """

        def log_prob(
            t: np.ndarray, dishes: np.ndarray | slice = slice(None)
        ) -> np.ndarray:
            return stirling(n[dishes], t) + t * np.log(rates[dishes])

        expected, perturbed = (
            self._expected_tables(n - 1, rates * factor) for factor in (1, 1.01)
        )
        centre = np.minimum(1 + expected, n - 1).astype(np.int64)
        stddev = np.sqrt(np.abs(perturbed - expected) / 0.01)
        anchors = np.clip([centre - stddev, centre + 1 + stddev], 1, n - 1).astype(
            np.int64
        )
        anchor_log_probs = np.array([log_prob(t) for t in anchors])
        slopes = np.array([log_prob(t + 1) for t in anchors]) - anchor_log_probs

        # Each side spans ``widths`` integers, sampled as a distance from the end where the envelope peaks.
        widths = np.array([centre, n - centre])
        decays = -np.maximum(np.abs(slopes), 1e-15)
        peaks = np.where(slopes > 0, [centre, n], [np.ones_like(n), centre + 1])
        log_masses = (
            anchor_log_probs
            + slopes * (peaks - anchors)
            + np.log(np.expm1(decays * widths) / np.expm1(decays))
        )
        upper_prob = np.exp(log_masses[1] - np.logaddexp(*log_masses))

        samples = np.zeros_like(n)
        pending = np.arange(len(n))
        for counter in itertools.count(0, 3):
            idx = (
                _sample_uniform(keys[pending], counter) < upper_prob[pending]
            ).astype(int), pending
            distances = (
                np.log1p(
                    _sample_uniform(keys[pending], counter + 1)
                    * np.expm1(decays[idx] * widths[idx])
                )
                / decays[idx]
            )
            distances = np.minimum(distances.astype(np.int64), widths[idx] - 1)
            samples[pending] = t = peaks[idx] + np.where(
                slopes[idx] > 0, -distances, distances
            )
            envelope_gap = (
                anchor_log_probs[idx]
                + slopes[idx] * (t - anchors[idx])
                - log_prob(t, pending)
            )
            pending = pending[
                -np.log(_sample_uniform(keys[pending], counter + 2)) < envelope_gap
            ]
            if not len(pending):
                return samples

    def _expected_tables(self, customers: np.ndarray, rates: np.ndarray) -> np.ndarray:
        """Estimate the expected table counts with a saddle-point approximation."""
        point = np.log1p(customers / rates)
        for _ in range(12):
            error = (
                np.log(-np.expm1(-point))
                + (1 - self.discount) * point
                - np.log(customers / rates)
            )
            point -= error / (-1 / np.expm1(-point) - self.discount)
        return -np.expm1(-self.discount * point) * rates / self.discount


def _sample_uniform(keys: np.ndarray, counter: int) -> np.ndarray:
    """The number of each key for this draw, strictly between 0 and 1."""
    return ((combine_hashes(keys, np.array(counter)) >> 12) + 0.5) / 2**52


def _sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates with shapes of at least 1, using the method of Marsaglia and Tsang (2000)."""
    samples, pending = np.zeros(len(keys)), np.arange(len(keys))
    for counter in itertools.count(0, 3):
        u_radius, u_angle, u_accept = (
            _sample_uniform(keys[pending], counter + offset) for offset in range(3)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
        d = shapes[pending] - 1 / 3
        v = np.maximum(1 + normal / np.sqrt(9 * d), 1e-100) ** 3
        samples[pending] = d * v
        pending = pending[np.log(u_accept) >= normal**2 / 2 + d * (1 - v + np.log(v))]
        if not len(pending):
            return samples
