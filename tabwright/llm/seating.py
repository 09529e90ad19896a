"""Vectorized Gibbs sampling of table counts in a Chinese restaurant process.

Prediction needs only each dish's table count, not the individual seat assignments. Summed over all
seatings, `t` tables for `c` customers have weight `S(c, t) * table_weight**t`, where `S` is a
generalised Stirling number. The table weight is the product of the discount, the dish's probability
in the parent restaurant, and one auxiliary Gamma variable per restaurant. Given that variable, a
restaurant's dishes are independent (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney",
2006), so even the largest restaurant can be resampled in parallel across tasks.

Random numbers are derived by hashing per-item keys, so a retried task produces the same samples.
"""

import math

import numpy as np

from tabwright.llm.arrays import hash_pairs

_TABULATED_CUSTOMERS = 1024

# Candidate table counts per step. Most dishes have so few customers that a smaller set covers all
# their possible counts.
_NUM_CANDIDATES = 16
_SMALL_COUNT_THRESHOLD = 4


def uniform(keys: np.ndarray, stream: int) -> np.ndarray:
    """Sample one uniform value in the open interval (0, 1) per key, independently per `stream`."""
    return ((hash_pairs(keys, stream) >> 12) + 0.5) / 2**52


def gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample one Gamma variate per key using the Marsaglia-Tsang method."""
    shifted_shapes = shapes + 2 / 3
    samples = np.empty(len(shapes))
    pending, stream = np.arange(len(shapes)), 1
    while len(pending):
        u_radius, u_angle, u_accept = (
            uniform(keys[pending], stream + n) for n in range(3)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
        d = shifted_shapes[pending]
        cube = np.maximum(1 + normal / np.sqrt(9 * d), 1e-100) ** 3
        samples[pending] = d * cube
        is_rejected = np.log(u_accept) >= normal**2 / 2 + d * (1 - cube + np.log(cube))
        pending, stream = pending[is_rejected], stream + 3
    return samples * uniform(keys, 0) ** (1 / shapes)


class SeatingSampler:
    """Resamples table counts for restaurants that share the same discount."""

    def __init__(self, discount: float) -> None:
        self._discount = discount
        size = _TABULATED_CUSTOMERS + 1
        self._table = log_values = np.full((size, size), -np.inf)
        log_values[0, 0] = 0
        for customers in range(size - 1):
            log_values[customers + 1, 1 : customers + 2] = log_values[
                customers, : customers + 1
            ]
            tables = np.arange(1, customers + 1)
            existing_table_term = log_values[customers, tables] + np.log(
                customers - discount * tables
            )
            log_values[customers + 1, tables] = np.logaddexp(
                log_values[customers + 1, tables], existing_table_term
            )

    def log_stirling(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return log S(customers, tables), tabulated for small arguments and asymptotic beyond."""
        customers, tables = np.broadcast_arrays(customers, tables)
        log_values = self._table[
            tuple(np.minimum(n, _TABULATED_CUSTOMERS) for n in (customers, tables))
        ]
        is_large = (customers > _TABULATED_CUSTOMERS) & (tables < customers)
        if is_large.any():
            log_values[is_large] = self.asymptotic_log_stirling(
                customers[is_large], tables[is_large]
            )
        return log_values

    def asymptotic_log_stirling(
        self, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Approximate log S(customers, tables) with the saddle-point method.

        S(c, t) is c! / (t! d^t) times the coefficient of z^c in (1 - (1 - z)^d)^t. That coefficient
        is approximated at its saddle point z = 1 - exp(-v), with a correction term for seatings in
        which one table holds nearly all customers.
        """
        d, mean = self._discount, customers / tables
        low = np.full(len(mean), -40.0)
        high = np.full(len(mean), math.log(600))
        for _ in range(48):
            mid = (low + high) / 2
            v = np.exp(mid)
            z, phi = -np.expm1(-v), -np.expm1(-d * v)
            is_too_low = z * d * np.exp((1 - d) * v) < mean * phi
            low = np.where(is_too_low, mid, low)
            high = np.where(is_too_low, high, mid)
        variance = np.maximum(mean * (z * (1 - d) * np.exp(v) + 1 - mean), 1e-300)
        tail_correction = tables * d / math.gamma(1 - d) * customers ** (-1.0 - d)
        density = (2 * np.pi * tables * variance) ** -0.5 + tail_correction
        log_factorial = np.vectorize(lambda n: math.lgamma(n + 1), otypes=[float])
        log_scale = (
            log_factorial(customers) - log_factorial(tables) - tables * math.log(d)
        )
        return (
            log_scale + tables * np.log(phi) - customers * np.log(z) + np.log(density)
        )

    def resample(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        table_weights: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Run one Gibbs sweep over dishes with at least one customer and return new table counts.

        Each step samples from a few evenly spaced counts, randomly offset around the current one.
        The stride shrinks at each step, so a dish of any size converges within one sweep.
        """
        tables, log_table_weights = tables.copy(), np.log(
            np.maximum(table_weights, 1e-300)
        )

        def gibbs_step(rows: np.ndarray, stride: int, num_candidates: int) -> None:
            num_customers = customers[rows]
            current_tables = tables[rows]
            offset = (uniform(keys[rows], 2 * stride) * num_candidates).astype(np.int64)
            offset = np.where(
                num_customers <= stride * num_candidates,
                (current_tables - 1) // stride,
                offset,
            )
            candidates = current_tables + stride * (
                np.arange(num_candidates)[:, None] - offset
            )
            clipped = np.clip(candidates, 1, num_customers)
            log_weights = (
                self.log_stirling(num_customers, clipped)
                + clipped * log_table_weights[rows]
            )
            log_weights[candidates != clipped] = -np.inf
            cum_weights = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=0)), axis=0
            )
            chosen = (
                cum_weights < uniform(keys[rows], 2 * stride + 1) * cum_weights[-1]
            ).sum(axis=0)
            tables[rows] = candidates[chosen, np.arange(len(rows))]

        large_rows = np.flatnonzero(customers > _NUM_CANDIDATES)
        for power in range(
            int(customers.max(initial=0) // _NUM_CANDIDATES).bit_length(), 0, -1
        ):
            gibbs_step(
                large_rows[2 * customers[large_rows] > _NUM_CANDIDATES << power],
                1 << power,
                _NUM_CANDIDATES,
            )
        gibbs_step(
            np.flatnonzero(customers > _SMALL_COUNT_THRESHOLD), 1, _NUM_CANDIDATES
        )
        gibbs_step(
            np.flatnonzero((customers > 1) & (customers <= _SMALL_COUNT_THRESHOLD)),
            1,
            _SMALL_COUNT_THRESHOLD,
        )
        return tables
