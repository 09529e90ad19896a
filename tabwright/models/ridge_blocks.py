"""Exact ridge regression from per-category moments, using block elimination.

With one indicator per category, a polynomial model is a shared polynomial in the numeric features
plus a lower-order one per category. Categories are coupled only through the shared weights, so each
is eliminated independently, leaving a small system in the shared weights. The cost is linear in the
number of categories, whereas the full system at order two has a row for every pair of them.

Features are unscaled and terms repeat, so the solver applies orthogonal transformations to square
roots of the moments. Forming and subtracting the normal equations would round away the penalty.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Relative tolerances below which a variance, singular value or standard deviation counts as zero.
_VARIANCE_TOLERANCE = 1e-13
_RANK_TOLERANCE = 1e-9
_SPREAD_TOLERANCE = 1e-13


class Blocks(NamedTuple):
    """Per-category row count, term means and scatter matrix, with the target as the last term."""

    n: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    def take(self, mask: np.ndarray) -> "Blocks":
        return Blocks(*(array[mask] for array in self))

    def squared_error(self, weights: np.ndarray) -> float:
        """Return the sum of squared errors given each category's total weights, intercept first."""
        residual_coefs = np.column_stack([weights[:, 1:], -np.ones(len(weights))])
        bias = weights[:, 0] + (residual_coefs * self.mean).sum(axis=1)
        within_ss = np.einsum(
            "ki,kij,kj->k", residual_coefs, self.scatter, residual_coefs
        )
        return float((self.n * bias**2 + np.maximum(within_ss, 0)).sum())

    def own_variances(self, total_rows: float) -> np.ndarray:
        """Return the variance, over all rows, of each category's indicator times each term."""
        fraction = (self.n / total_rows)[:, None]
        mean = np.pad(self.mean, ((0, 0), (1, 0)), constant_values=1.0)
        within_var = (
            np.pad(np.einsum("kii->ki", self.scatter), ((0, 0), (1, 0)))
            / self.n[:, None]
        )
        return fraction * (within_var + (1 - fraction) * mean**2)


def _equivalent_rows(blocks: Blocks) -> np.ndarray:
    """Build a few [intercept, terms, target] rows per category with the same least-squares fit."""
    n_terms = blocks.mean.shape[1] - 1
    norms = np.sqrt(np.einsum("kii->ki", blocks.scatter)[:, :n_terms])
    scales = np.where(norms > 0, norms, 1.0)
    correlation = blocks.scatter[:, :n_terms, :n_terms] / (
        scales[:, :, None] * scales[:, None, :]
    )
    eigvals, eigvecs = np.linalg.eigh(correlation)
    is_nonzero = (eigvals > _VARIANCE_TOLERANCE) & (
        np.arange(n_terms, 0, -1) < blocks.n[:, None]
    )
    sqrt_eigvals = np.sqrt(np.where(is_nonzero, eigvals, 1.0))

    rows = np.zeros((len(blocks.n), n_terms + 1, n_terms + 2))
    rows[:, 0, 0], rows[:, 0, 1:] = 1.0, blocks.mean
    rows[:, 0] *= np.sqrt(blocks.n)[:, None]
    rows[:, 1:, 1:-1] = sqrt_eigvals[:, :, None] * eigvecs.mT * norms[:, None, :]
    rows[:, 1:, -1] = (
        np.einsum("kij,ki->kj", eigvecs, blocks.scatter[:, :n_terms, -1] / scales)
        / sqrt_eigvals
    )
    rows[:, 1:] *= is_nonzero[:, :, None]
    return rows


def _column_scales(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=-2, keepdims=True)
    return np.where(norms > 0, norms, 1.0)


def _least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    scales = _column_scales(features)
    return np.linalg.lstsq(features / scales, target, rcond=0)[0] / scales[0]


class _Constraints(NamedTuple):
    """Rank-truncated binding `rows`, a particular solution `fit` and a null-space basis `free`."""

    rows: np.ndarray
    fit: np.ndarray
    free: np.ndarray


def compress(rows: np.ndarray) -> np.ndarray:
    """Return the square QR factor R of a matrix or stack, which preserves the least-squares fit."""
    padding = [(0, 0)] * (rows.ndim - 2) + [(0, rows.shape[-1]), (0, 0)]
    return np.linalg.qr(np.pad(rows, padding), mode="r")


def _reduce_constraints(r_factor: np.ndarray, scales: np.ndarray) -> _Constraints:
    """Truncate [features, target] rows to their numerical rank, relative to the column `scales`."""
    u, singular_values, vt = np.linalg.svd(
        r_factor[:, :-1] / scales, full_matrices=False
    )
    is_nonzero = singular_values > _RANK_TOLERANCE
    singular_values = singular_values[is_nonzero]
    target = u[:, is_nonzero].T @ r_factor[:, -1]
    return _Constraints(
        rows=np.column_stack(
            [singular_values[:, None] * vt[is_nonzero] * scales, target]
        ),
        fit=(target / singular_values) @ (vt[is_nonzero] / scales),
        free=(vt[~is_nonzero] / scales).T,
    )


class BlockElimination:
    """Eliminates categories from a ridge problem, reusing the factorisations for every alpha.

    A solution minimises the squared error plus alpha times the sum of penalty * weight squared. Each
    category has its own weights for as many leading terms as `own_penalty` has columns.

    Each category's rows are rotated by an SVD into two sets. *Absorbed* rows lie in the column space
    of the per-category terms, and their loss vanishes as alpha goes to 0. *Binding* rows are
    orthogonal to that space, so they constrain only the shared weights.
    """

    def __init__(self, blocks: Blocks, own_penalty: np.ndarray):
        rows = _equivalent_rows(blocks)
        n_own_terms = own_penalty.shape[1]
        own_features = rows[:, :, :n_own_terms]
        own_scale = np.sqrt(own_penalty)[:, None, :]
        rank = np.linalg.matrix_rank(
            own_features / _column_scales(own_features), tol=_RANK_TOLERANCE
        )
        u, singular_values, vt = np.linalg.svd(own_features / own_scale)
        rotated = u.mT @ rows
        is_absorbed = np.arange(rotated.shape[1]) < rank[:, None]

        self._absorbs = is_absorbed[:, :n_own_terms]
        self._absorbed, self._strength = (
            rotated[is_absorbed],
            singular_values[self._absorbs],
        )
        self._directions = vt / own_scale
        self._rows = rows.reshape(-1, rows.shape[2])
        self._binding = rotated[~is_absorbed]
        self._binding[:, :n_own_terms] = 0.0

    def remainder(self, alphas: Sequence[float]) -> np.ndarray:
        """Return the reduced system for the shared weights, the same size for any categories.

        It is a stack of R factors: for all rows, for the binding rows, and for the absorbed rows
        weighted for each alpha. To merge remainders, concatenate their rows and `compress` them.
        """
        weighted = (
            self._absorbed / np.sqrt(self._strength**2 + alpha)[:, None]
            for alpha in alphas
        )
        return np.stack(
            [compress(rows) for rows in (self._rows, self._binding, *weighted)]
        )

    def own_weights(self, alpha: float, shared_weights: np.ndarray) -> np.ndarray:
        """Back-substitute the shared weights to get the per-category weights."""
        residuals = self._absorbed[:, -1] - self._absorbed[:, :-1] @ shared_weights
        svd_coefs = np.zeros(self._absorbs.shape)
        svd_coefs[self._absorbs] = (
            residuals * self._strength / (self._strength**2 + alpha)
        )
        return np.einsum("kij,ki->kj", self._directions, svd_coefs)


def shared_variances(remainder: np.ndarray) -> np.ndarray:
    """Return the population variance of each shared term, intercept first."""
    r_factor = remainder[0, :, :-1]
    norms = np.linalg.norm(r_factor[1:], axis=0)
    return (
        np.where(
            norms > _SPREAD_TOLERANCE * np.abs(r_factor[0]), norms / r_factor[0, 0], 0.0
        )
        ** 2
    )


def solve_shared_weights(
    remainder: np.ndarray, alphas: Sequence[float], penalty: np.ndarray
) -> np.ndarray:
    """Solve the merged system for one row of weights per alpha. Alpha 0 is the ridgeless limit."""
    constraints = _reduce_constraints(
        remainder[1], _column_scales(remainder[0, :, :-1])
    )
    penalty_rows = np.pad(np.diag(np.sqrt(penalty)), ((0, 0), (0, 1)))

    def solve(alpha: float, absorbed: np.ndarray) -> np.ndarray:
        penalized = np.vstack([absorbed, penalty_rows])
        if alpha > 0:
            rows = np.vstack([constraints.rows, np.sqrt(alpha) * penalized])
            return _least_squares(rows[:, :-1], rows[:, -1])
        # Satisfy the binding rows first, then minimise the penalty within their null space.
        features, target, (_, solution, null_space) = (
            penalized[:, :-1],
            penalized[:, -1],
            constraints,
        )
        return solution + null_space @ _least_squares(
            features @ null_space, target - features @ solution
        )

    return np.array(
        [solve(alpha, absorbed) for alpha, absorbed in zip(alphas, remainder[2:])]
    )
