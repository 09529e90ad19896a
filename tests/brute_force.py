"""Brute-force reference implementations of the numerical methods, without optimizations."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from decimal import Decimal, localcontext
from itertools import combinations_with_replacement

import numpy as np

SlotRow = tuple[str, int, int, float]


def fit_ridge(
    train_rows: Sequence[SlotRow],
    alpha: float,
    degree: int = 1,
    standardize: bool = False,
) -> Callable[[str, int, int], float]:
    """Fit a ridge predictor on (level, x, y, target) rows via normal equations in 120-digit precision."""

    def expand_features(level: str, *numeric_values: int) -> dict[tuple, Decimal]:
        inputs = [
            ((0, level), 1),
            *(((1, i), int(value)) for i, value in enumerate(numeric_values)),
        ]
        return {
            tuple(name for name, _ in factors)
            or ((2, "intercept"),): Decimal(math.prod(value for _, value in factors))
            for term_degree in range(degree + 1)
            for factors in combinations_with_replacement(inputs, term_degree)
        }

    with localcontext(prec=120):
        system = defaultdict(lambda: defaultdict(Decimal))
        for *inputs, target in train_rows:
            row = expand_features(*inputs)
            for name, value in row.items():
                system[name]["target"] += value * Decimal(target)
                for other, other_value in row.items():
                    system[name][other] += value * other_value
        *penalized, intercept = names = sorted(system)
        for name in penalized:
            penalty_scale = Decimal(1)
            if standardize:
                centered_ss = system[name][name] - system[name][intercept] ** 2 / len(
                    train_rows
                )
                penalty_scale = (
                    centered_ss / Decimal(np.std([row[-1] for row in train_rows]))
                    or penalty_scale
                )
            system[name][name] += (
                Decimal(repr(alpha)) or Decimal("1e-45")
            ) * penalty_scale
        for i, name in enumerate(names):
            for other in names[i + 1 :]:
                if name in system[other]:
                    factor = system[other].pop(name) / system[name][name]
                    for column, value in system[name].items():
                        if column != name:
                            system[other][column] -= factor * value
        weights = {}
        for name in reversed(names):
            solved_sum = sum(
                value * weights.get(other, 0) for other, value in system[name].items()
            )
            weights[name] = (system[name]["target"] - solved_sum) / system[name][name]

    def predict(*inputs) -> float:
        with localcontext(prec=120):
            row = expand_features(*inputs)
            return float(
                sum(value * weights.get(name, 0) for name, value in row.items())
            )

    return predict


def mean_squared_error(predict: Callable, rows: Sequence[SlotRow]) -> float:
    """Compute a predictor's mean squared error over (level, x, y, target) rows."""
    return float(
        np.mean([(predict(*inputs) - target) ** 2 for *inputs, target in rows])
    )


def student_t_two_sided_p_value(t: float, dof: int) -> float:
    """Compute the two-sided p-value of Student's t by Gauss-Legendre quadrature of its density."""
    if abs(t) > 40 and dof > 30:
        return 0.0
    nodes, weights = np.polynomial.legendre.leggauss(200)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    density = scale * np.exp(
        -(dof + 1) / 2 * np.log1p(((nodes + 1) / 2 * t) ** 2 / dof)
    )
    return max(0.0, 1 - abs(t) * float(weights @ density))


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Fit OLS via the pseudo-inverse. Return coefficients, standard errors, t, p and residuals."""
    column_norms = np.linalg.norm(x, axis=0)
    pseudo_inverse = np.linalg.pinv(x / column_norms) / column_norms[:, None]
    coefficients = pseudo_inverse @ y
    residuals = y - x @ coefficients
    dof = len(y) - x.shape[1]
    std_errors = np.sqrt(
        (pseudo_inverse**2).sum(axis=1) * (residuals @ residuals) / dof
    )
    t = coefficients / std_errors
    p = np.array([student_t_two_sided_p_value(value, dof) for value in t])
    return {
        "coefficients": coefficients,
        "errors": std_errors,
        "t": t,
        "p": p,
        "residuals": residuals,
    }


def lowess(
    x: np.ndarray, y: np.ndarray, num_points: int = 50
) -> tuple[np.ndarray, np.ndarray]:
    """Fit LOWESS on an evenly spaced grid, with a span of 2/3 and three robustness iterations."""
    grid = np.linspace(x.min(), x.max(), num_points)
    trend = np.zeros(num_points)
    robust_weights = 1.0
    for _ in range(4):
        for i, center in enumerate(grid):
            distance = np.abs(x - center)
            radius = np.sort(distance)[2 * len(x) // 3 - 1]
            tricube_weights = (1 - (distance / (radius or 1)) ** 3) ** 3
            weights = np.where(distance < radius, tricube_weights, 0) * robust_weights
            if len(set(x[weights > 0])) > 1:
                trend[i] = np.polyfit(x - center, y, 1, w=np.sqrt(weights))[1]
        abs_residuals = np.abs(y - np.interp(x, grid, trend))
        cutoff = 6 * np.median(abs_residuals)
        if cutoff == 0:
            break
        robust_weights = np.where(
            abs_residuals < cutoff, (1 - (abs_residuals / cutoff) ** 2) ** 2, 0
        )
    return grid, trend


def kernel_density(values: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Evaluate an exact Gaussian KDE at each grid point, using Scott's rule for the bandwidth."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_values = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return kernel_values.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
