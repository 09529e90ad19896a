"""Tail probabilities of test statistics, computed from the incomplete beta and gamma functions.

Both are evaluated with the series and continued fractions in Abramowitz and Stegun, Handbook of
Mathematical Functions, 6.5.29, 6.5.31 and 26.5.8. At a trillion rows, cancellation would cost a
double most of its precision, so Decimal is used and one method covers any degrees of freedom.
"""

import math
from collections.abc import Iterator
from decimal import MIN_EMIN, Context, Decimal, localcontext
from itertools import count

SIGNIFICANCE_LEVEL = 0.05

_DECIMAL_CONTEXT = Context(prec=40, Emin=MIN_EMIN)
_CONVERGENCE_TOLERANCE = Decimal("1e-28")

# Divisors of the odd powers in Stirling's series for the log-gamma function.
_STIRLING_DIVISORS = (12, -360, 1260, -1680, 1188)


def _log_gamma(x: Decimal) -> Decimal:
    shifted = x + 30
    series = sum(
        1 / (divisor * shifted ** (2 * k + 1))
        for k, divisor in enumerate(_STIRLING_DIVISORS)
    )
    scale = (Decimal(math.tau) / shifted).sqrt() / math.prod(x + k for k in range(30))
    return shifted * (shifted.ln() - 1) + series + scale.ln()


def _continued_fraction(
    b0: Decimal, terms: Iterator[tuple[Decimal, Decimal]]
) -> Decimal:
    """Evaluate b0 + a1 / (b1 + a2 / (b2 + ...)) using Lentz's method."""
    value, c, d = b0, b0, Decimal(0)
    for a, b in terms:
        c, d = b + a / c, 1 / (b + a * d)
        value *= c * d
        if abs(c * d - 1) < _CONVERGENCE_TOLERANCE:
            break
    return value


def _lower_beta(a: Decimal, b: Decimal, x: Decimal) -> Decimal:
    """Evaluate the regularised incomplete beta function."""
    if x > (a + 1) / (a + b + 2) + _CONVERGENCE_TOLERANCE:
        return 1 - _lower_beta(b, a, 1 - x)

    def generate_terms() -> Iterator[tuple[Decimal, Decimal]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), Decimal(
                1
            )
            yield (m + 1) * (b - m - 1) * x / (
                (a + 2 * m + 1) * (a + 2 * m + 2)
            ), Decimal(1)

    log_prefactor = (
        a * x.ln()
        + b * (1 - x).ln()
        + _log_gamma(a + b)
        - _log_gamma(a + 1)
        - _log_gamma(b)
    )
    return log_prefactor.exp() / _continued_fraction(Decimal(1), generate_terms())


def _upper_gamma(a: Decimal, x: Decimal) -> Decimal:
    """Evaluate the regularised upper incomplete gamma function."""
    prefactor = (a * x.ln() - x - _log_gamma(a)).exp()
    if x > a + 1:
        terms = ((m * (a - m), x + 2 * m + 1 - a) for m in count(1))
        return prefactor / _continued_fraction(x + 1 - a, terms)
    total = term = 1 / a
    while term > total * _CONVERGENCE_TOLERANCE:
        a += 1
        term *= x / a
        total += term
    return 1 - prefactor * total


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the upper-tail probability of a chi-square statistic, or 1 if `dof` is not positive."""
    if dof <= 0 or statistic <= 0:
        return 1.0
    with localcontext(_DECIMAL_CONTEXT):
        return float(_upper_gamma(Decimal(dof) / 2, Decimal(statistic) / 2))


def f_tail(statistic: float, model_dof: int, residual_dof: int) -> float:
    """Return the upper-tail probability of an F statistic."""
    with localcontext(_DECIMAL_CONTEXT):
        x = residual_dof / (residual_dof + model_dof * Decimal(max(statistic, 0.0)))
        return float(_lower_beta(Decimal(residual_dof) / 2, Decimal(model_dof) / 2, x))


def student_two_sided(t: float, dof: int) -> float:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_tail(t * t, 1, dof)


def student_critical(confidence: float, dof: int) -> float:
    """Return the two-sided critical value of Student's t at the given confidence level."""
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        mid = (low + high) / 2
        if student_two_sided(math.tan(mid), dof) > 1 - confidence:
            low = mid
        else:
            high = mid
    return math.tan(high)
