"""Polynomial feature expansion. Terms are always ordered 1, a, b, a*a, a*b, b*b, a*a*a, ..."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column
from tabwright.operators.reshape import explode_structs, make_struct

T = TypeVar("T")

INTERCEPT = "intercept"


def monomials(features: Sequence[T], degree: int) -> list[tuple[T, ...]]:
    """Return the factors of every term up to `degree`, starting with the empty (constant) term."""
    return [
        factors
        for term_degree in range(degree + 1)
        for factors in combinations_with_replacement(features, term_degree)
    ]


def term_count(n_features: int, degree: int) -> int:
    """Count the `monomials` of `n_features` features up to `degree`, including the constant."""
    return math.comb(n_features + degree, degree)


def term_name(factors: Sequence[str]) -> str:
    """Join the factor names, as in 'a*b', or return 'intercept' if there are none."""
    return "*".join(factors) or INTERCEPT


def term_value(factors: Sequence[ColumnOrName]) -> Column:
    """Return the product of the factors as a double."""
    return math.prod(
        (as_column(factor).cast("double") for factor in factors), start=F.lit(1.0)
    )


def polynomial_features(
    df: DataFrame, cols: Sequence[str], degree: int, bias: bool = True
) -> DataFrame:
    """Add one column per term of `cols` up to `degree`, named by `term_name`."""
    terms = monomials(cols, degree)[0 if bias else 1 :]
    return df.withColumns(
        {term_name(factors): term_value(factors) for factors in terms}
    )


def sparse_polynomial_terms(
    df: DataFrame,
    entries: Sequence[tuple[Column, Column]],
    n_features: int,
    degree: int,
) -> DataFrame:
    """Explode each row's sparse vector into one row per non-zero term: `term_index`, `term_value`.

    The vector has length `n_features`. `entries` are its (position, value) pairs in ascending
    position order; entries with a null position are ignored. Cost scales with the number of entries
    rather than the vector length, which matters because one-hot features expand to thousands of
    terms, nearly all zero.
    """
    terms = [
        make_struct(
            term_index=_term_index([position for position, _ in factors], n_features),
            term_value=term_value([value for _, value in factors]),
        )
        for factors in monomials(entries, degree)
    ]
    return df.select("*", explode_structs(terms)).filter(
        F.col("term_index").isNotNull() & (F.col("term_value") != 0)
    )


def _term_index(positions: Sequence[Column], n_features: int) -> Column:
    """Return a term's index in `monomials` order.

    Computed as the last index for the term's degree minus the number of later terms of that degree.
    """
    index = F.lit(term_count(n_features, len(positions)) - 1).cast("bigint")
    for i, position in enumerate(positions):
        remaining_degree = len(positions) - i
        n_later_features = (n_features - 1 - position).cast("bigint")
        rising_factorial = math.prod(
            n_later_features + j for j in range(remaining_degree)
        )
        index -= F.call_function(
            "div", rising_factorial, F.lit(math.factorial(remaining_degree))
        )
    return index
