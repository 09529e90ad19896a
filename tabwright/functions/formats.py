"""Locale-independent formatting of measures for display. Ties round away from zero."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column

# Round to this precision first so that floating-point summation error cannot affect tie-breaking.
_PRE_ROUND_DECIMALS = 9


def _round_stable(value: Column, decimals: int) -> Column:
    return F.round(F.round(value.cast("double"), _PRE_ROUND_DECIMALS), decimals)


def _sign_prefix(value: Column) -> Column:
    return F.when(value < 0, "-").otherwise("")


def format_currency(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars with thousands separators, e.g. '$4,270' or '-$85'."""
    dollars = _round_stable(as_column(amount), 0)
    return F.concat(
        _sign_prefix(dollars), F.lit("$"), F.format_number(F.abs(dollars), 0)
    )


def format_percent(rate: ColumnOrName) -> Column:
    """Format a fraction as a percentage with one decimal place, e.g. '41.7%'."""
    return F.concat(
        F.format_number(_round_stable(as_column(rate) * 100, 1), 1), F.lit("%")
    )


def format_zip(code: ColumnOrName) -> Column:
    """Zero-pad an integer to five characters, including any leading minus sign. Never truncates."""
    code = as_column(code)
    return F.when(code.isNotNull(), F.format_string("%05d", code))


FORMATTERS: dict[str, Callable[[ColumnOrName], Column]] = {
    "currency": format_currency,
    "percent": format_percent,
    "zip": format_zip,
}


def format_measure(value: ColumnOrName, style: str) -> Column:
    """Format a value with the named style from `FORMATTERS`, preserving nulls."""
    return FORMATTERS[style](value)
