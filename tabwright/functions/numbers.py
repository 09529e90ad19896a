"""Numeric parsing and helpers for treating NaN and infinity as missing values."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++(?:\.0++)?+ *+\z"
FLOAT_PATTERN = (
    r"\A *+(?:[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
    r"|(?i:inf(?:inity)?+))|NaN) *+\z"
)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities (Spark sorts NaN above infinity), and null for null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast a value to double, returning null if it is NaN or infinite."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse text such as '0830', ' 830 ' or '-5.00' as an INT; return null for anything else."""
    text = as_column(text)
    return F.when(
        text.rlike(INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
    )


def parse_real(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a DOUBLE; return null for NaN and invalid input."""
    text = as_column(text)
    return F.when(
        text.rlike(FLOAT_PATTERN), F.nanvl(text.try_cast("double"), F.lit(None))
    )


def log1p_transform(value: ColumnOrName) -> Column:
    """Return ln(1 + x), or null if x <= -1 or x is not finite."""
    return F.log1p(finite_or_null(value))


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an exact array literal of doubles. `lit` would make several JVM calls per element."""
    text = ",".join(repr(float(value)) for value in values)
    return F.split(F.lit(text), ",").cast("array<double>")


def equal_width_bin(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the zero-based bin index of a value in [low, high]. The last bin includes `high`."""
    position = F.try_divide(bins * (value - low), high - low)
    return F.least(F.floor(F.coalesce(position, F.lit(0.0))), F.lit(bins - 1)).cast(
        "int"
    )


def grid_point(index: Column, low: Column, high: Column, steps: int) -> Column:
    """Return point `index` on a grid of `steps` equal intervals from `low` to exactly `high`."""
    return F.when(index == steps, high).otherwise(low + (high - low) * index / steps)
