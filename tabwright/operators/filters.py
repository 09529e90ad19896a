"""Row filters with predicates simple enough to be pushed down to the Parquet scan."""

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column, as_columns
from tabwright.functions.numbers import is_finite
from tabwright.functions.text import is_non_empty

# Maps each column to its allowed values. None allows any value, including null.
Selections = Mapping[str, Collection | None]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keep rows where each column in `values` equals its given value."""
    return df.filter(all_of(as_column(name) == value for name, value in values.items()))


def filter_below(df: DataFrame, col: str, limit: float) -> DataFrame:
    """Keep rows where `col` is strictly less than `limit`. Null and NaN are excluded."""
    return df.filter(as_column(col) < limit)


def filter_below_as_text(df: DataFrame, col: str, limit: str) -> DataFrame:
    """Keep rows where `col`, cast to string, is lexicographically below `limit`: '45' < '5'."""
    return df.filter(as_column(col).cast("string") < limit)


def filter_non_blank(df: DataFrame, col: str) -> DataFrame:
    """Keep rows where `col` is neither null nor empty."""
    return df.filter(is_non_empty(col))


def filter_by_selections(df: DataFrame, selections: Selections) -> DataFrame:
    """Apply multi-select filters."""
    active_filters = {
        name: allowed for name, allowed in selections.items() if allowed is not None
    }
    return df.filter(
        all_of(
            as_column(name).isin(list(active_filters[name])) for name in active_filters
        )
    )


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column of `subset` (default: all columns)."""
    cols = df.columns if subset is None else subset
    return df.filter(all_of(as_column(name).isNotNull() for name in cols))


def filter_finite_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where all of `cols` are finite."""
    return df.filter(all_of(is_finite(name) for name in cols))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct rows, or the distinct combinations of `cols`. Nulls compare equal."""
    return (df if cols is None else df.select(*as_columns(cols))).distinct()
