"""Label, dummy and one-hot encoding of categorical columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabwright.functions.columns import ColumnOrName, as_column, as_columns
from tabwright.operators.categories import (
    category_levels,
    cross_join_levels,
    level_lists,
)
from tabwright.operators.columns import project_columns
from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join


def label_encode(df: DataFrame, col: str) -> DataFrame:
    """Build a lookup table mapping each `level` of `col` to a zero-based `code`, in sorted order."""
    return category_levels(df, [col]).select("level", "code")


def lookup_codes(
    df: DataFrame, col: str, lookup_df: DataFrame, name: str = "code"
) -> DataFrame:
    """Append each value's code from a `label_encode` lookup table. Unseen values get null."""
    codes = checkpoint_and_measure(
        lookup_df.select(F.col("level").alias(col), F.col("code").alias(name))
    )
    return broadcast_or_skew_join(df, codes, [col], "left").select(
        *as_columns([*df.columns, name])
    )


def one_hot(code: ColumnOrName, width: int) -> Column:
    """Return an array of `width` doubles with 1 at index `code`, or all zeros for a null code."""
    code, zero = as_column(code), F.lit(0.0)
    encoded = F.concat(
        F.array_repeat(zero, code),
        F.array(F.lit(1.0)),
        F.array_repeat(zero, width - 1 - code),
    )
    return F.when(code.between(0, width - 1), encoded).otherwise(
        F.array_repeat(zero, width)
    )


def assemble_features(
    df: DataFrame, cols: Sequence[str], name: str = "features"
) -> DataFrame:
    """Concatenate numeric and array columns into a new array-of-doubles column."""
    array_cols = {
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    }
    parts = [
        as_column(col) if col in array_cols else F.array(as_column(col)) for col in cols
    ]
    return df.withColumn(
        name, F.concat(*(part.cast("array<double>") for part in parts))
    )


def indicator(value: ColumnOrName, level: Column | str) -> Column:
    """Return 1 where `value`, cast to string, equals `level` and 0 otherwise (null-safe)."""
    return as_column(value).cast("string").eqNullSafe(level).cast("int")


def dummy_columns(
    df: DataFrame,
    cols: Sequence[str] | Mapping[str, Sequence[str]],
    drop_first: bool = True,
    naming: Callable[[str, str], str] = "{}_{}".format,
) -> DataFrame:
    """Replace each column with one 0/1 column per level, named by `naming(column, level)`.

    Levels are inferred from the data and sorted, unless `cols` maps each column to its levels.
    Explicit levels keep the schema stable across runs and avoid a scan of the data.
    """
    levels = cols if isinstance(cols, Mapping) else level_lists(df, cols)
    dummies = [
        indicator(col, level).alias(naming(col, level))
        for col in levels
        for level in levels[col][int(drop_first) :]
    ]
    passthrough_cols = project_columns(df, drop=list(levels)).columns
    return df.select(*as_columns(passthrough_cols), *dummies)


def dummy_rows(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str], drop_first: bool = True
) -> DataFrame:
    """Dummy-encode `cols` in long format, returning the `keep` columns, `dummy` and `flag`.

    Equivalent to `dummy_columns`, but supports any number of levels.
    """
    levels_df = (
        category_levels(df, cols).filter(F.col("code") >= int(drop_first)).drop("code")
    )
    source_col = F.col("column_name")
    source_value = F.coalesce(
        *(F.when(source_col == col, as_column(col).cast("string")) for col in cols)
    )
    return cross_join_levels(project_columns(df, [*keep, *cols]), levels_df).select(
        *as_columns(keep),
        F.concat_ws("_", source_col, "level").alias("dummy"),
        indicator(source_value, F.col("level")).alias("flag"),
    )
