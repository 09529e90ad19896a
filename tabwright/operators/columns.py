"""Selecting, renaming and casting columns. All of these transformations are plain projections."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructType,
)

from tabwright.errors import SchemaError
from tabwright.functions.columns import as_column
from tabwright.functions.numbers import finite_or_null, parse_integer, parse_real

log = logging.getLogger(__name__)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise if any column is missing. Spark's `drop` and renames silently ignore unknown names."""
    present = set(df.columns)
    unknown = [name for name in names if name not in present]
    if unknown:
        raise SchemaError(f"unknown columns: {unknown}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Unlisted columns pass through."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns in order, excluding `drop`. Unknown names raise `SchemaError`."""
    keep = df.columns if keep is None else keep
    require_columns(df, [*keep, *drop])
    return df.select(*(as_column(name) for name in keep if name not in drop))


def missing_columns(df: DataFrame, expected: Iterable[str]) -> list[str]:
    """Return the expected columns missing from `df`, compared case-insensitively."""
    present = {name.lower() for name in df.columns}
    return [name for name in expected if name.lower() not in present]


def conform_schema(
    df: DataFrame, mapping: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Select and rename the expected columns, in mapping order.

    Missing columns are skipped with a warning. Raise instead if `strict` or if all are missing.
    """
    missing = missing_columns(df, mapping)
    if missing and (strict or len(missing) == len(mapping)):
        raise SchemaError(f"missing expected columns: {missing}")
    if missing:
        log.warning("missing expected columns: %s", missing)
    return df.select(
        *(
            as_column(old).alias(new)
            for old, new in mapping.items()
            if old not in missing
        )
    )


def cast_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` and cast them to its types. An invalid cast is an error."""
    target_schema = StructType.fromDDL(schema)
    if missing := missing_columns(df, target_schema.names):
        raise SchemaError(f"missing expected columns: {missing}")
    return df.select(
        *(as_column(f.name).cast(f.dataType).alias(f.name) for f in target_schema)
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_numeric(df: DataFrame) -> DataFrame:
    """Select only the numeric columns."""
    return project_columns(df, numeric_columns(df))


def coerce_numeric(
    df: DataFrame, cols: Iterable[str], *, whole: bool = True
) -> DataFrame:
    """Cast columns to INT if `whole`, otherwise DOUBLE. Values invalid for the type become null."""

    def coerce_column(name: str) -> Column:
        value = as_column(name)
        data_type = df.schema[name].dataType
        if not isinstance(data_type, NumericType):
            return (parse_integer if whole else parse_real)(value.cast("string"))
        if not whole:
            return F.nanvl(value.cast("double"), F.lit(None))
        if isinstance(data_type, IntegralType):
            return value.try_cast("int")
        return F.when(value % 1 == 0, value.try_cast("int"))

    return df.withColumns({name: coerce_column(name) for name in cols})


def _floating_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as a number greater than all others."""
    return df.withColumns(
        {name: F.nanvl(as_column(name), F.lit(None)) for name in _floating_columns(df)}
    )


def non_finite_to_null(df: DataFrame, cols: Collection[str] | None = None) -> DataFrame:
    """Replace NaN and infinite values with null in `cols`, or in all columns by default."""
    names = [name for name in _floating_columns(df) if cols is None or name in cols]
    return df.withColumns({name: finite_or_null(name) for name in names})
