"""Reshaping to long format, so that one query plan can process many columns or tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column, as_columns
from tabwright.functions.numbers import is_finite
from tabwright.operators.filters import filter_finite_rows, drop_nulls
from tabwright.plans.sizing import create_local_df

COLUMN_INDEX = "_column"


def make_struct(**fields: Column | str | int | float | None) -> Column:
    """Build a struct from the given fields. Plain Python values are treated as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Sequence[Column]) -> Column:
    """Explode structs with the same schema into rows, with one column per field."""
    return F.inline(F.array(*structs))


def aggregate_per_column(
    df: DataFrame,
    cols: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per `column_name` with the aggregates from `build_aggs`, in a single pass."""
    structs = [make_struct(column_name=name, **build_aggs(name)) for name in cols]
    return df.agg(F.array(*structs).alias("records")).select(F.inline("records"))


def melt(
    df: DataFrame, cols: Sequence[str], as_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `cols` into `column_name` and `value`, retaining the `keep` columns."""
    values = [as_column(name).cast(as_type).alias(name) for name in cols]
    return df.unpivot(
        [as_column(name) for name in keep], values, "column_name", "value"
    )


def melt_finite_values(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `cols` to one row per finite `value`, retaining the `by` and `keep` columns.

    Rows with a null `by` key are dropped. The source column is identified by its position in
    `COLUMN_INDEX`, because grouping and joining on an integer is twice as fast as on a name.
    `with_column_names` restores the names.
    """
    values = F.array(*(as_column(name).cast("double") for name in cols))
    return (
        drop_nulls(df, by)
        .select(
            *as_columns([*by, *keep]), F.posexplode(values).alias(COLUMN_INDEX, "value")
        )
        .filter(is_finite("value"))
    )


def with_column_names(
    df: DataFrame, cols: Sequence[str], *, with_empty: bool = False
) -> DataFrame:
    """Replace `COLUMN_INDEX` with `column_name`. `with_empty` adds `n` = 0 rows for absent columns."""
    if with_empty:
        indices_df = create_local_df(
            df.sparkSession, zip(range(len(cols))), f"{COLUMN_INDEX} INT"
        )
        df = indices_df.join(df, COLUMN_INDEX, "left").fillna({"n": 0})
    named_df = df.withColumn(COLUMN_INDEX, F.lit(list(cols))[F.col(COLUMN_INDEX)])
    return named_df.withColumnRenamed(COLUMN_INDEX, "column_name")


def finite_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Select two columns as the doubles `x` and `y`, keeping rows where both are finite."""
    return filter_finite_rows(df, [x, y]).select(
        as_column(x).cast("double").alias("x"), as_column(y).cast("double").alias("y")
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, with the table name in `label_col` and null for missing columns."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
