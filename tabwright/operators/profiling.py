"""Column profiling: types, missing values, duplicates and distinct counts. NaN counts as missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from tabwright.functions.columns import as_column, as_columns
from tabwright.operators.columns import nan_to_null
from tabwright.operators.reshape import (
    explode_structs,
    aggregate_per_column,
    make_struct,
)
from tabwright.plans.sizing import ObservedMetrics, create_local_df

_SKETCH_MERGE_GROUPS = 512


def type_family(data_type: DataType) -> str:
    """Classify a type as 'integer', 'real' or 'text', falling back to its Spark type name."""
    families = ((IntegralType, "integer"), (NumericType, "real"), (StringType, "text"))
    matches = (
        family for type_class, family in families if isinstance(data_type, type_class)
    )
    return next(matches, data_type.simpleString())


def null_counts(df: DataFrame, only_nonzero: bool = False) -> DataFrame:
    """Return the row count `n_rows` and the null or NaN count `n_null` for each `column_name`."""
    counts_df = aggregate_per_column(
        nan_to_null(df),
        df.columns,
        lambda name: {
            "n_rows": F.count("*"),
            "n_null": F.count("*") - F.count(as_column(name)),
        },
    )
    return counts_df.filter(F.col("n_null") > 0) if only_nonzero else counts_df


class ObservedCounts:
    """Counts rows and missing values while `frame` is being written, avoiding a second scan."""

    def __init__(self, df: DataFrame):
        self._schema = df.schema
        missing_counts = {
            f"missing_{i}": F.count_if(_is_missing(field.name, field.dataType))
            for i, field in enumerate(df.schema)
        }
        self._observed = ObservedMetrics(df, rows=F.count("*"), **missing_counts)
        self.frame = self._observed.frame

    def report(self) -> dict:
        """Return the row count and each column's type and null count. Call this after the write."""
        metrics = self._observed.figures()
        return {
            "rows": metrics["rows"],
            "types": {
                field.name: field.dataType.simpleString() for field in self._schema
            },
            "nulls": {
                name: metrics[f"missing_{i}"]
                for i, name in enumerate(self._schema.names)
            },
        }


def _is_missing(name: str, data_type: DataType) -> Column:
    value = as_column(name)
    is_floating = isinstance(data_type, DoubleType | FloatType)
    return value.isNull() | F.isnan(value) if is_floating else value.isNull()


def duplicate_value_columns(df: DataFrame) -> list[str]:
    """Return the columns that contain duplicate values. Two missing values count as duplicates."""
    if not df.columns:
        return []
    fields_by_type = {
        dtype: f"value_{i}"
        for i, dtype in enumerate(sorted(set(dict(df.dtypes).values())))
    }
    value_structs = [
        make_struct(
            position=i,
            **{
                field_name: (
                    as_column(name) if dtype == col_dtype else F.lit(None).cast(dtype)
                )
                for dtype, field_name in fields_by_type.items()
            },
        )
        for i, (name, col_dtype) in enumerate(df.dtypes)
    ]
    duplicates_df = (
        nan_to_null(df)
        .select(explode_structs(value_structs))
        .groupBy("position", *fields_by_type.values())
        .count()
        .filter(F.col("count") > 1)
        .select("position")
        .distinct()
    )
    return [df.columns[i] for (i,) in sorted(duplicates_df.collect())]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type family, present and missing counts, and whether it has duplicates.

    Two missing values already count as duplicates, so only columns with fewer are shuffled by value.
    """
    counts = null_counts(df).collect()
    cols_to_check = [name for name, _, n_missing in counts if n_missing < 2]
    cols_with_duplicates = duplicate_value_columns(
        df.select(*as_columns(cols_to_check))
    )
    rows = [
        (
            name,
            type_family(df.schema[name].dataType),
            n_rows,
            n_rows - n_missing,
            n_missing,
            n_missing >= 2 or name in cols_with_duplicates,
        )
        for name, n_rows, n_missing in counts
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name STRING, data_type STRING, n_rows BIGINT, n_present BIGINT, n_missing BIGINT,"
        " has_repeats BOOLEAN",
    )


def approx_distinct_counts(df: DataFrame, log2_buckets: int = 15) -> DataFrame:
    """Return each column's non-missing count `n_present` and approximate distinct count.

    The default HyperLogLog sketch has a standard error of 0.6%. Values are hashed first, because
    the sketch does not support doubles and ignores empty strings. Sketches are merged in two
    stages, since a single task could not handle the sketches from every file split.
    """

    def build_partial_agg(name: str) -> Column:
        value = as_column(name)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), log2_buckets
        )
        return make_struct(n=F.count(value), sketch=sketch).alias(name)

    def build_final_aggs(name: str) -> dict[str, Column]:
        n_present = F.coalesce(F.sum(as_column(name)["n"]), F.lit(0))
        estimate = F.hll_sketch_estimate(F.hll_union_agg(as_column(name)["sketch"]))
        return {"n_present": n_present, "approx_distinct": F.least(estimate, n_present)}

    merge_group = (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("_merger")
    sketches_df = (
        nan_to_null(df).groupBy(merge_group).agg(*map(build_partial_agg, df.columns))
    )
    return aggregate_per_column(sketches_df, df.columns, build_final_aggs)
