"""Per-column summary statistics and the data for standard exploratory charts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.categories import value_counts
from tabwright.operators.columns import numeric_columns
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.distributions import box_stats, describe, histograms
from tabwright.operators.profiling import ObservedCounts
from tabwright.plans.concurrency import run_concurrently, write_together
from tabwright.plans.sizing import create_local_df
from tabwright.plans.workspace import stage_as_parquet
from tabwright.sources.csv_files import read_csv
from tabwright.sources.reports import write_report
from tabwright.sources.tables import write_table

NULL_MARKERS = ("", "NA", "NaN")


def _apply_to_columns(
    operator, df: DataFrame, cols: Sequence[str], *settings
) -> DataFrame:
    """Apply `operator` to `cols`, or return an empty result with its schema if there are none."""
    if cols:
        return operator(df, cols, *settings)
    empty_df = create_local_df(df.sparkSession, [], "absent DOUBLE")
    return operator(empty_df, empty_df.columns, *settings).limit(0)


def _summarize_levels(counts: DataFrame) -> DataFrame:
    most_frequent = F.min(F.struct((-F.col("n")).alias("rarity"), "level"))
    return counts.groupBy("column_name").agg(
        F.count("*").alias("n_levels"),
        most_frequent["level"].alias("top_level"),
        F.max("n").alias("top_count"),
    )


def explore(df: DataFrame, output: str, bins: int = 30) -> DataFrame:
    """Profile `df`, write all result tables and return `summary`, with one row per column.

    A column's `kind` is 'text' if it has any non-numeric value, and 'numeric' otherwise.
    Numeric columns get moments and quartiles, plus rows in `histograms`, `boxes` and
    `correlations`. Text columns get a distinct count and a mode (ties go to the first value
    in code point order), plus rows in `value_counts`. The input is scanned only once.
    """
    spark = df.sparkSession
    observed_counts = ObservedCounts(df)
    staged_df = stage_as_parquet(observed_counts.frame, "explored")
    report = observed_counts.report()
    non_null_counts = {
        name: report["rows"] - n_nulls for name, n_nulls in report["nulls"].items()
    }
    numeric_cols = numeric_columns(staged_df)
    text_cols = [
        name
        for name in staged_df.columns
        if name not in numeric_cols and non_null_counts[name]
    ]

    chart_builders = {
        "value_counts": lambda: _apply_to_columns(value_counts, staged_df, text_cols),
        "histograms": lambda: _apply_to_columns(
            histograms, staged_df, numeric_cols, bins
        ),
        "boxes": lambda: _apply_to_columns(box_stats, staged_df, numeric_cols),
        "correlations": lambda: _apply_to_columns(
            correlation_matrix, staged_df, numeric_cols
        ),
    }
    save_charts = partial(write_together, spark, chart_builders, output)
    describe_numeric = partial(_apply_to_columns, describe, staged_df, numeric_cols)
    chart_tables, numeric_stats = run_concurrently(
        spark, [save_charts, describe_numeric]
    )
    column_profiles = [
        (
            name,
            "text" if name in text_cols else "numeric",
            non_null_counts[name],
            report["nulls"][name],
        )
        for name in staged_df.columns
    ]
    summary = (
        create_local_df(
            spark,
            column_profiles,
            "column_name STRING, kind STRING, n_present LONG, n_missing LONG",
        )
        .join(numeric_stats.drop("n"), "column_name", "left")
        .join(_summarize_levels(chart_tables["value_counts"]), "column_name", "left")
    )
    summary = write_table(summary, f"{output}/summary")
    write_report(spark, output, report)
    return summary


def run_exploration(
    spark: SparkSession,
    source: str,
    output: str,
    bins: int = 30,
    missing: Sequence[str] = NULL_MARKERS,
    index_col: bool = False,
) -> DataFrame:
    """Profile a CSV with a header: infer its schema, summarize each column and save chart data.

    The source may span multiple files, which must have the same column names in any order.
    """
    return explore(read_csv(spark, source, missing, index_col=index_col), output, bins)
