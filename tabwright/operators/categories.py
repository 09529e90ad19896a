"""The levels of categorical columns, and their frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column
from tabwright.operators.columns import nan_to_null, numeric_columns, project_columns
from tabwright.operators.ordering import add_running_offset
from tabwright.operators.reshape import melt
from tabwright.plans.sizing import collect_bounded
from tabwright.plans.skew import broadcast_or_skew_join, shuffle_partitions
from tabwright.settings import FAN_OUT

_LEVELS_PER_CHUNK = 1024


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count rows as `n` per `column_name` and `level`, a non-missing value cast to string."""
    return (
        melt(nan_to_null(project_columns(df, cols)), cols, "string")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", F.col("value").alias("level"))
        .agg(F.count("*").alias("n"))
    )


def value_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return `value_counts` plus each level's `percent` of its column and frequency rank `place`."""
    sort_keys = [F.desc("n"), F.asc("level")]
    counts = add_running_offset(
        value_counts(df, cols), sort_keys, "place", by=["column_name"]
    ).frame
    column_totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(column_totals), "column_name").select(
        "column_name",
        "level",
        "n",
        (100.0 * F.col("n") / F.col("total")).alias("percent"),
        F.col("place").cast("int"),
    )


def category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Give each column's distinct `level`s a zero-based `code`, in code point or numeric order."""
    is_numeric = F.col("column_name").isin(numeric_columns(df))
    sort_keys = [F.when(is_numeric, F.col("level").try_cast("double")), "level"]
    levels = value_counts(df, cols).drop("n")
    encoded_df = add_running_offset(
        levels, sort_keys, "code", by=["column_name"], start=0
    ).frame
    return encoded_df.withColumn("code", F.col("code").cast("int"))


def level_lists(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's sorted levels to the driver, for use in a schema."""
    levels = {name: [] for name in cols}
    rows = collect_bounded(category_levels(df, cols), "category levels")
    for row in sorted(rows, key=lambda row: row["code"]):
        levels[row["column_name"]].append(row["level"])
    return levels


def as_category(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mark columns as categorical by storing sorted `levels` in metadata. Values are unchanged."""
    annotated_cols = {
        name: as_column(name).alias(name, metadata={"levels": levels})
        for name, levels in level_lists(df, cols).items()
    }
    return df.select(
        *(annotated_cols.get(name, as_column(name)) for name in df.columns)
    )


def cross_join_levels(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Cross join `df` with `levels`, for reports that must also show absent levels.

    Levels are indexed and joined on that index, so they need not fit in memory. Each row is first
    replicated once per chunk of levels, then repartitioned if the level count exceeds `FAN_OUT`.
    """
    indexed_levels = add_running_offset(levels, levels.columns, "_level")
    level_index = F.col("_level")
    max_index = F.lit(max(indexed_levels.rows, 1)).cast("bigint")
    chunk_starts = F.sequence(F.lit(1), max_index, F.lit(_LEVELS_PER_CHUNK))
    exploded_df = df.withColumn("_level", F.explode(chunk_starts))
    if indexed_levels.rows > FAN_OUT.get(df.sparkSession):
        exploded_df = exploded_df.repartition(shuffle_partitions(df))
    chunk_indices = F.sequence(
        level_index, F.least(level_index + _LEVELS_PER_CHUNK - 1, max_index)
    )
    exploded_df = exploded_df.withColumn("_level", F.explode(chunk_indices))
    return broadcast_or_skew_join(exploded_df, indexed_levels, ["_level"]).drop(
        "_level"
    )
