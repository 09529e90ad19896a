"""Skew-resistant equi-joins for data where one join key holds a large share of the rows."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column, as_columns
from tabwright.plans.sizing import Measured, checkpoint_and_measure
from tabwright.settings import FAN_OUT, HOT_KEY_ROWS

# Split a hot key into up to this many grid cells per shuffle partition to balance partition sizes.
_CELLS_PER_PARTITION = 4


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _row_hash(df: DataFrame, *extra_cols: Column) -> Column:
    return F.xxhash64(
        *extra_cols,
        *(as_column(name) for name, dtype in df.dtypes if "map<" not in dtype),
    )


def salt(df: DataFrame) -> Column:
    """Return a salt column that spreads rows evenly and is deterministic across task retries.

    Only duplicate rows within a partition share a salt. `rand()` is unsafe here because it depends
    on the row order within a partition, which can change on retry.
    """
    return _row_hash(df, F.spark_partition_id())


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to at least one partition per core before expensive per-row work.

    Only inputs with few file splits are shuffled. Larger inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def broadcast_or_skew_join(
    facts: DataFrame, lookup: Measured, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `lookup` to `facts` with a broadcast join if it is small, otherwise a skew join."""
    if lookup.is_small:
        return facts.join(F.broadcast(lookup.frame), list(on), how)
    if facts.isStreaming:
        return facts.join(lookup.frame, list(on), how)
    return skew_join(facts, [lookup.frame], on, how)


def broadcast_or_skew_join_many(
    facts: DataFrame, lookup: Measured, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `broadcast_or_skew_join` with a lookup table that may have many rows per join key.

    A broadcast join fans out fact rows in whichever task reads them, so the rows with high fan-out
    keys, and only those, are repartitioned evenly first.
    """
    if lookup.is_small:
        key_counts = lookup.frame.groupBy(*as_columns(on)).agg(
            F.count("*").alias("_entries")
        )
        high_fan_out_keys = F.broadcast(
            key_counts.filter(F.col("_entries") > FAN_OUT.get(facts.sparkSession))
        )
        if not high_fan_out_keys.isEmpty():
            hot_df, cold_df = (
                facts.join(high_fan_out_keys, list(on), join_type)
                for join_type in ("semi", "anti")
            )
            facts = cold_df.unionByName(hot_df.repartition(shuffle_partitions(facts)))
    return broadcast_or_skew_join(facts, lookup, on, how)


def skew_join(
    base: DataFrame, others: Sequence[DataFrame], on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join tables to `base` on the same join keys, salting hot keys.

    One pass over the key columns finds the keys that produce the most rows. Each hot key gets a
    grid of cells with one axis per table. A row is salted to one position on its own table's axis
    and replicated along the others, so every row combination is joined in exactly one cell,
    whichever side is skewed. All joins share one partitioning, so each table is shuffled once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    on = list(on)
    others = [other.filter(_key_is_not_null(on)) for other in others]
    splits = plan_hot_key_splits(
        [base, *others], on, how, _CELLS_PER_PARTITION * shuffle_partitions(base)
    )
    if splits is None:
        return reduce(lambda left, right: left.join(right, on, how), others, base)

    salted_keys = [*on, "_cell"]
    joined_df = _replicate_to_cells(base, splits, on, 0).repartition(
        shuffle_partitions(base), *as_columns(salted_keys)
    )
    for axis, other in enumerate(others, start=1):
        salted_df = (
            _replicate_to_cells(other, splits, on, axis)
            .drop("_strides")
            .withColumn("_met", F.lit(True))
        )
        # A table is only split on keys it contains, so an empty cell on a split axis does not mean
        # the key is unmatched.
        is_unsplit = _axis_length(axis) == 1
        joined_df = (
            joined_df.join(salted_df, salted_keys, how)
            .filter(F.col("_met") | is_unsplit)
            .drop("_met")
        )
    return joined_df.drop("_cell", "_strides")


def skew_cogroup(
    base: DataFrame, others: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Cogroup tables like a left `skew_join`, collecting matches from `others` into arrays.

    Each base row gets one array per other table (`_rows_1`, ...), whose Cartesian product gives its
    joined rows. Hot keys are split into cells to bound how many joined rows an output row covers.
    """
    on = list(on)
    tables = [base, *(other.filter(_key_is_not_null(on)) for other in others)]
    splits = plan_hot_key_splits(tables, on, "left", max_cells=2**30)
    tagged_dfs = []
    array_cols = [f"_rows_{axis}" for axis in range(len(tables))]
    group_keys = as_columns(on)
    for axis, table in enumerate(tables):
        payload = F.struct(
            *as_columns(name for name in table.columns if name not in on)
        )
        tag_cols = F.lit(axis).alias("_axis"), _row_hash(table).alias("_hash")
        tagged_dfs.append(
            table.select(*group_keys, *tag_cols, payload.alias(array_cols[axis]))
        )
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    if splits is not None:
        union_df = _replicate_to_cells(
            union_df, splits, on, F.col("_axis"), F.xxhash64("_axis", "_hash")
        )
        group_keys = [*group_keys, "_cell", "_strides"]
    # Map-side aggregation does not shrink lists, so shuffle first and build them across all tasks.
    repartitioned_df = union_df.repartition(shuffle_partitions(base), *group_keys)
    grouped_df = repartitioned_df.groupBy(*group_keys).agg(
        *(F.collect_list(name).alias(name) for name in array_cols)
    )
    for axis, name in enumerate(array_cols if splits is not None else ()):
        grouped_df = grouped_df.filter((F.size(name) > 0) | (_axis_length(axis) == 1))
    return grouped_df.select(*as_columns(on), F.inline(array_cols[0]), *array_cols[1:])


def _key_is_not_null(on: Sequence[str]) -> Column:
    return reduce(operator.and_, (as_column(name).isNotNull() for name in on))


def plan_hot_key_splits(
    tables: Sequence[DataFrame], on: list[str], how: str, max_cells: int
) -> DataFrame | None:
    """Return a broadcastable table of hot keys and their grid strides, or None if no key is hot.

    If there are too many hot keys to broadcast, most are a negligible share of a task. In that case
    only keys above the average load per cell are split, and there are fewer of those than cells.
    """
    rows_per_cell = HOT_KEY_ROWS.get(tables[0].sparkSession)
    key_cols = as_columns(on)
    keys_df = reduce(
        DataFrame.union,
        (
            table.select(*key_cols, F.lit(axis).alias("_axis"))
            for axis, table in enumerate(tables)
        ),
    )
    counts = [F.count_if(F.col("_axis") == axis) for axis in range(len(tables))]
    load = math.prod(F.greatest(count, F.lit(1)).cast("double") for count in counts)
    hot_keys = checkpoint_and_measure(
        keys_df.filter(_key_is_not_null(on) if how == "inner" else F.lit(True))
        .groupBy(*key_cols)
        .agg(F.array(*counts).alias("_counts"), load.alias("_load"))
        .filter(F.col("_load") > rows_per_cell),
        load=F.sum("_load"),
    )
    if not hot_keys.rows:
        return None
    total_cells = _CELLS_PER_PARTITION * shuffle_partitions(keys_df)
    min_load = 0 if hot_keys.is_small else hot_keys.figures["load"] / total_cells
    num_cells = F.least(F.col("_load") / rows_per_cell, F.lit(max_cells))
    return hot_keys.frame.filter(F.col("_load") > min_load).select(
        *(as_column(name).alias(f"_hot_{name}") for name in on),
        _grid_strides(F.col("_counts"), num_cells, len(tables)).alias("_strides"),
    )


def _grid_strides(counts: Column, num_cells: Column, num_axes: int) -> Column:
    """Return cumulative products of the axis lengths, repeatedly splitting the most loaded axis."""

    def split_most_loaded_axis(strides: Column, _: Column) -> Column:
        axis_loads = F.transform(
            counts, lambda count, axis: count / strides[axis + 1] * strides[axis]
        )
        split_index = F.array_position(axis_loads, F.array_max(axis_loads))
        return F.transform(
            strides, lambda stride, i: stride * F.when(i >= split_index, 2).otherwise(1)
        )

    split_steps = F.array_repeat(F.lit(0), F.ceil(F.log2(num_cells)).cast("int"))
    return F.aggregate(
        split_steps, F.array_repeat(F.lit(1), num_axes + 1), split_most_loaded_axis
    )


def _axis_length(axis: int | Column) -> Column:
    strides = F.col("_strides")
    return F.coalesce((strides[axis + 1] / strides[axis]).cast("int"), F.lit(1))


def _replicate_to_cells(
    df: DataFrame,
    splits: DataFrame,
    on: list[str],
    axis: int | Column,
    row_hash: Column | None = None,
) -> DataFrame:
    """Replicate each row to every grid cell it belongs to. Keys that are not hot use only cell 0.

    Hot-key rows are assigned round-robin along their axis, which spreads even duplicate rows. They
    are sorted first so that the assignment is deterministic across task retries.
    """
    join_condition = [
        as_column(name).eqNullSafe(as_column(f"_hot_{name}")) for name in on
    ]
    stride = F.col("_strides")[axis]
    length = _axis_length(axis)
    replica_id = F.col("_copy")
    num_replicas = F.coalesce(
        (F.element_at("_strides", -1) / length).cast("int"), F.lit(1)
    )
    position = F.pmod("_turn", length).cast("int")
    cell_id = replica_id % stride + stride * (
        position + length * (replica_id / stride).cast("int")
    )
    sort_keys = F.xxhash64(*as_columns(on)), (
        _row_hash(df) if row_hash is None else row_hash
    )
    return (
        df.join(F.broadcast(splits), join_condition, "left")
        .sortWithinPartitions(
            *(F.when(stride.isNotNull(), sort_key) for sort_key in sort_keys)
        )
        .withColumn(
            "_turn", F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
        )
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumn("_cell", F.when(stride.isNotNull(), cell_id).otherwise(0))
        .select(*as_columns(df.columns), "_strides", "_cell")
    )
