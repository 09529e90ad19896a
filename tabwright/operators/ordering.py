"""Sorting, ranking and row numbering without shuffling a table into a single window partition."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column, as_columns
from tabwright.plans.sizing import (
    Measured,
    ObservedMetrics,
    create_local_df,
    checkpoint_and_measure,
)
from tabwright.plans.skew import broadcast_or_skew_join, salt, shuffle_partitions
from tabwright.plans.workspace import checkpoint, stage_as_parquet

# Number of low bits in which `monotonically_increasing_id` stores a row's index in its partition.
_POSITION_BITS = 33

# This many key-only copies per row keeps a partition at most 25% over its target weight,
# ignoring sampling error.
_KEYS_PER_ROW = 4


def sort_rows(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    descending: bool | Sequence[bool] = False,
) -> DataFrame:
    """Sort by columns or expressions, treating null as the largest value, as most databases do.

    Ties are broken by a salt, so a skewed key is spread across several range partitions.
    """
    directions = (
        [descending] * len(keys) if isinstance(descending, bool) else descending
    )
    sort_exprs = [
        (
            as_column(key).desc_nulls_first()
            if is_descending
            else as_column(key).asc_nulls_last()
        )
        for key, is_descending in zip(keys, directions, strict=True)
    ]
    return df.withColumn("_salt", salt(df)).orderBy(*sort_exprs, "_salt").drop("_salt")


def range_partition_by_weight(
    df: DataFrame, key: ColumnOrName, weight: Column
) -> DataFrame:
    """Sort by `key`, nulls last, into range partitions of roughly equal total `weight`.

    Weights must be positive. Spark picks range boundaries by sampling rows, so each row is shuffled
    with key-only copies in proportion to its weight. On average this adds only a few per row.
    """
    weighted_df = df.select(
        as_column(key).alias("key"),
        F.monotonically_increasing_id().alias("tie"),
        weight.alias("weight"),
        F.struct(*as_columns(df.columns)).alias("row"),
    )
    observed = ObservedMetrics(
        weighted_df, unit=F.greatest(F.min("weight"), F.avg("weight") / _KEYS_PER_ROW)
    )
    checkpointed_df = checkpoint(observed.frame)
    num_copies = F.ceil(F.col("weight") / (observed.figures()["unit"] or 1)).cast("int")
    sort_exprs = [F.asc_nulls_last("key"), "tie"]
    return (
        checkpointed_df.withColumn("copy", F.explode(F.sequence(F.lit(1), num_copies)))
        .select("key", "tie", F.when(F.col("copy") == 1, F.col("row")).alias("row"))
        .repartitionByRange(shuffle_partitions(df), *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        # A plain filter would be pushed down and drop the key-only copies before they are sampled.
        .select(F.inline(F.when(F.isnotnull("row"), F.array("row"))))
    )


def head_rows(
    df: DataFrame, n: int, order_by: Sequence[str], name: str = "place"
) -> DataFrame:
    """Return the first `n` rows by `order_by`, nulls last, with a 1-based row number.

    The leading sort key is scanned on its own first. Filtering on its n-th value then lets the
    scan of the remaining columns skip nearly every block.
    """
    sort_exprs = [as_column(key).asc_nulls_last() for key in order_by]
    leading_key = as_column(order_by[0])
    top_keys = df.select(leading_key).orderBy(sort_exprs[0]).take(n)
    if top_keys and top_keys[-1][0] is not None:
        df = df.filter(leading_key <= top_keys[-1][0])
    nulls_last_keys = (
        F.struct(F.isnull(as_column(key)), as_column(key)) for key in order_by
    )
    sortable_row = F.struct(
        *nulls_last_keys, F.struct(*as_columns(df.columns)).alias("row")
    )
    return (
        df.orderBy(*sort_exprs)
        .limit(n)
        .select(F.posexplode(F.sort_array(F.collect_list(sortable_row))))
        .select((F.col("pos") + 1).alias(name), "col.row.*")
    )


def add_surrogate_key(
    df: DataFrame,
    order_by: Sequence[ColumnOrName] = (),
    *,
    name: str = "id",
    start: int = 1,
) -> DataFrame:
    """Prepend consecutive BIGINT ids from `start`, ascending by `order_by` with nulls last.

    Without `order_by`, ids are assigned in arbitrary order and rows are not shuffled. Rows are
    staged with their index in their partition, so ids are stable across task retries. Only one
    count per partition is collected, to convert those indices into ids.
    """
    sorted_df = sort_rows(df, order_by) if order_by else df
    staged_df = stage_as_parquet(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "numbered"
    )
    staged_df = staged_df.withColumn("_block", F.shiftright("_place", _POSITION_BITS))
    partition_sizes = dict(sorted(staged_df.groupBy("_block").count().collect()))
    offsets_df = create_local_df(
        df.sparkSession,
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=start)),
        "_block BIGINT, _first_id BIGINT",
    )
    surrogate_key = F.col("_first_id") + F.col("_place") % (1 << _POSITION_BITS)
    return staged_df.join(F.broadcast(offsets_df), "_block").select(
        surrogate_key.alias(name), *as_columns(df.columns)
    )


def reserve_ids(
    df: DataFrame, by: str, size: str, starts: Mapping[str, int]
) -> DataFrame:
    """Reserve `size` consecutive ids per row from `first_id`, with no gaps in each `by` sequence.

    `starts` maps each sequence to its first id. All sequences share one staging write, and a row
    can reserve its ids before it is exploded. Each partition is sorted into runs with the same
    sequence and size, so only one total per run is shuffled.
    """
    sorted_df = df.sortWithinPartitions(by, size).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    staged_df = stage_as_parquet(sorted_df, "reserved").withColumn(
        "_task", F.shiftright("_place", _POSITION_BITS)
    )
    run_keys = [by, size, "_task"]
    totals_df = staged_df.groupBy(run_keys).agg(
        F.min("_place").alias("_first"), F.sum(size).alias("_ids")
    )
    run_offsets = add_running_offset(
        totals_df, run_keys, "_taken", by=[by], weight="_ids", start=0
    )
    start = F.create_map(*(F.lit(item) for entry in starts.items() for item in entry))[
        F.col(by)
    ]
    first_id = (
        start + F.col("_taken") + (F.col("_place") - F.col("_first")) * F.col(size)
    )
    return broadcast_or_skew_join(staged_df, run_offsets, run_keys).select(
        first_id.alias("first_id"), *as_columns(df.columns)
    )


def add_running_offset(
    summary: DataFrame | Measured,
    order_by: Sequence[ColumnOrName],
    name: str,
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
    start: int = 1,
) -> Measured:
    """Add a column to an aggregated table with `start` plus the total weight of preceding rows.

    Without a `weight` column each row has weight 1, which gives row numbers within each `by` group.
    A small table uses a single window. A large one is range-partitioned, summed within each
    partition, and offset by the totals of the preceding partitions.
    """
    sort_exprs = [as_column(key) for key in order_by]
    row_weight = F.lit(1) if weight is None else as_column(weight)
    local_offset = start + _exclusive_prefix_sum(
        row_weight, [*by, "_block"], sort_exprs
    )
    measured = (
        summary if isinstance(summary, Measured) else checkpoint_and_measure(summary)
    )
    if measured.is_small:
        small_df = measured.frame.withColumn("_block", F.spark_partition_id())
        return replace(
            measured, frame=small_df.withColumn(name, local_offset).drop("_block")
        )

    num_partitions = shuffle_partitions(measured.frame)
    partitioned_df = measured.frame.repartitionByRange(
        num_partitions, *as_columns(by), *sort_exprs
    )
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("_block", F.spark_partition_id())
    )
    totals_df = checkpointed_df.groupBy(*as_columns(by), "_block").agg(
        F.sum(row_weight).alias("_total")
    )
    partition_offset = _exclusive_prefix_sum(F.col("_total"), by, ["_block"]).alias(
        "_before"
    )
    return checkpoint_and_measure(
        broadcast_or_skew_join(
            checkpointed_df,
            checkpoint_and_measure(
                totals_df.select(*as_columns(by), "_block", partition_offset)
            ),
            [*by, "_block"],
        )
        .repartitionById(num_partitions, "_block")
        .withColumn(name, F.col("_before") + local_offset)
        .select(*as_columns([*measured.frame.columns, name]))
    )


def _exclusive_prefix_sum(
    value: Column, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    window = Window.partitionBy(*as_columns(by)).orderBy(*order_by)
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def rank_rows(
    df: DataFrame,
    key: ColumnOrName,
    name: str = "place",
    *,
    descending: bool = False,
    dense: bool = False,
) -> DataFrame:
    """Append each row's 1-based BIGINT rank by `key`, with ties sharing a rank and nulls last.

    Only the distinct keys are ranked, and the ranks are then joined back. `df` is read twice.
    """
    keyed_df = df.withColumn("_key", F.struct(as_column(key).alias("value")))
    value = F.col("_key.value")
    ranks = add_running_offset(
        keyed_df.groupBy("_key").agg(F.count("*").alias("_ties")),
        [value.desc_nulls_last() if descending else value.asc_nulls_last()],
        name,
        weight=None if dense else "_ties",
    )
    return broadcast_or_skew_join(keyed_df, ranks, ["_key"]).select(
        *as_columns(df.columns), as_column(name)
    )
