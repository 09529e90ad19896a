"""Skew-aware joins between an entity table, its child tables and a dimension table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column
from tabwright.operators.filters import drop_nulls
from tabwright.operators.ordering import range_partition_by_weight
from tabwright.plans.sizing import Measured, checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join_many, skew_join, skew_cogroup


def bridge_join(
    facts: DataFrame, dim: DataFrame | Measured, on: str, how: str = "inner"
) -> DataFrame:
    """Join `facts` to `dim` on a key that need not be unique in `dim`: one row per matching pair.

    The dimension's size is measured first. A small dimension is broadcast, in which case only
    fact rows with a high fan-out are shuffled.
    """
    return broadcast_or_skew_join_many(
        facts,
        dim if isinstance(dim, Measured) else checkpoint_and_measure(dim),
        [on],
        how,
    )


def left_join_chain(
    base: DataFrame, children: Sequence[DataFrame], on: str, order_by: str | None = None
) -> DataFrame:
    """Left-join child tables on one key, returning a row per entity and combination of child rows.

    An entity with no match in a child table is kept, with nulls for that table. `order_by` sorts
    by a column of `base`, nulls last. In that case, entities are sorted with their child rows
    still nested in arrays and range-partitioned by output row count, so the exploded rows are
    built once and never shuffled.
    """
    if order_by is None:
        return skew_join(base, children, [on], "left")
    cogrouped_df = skew_cogroup(base, children, [on])
    array_cols = cogrouped_df.columns[len(base.columns) :]
    fan_out = math.prod(
        (F.greatest(F.size(name), F.lit(1)) for name in array_cols), start=F.lit(1.0)
    )
    result_df = range_partition_by_weight(cogrouped_df, order_by, fan_out)
    for name in array_cols:
        result_df = result_df.select("*", F.inline_outer(name))
    return result_df.drop(*array_cols)


def left_join_cast_keys(
    base: DataFrame, children: Sequence[DataFrame], on: str, order_by: str | None = None
) -> DataFrame:
    """Run `left_join_chain` with the join key cast to string, for tables whose key types differ."""
    string_key = as_column(on).cast("string")
    keyed_children = [
        child.withColumn("_key_text", string_key).drop(on) for child in children
    ]
    joined_df = left_join_chain(
        base.withColumn("_key_text", string_key), keyed_children, "_key_text", order_by
    )
    return joined_df.drop("_key_text")


def join_group_count(
    facts: DataFrame, dim: DataFrame, on: str, count_col: str
) -> DataFrame:
    """Count the rows `bridge_join` would produce per key, without materializing them.

    `n_pairs` counts the joined rows with a non-null `count_col`, and `n_distinct` counts that
    column's distinct values. Unmatched keys are omitted.
    """
    fact_counts = (
        drop_nulls(facts, [on])
        .groupBy(as_column(on))
        .agg(
            F.count(as_column(count_col)).alias("_facts"),
            F.count_distinct(as_column(count_col)).alias("n_distinct"),
        )
    )
    dim_counts = dim.groupBy(as_column(on)).agg(F.count("*").alias("_entries"))
    return fact_counts.join(dim_counts, on).select(
        as_column(on),
        (F.col("_facts") * F.col("_entries")).alias("n_pairs"),
        "n_distinct",
    )
