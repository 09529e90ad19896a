"""Tests for joins, aggregations, sorting, ranking and surrogate keys."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwright.operators import aggregates, joins, ordering
from tests.support import (
    LARGE_TABLE_CONFIG,
    assert_same_rows,
    configured,
    frame,
    largest_partition_share,
    physical_plan,
    rows,
)


def test_many_to_many_join_multiplies_rows_and_counts(spark, either_plan):
    fact_rows = [("a", 1), ("a", 1), ("a", None), (None, 2), ("x", 3)]
    facts = frame(spark, "model STRING, who INT", *fact_rows)
    dim = frame(
        spark, "model STRING, id INT", ("a", 10), ("a", 11), (None, 12), ("b", 13)
    )
    links = joins.bridge_join(facts, dim, "model").drop("model")
    assert_same_rows(
        links, [(user_id, id_) for user_id in (1, 1, None) for id_ in (10, 11)]
    )
    assert rows(joins.join_group_count(facts, dim, "model", "who")) == [("a", 4, 1)]


def test_left_join_chain_keeps_all_base_rows_with_numeric_or_string_keys(spark):
    base = frame(spark, "k INT", 1, 2, None)
    first = frame(spark, "k INT, a STRING", (1, "p"), (1, "q"), (None, "r"))
    second = frame(spark, "k BIGINT, b STRING", (1, "x"), (2, "y"), (3, "z"))
    expected = [(1, "p", "x"), (1, "q", "x"), (2, None, "y"), (None, None, None)]
    assert_same_rows(joins.left_join_chain(base, [first, second], "k"), expected)
    string_key_df = second.withColumn("k", F.col("k").cast("string"))
    assert_same_rows(
        joins.left_join_cast_keys(base, [first, string_key_df], "k"), expected
    )


def test_left_join_chain_with_order_by_returns_same_rows_sorted(spark, either_plan):
    sizes = {
        1: (2, 30, 9),
        2: (1, 0, 40),
        3: (0, 5, 5),
        4: (25, 1, 0),
        None: (30, 2, 2),
    }
    sizes |= {key: (1, key % 3, key % 2) for key in range(5, 30)}
    rng, tables = random.Random(0), []
    for side in range(3):
        values = [
            (k, rng.choice([None, 1, 2, 3]))
            for k in sizes
            for _ in range(sizes[k][side])
        ]
        tables.append(frame(spark, f"k INT, v{side} INT", *values))
    ordered = rows(joins.left_join_chain(tables[0], tables[1:], "k", order_by="v0"))
    assert_same_rows(joins.left_join_chain(tables[0], tables[1:], "k"), ordered)
    assert ordered == sorted(ordered, key=lambda row: row[1] or math.inf)


def test_left_join_chain_spreads_hot_key_across_partitions(spark):
    base = spark.range(1000).selectExpr("id AS k", "id AS name")
    children = [
        spark.range(1500).selectExpr("if(id < 1000, id, 7) AS k", f"0 AS v{side}")
        for side in "ab"
    ]
    assert (
        largest_partition_share(joins.left_join_chain(base, children, "k", "name"))
        < 0.25
    )


def test_reference_rate_is_unweighted_and_kpi_rate_is_pooled(spark):
    flags = [
        ("a", "Yes"),
        ("a", "No"),
        ("a", "No"),
        ("a", "No"),
        (None, "Yes"),
        ("c", None),
    ]
    df = frame(spark, "g STRING, flag STRING", *flags)
    assert_same_rows(
        aggregates.rate_with_reference(df, ["g"], "flag", "Yes"),
        [("a", 4, 1, 0.25, 0.625), (None, 1, 1, 1.0, 0.625), ("c", 0, 0, None, 0.625)],
    )
    assert rows(aggregates.kpi_rate(df, "flag", "Yes")) == [(5, 2, 0.4)]
    assert_same_rows(
        aggregates.group_count(df, ["g"], "flag"), [("a", 4), (None, 1), ("c", 0)]
    )


def test_means_and_banded_counts_ignore_nan(spark):
    df = frame(
        spark,
        "g STRING, v DOUBLE",
        ("a", 1.0),
        ("a", 10.0),
        ("b", math.nan),
        (None, 4.0),
    )
    assert_same_rows(
        aggregates.group_mean(df, ["g"], "v"), [("a", 2, 5.5), ("b", 0, None)]
    )
    assert rows(aggregates.kpi_mean(df, "v")) == [(3, 5.0)]
    counts = aggregates.banded_counts(df, ["g"], "v", {"low": 0, "high": 10})
    assert_same_rows(counts, [("a", 1, 1), ("b", 0, 0), (None, 1, 0)])


def test_null_sorts_as_the_largest_value(spark):
    df = frame(spark, "v STRING", "b", None, "C", "a")
    assert rows(ordering.sort_rows(df, ["v"])) == [("C",), ("a",), ("b",), (None,)]
    case_insensitive = ordering.sort_rows(df, [F.lower("v")], descending=True)
    assert rows(case_insensitive) == [(None,), ("C",), ("b",), ("a",)]
    assert rows(ordering.head_rows(df, 2, ["v"])) == [(1, "C"), (2, "a")]
    assert rows(ordering.head_rows(df, 9, ["v"]))[2:] == [(3, "b"), (4, None)]


def test_sort_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=32).select(
        F.col("id") * (F.col("id") % 2)
    )
    with configured(spark, LARGE_TABLE_CONFIG):
        assert largest_partition_share(ordering.sort_rows(df, df.columns)) < 0.25


def test_weighted_range_partitioning_keeps_all_rows_and_balances_weight(spark):
    df = spark.range(4000).selectExpr(
        "nullif(id % 100, 99) AS k", "if(id % 100 = 0, 500, 1) AS w"
    )
    ordered = ordering.range_partition_by_weight(df, "k", F.col("w"))
    assert rows(ordered) == rows(df.orderBy(F.asc_nulls_last("k")))
    assert (
        largest_partition_share(ordered.select(F.explode(F.sequence(F.lit(1), "w"))))
        < 0.2
    )
    assert rows(ordering.range_partition_by_weight(df.limit(0), "k", F.col("w"))) == []


def test_surrogate_keys_are_consecutive_and_follow_sort_order(spark, either_plan):
    values = [*range(-500, 500), None]
    df = frame(spark, "v INT", *random.Random(0).sample(values, len(values)))
    ordered = ordering.add_surrogate_key(df, ["v"], start=11)
    assert sorted(rows(ordered)) == list(enumerate(values, start=11))
    assert "Window" not in physical_plan(ordered)
    unordered = rows(ordering.add_surrogate_key(df.repartition(5)))
    assert sorted(id_ for id_, _ in unordered) == list(range(1, len(values) + 1))
    assert rows(ordering.add_surrogate_key(df.limit(0))) == []


def test_reserved_ids_are_consecutive_within_each_sequence(spark, either_plan):
    requests = (
        spark.range(300)
        .repartition(5)
        .selectExpr("string(id % 2) AS s", "id % 7 + 1 AS n")
    )
    starts = {"0": 1, "1": 2**40}
    ids = {"0": [], "1": []}
    for first_id, sequence, size in rows(
        ordering.reserve_ids(requests, "s", "n", starts)
    ):
        ids[sequence] += range(first_id, first_id + size)
    for sequence, start in starts.items():
        assert sorted(ids[sequence]) == list(range(start, start + len(ids[sequence])))
    assert sum(map(len, ids.values())) == sum(n % 7 + 1 for n in range(300))


def test_rank_rows_matches_global_window_rank(spark, either_plan):
    rng = random.Random(0)
    df = frame(
        spark, "v INT", *(rng.choice([None, 7, rng.randrange(99)]) for _ in range(300))
    )
    desc_window = Window.orderBy(F.desc_nulls_last("v"))
    asc_window = Window.orderBy(F.asc_nulls_last("v"))
    ranked = ordering.rank_rows(df, "v", descending=True)
    assert_same_rows(ranked, rows(df.withColumn("place", F.rank().over(desc_window))))
    dense = ordering.rank_rows(df, "v", dense=True)
    assert_same_rows(
        dense, rows(df.withColumn("place", F.dense_rank().over(asc_window)))
    )
