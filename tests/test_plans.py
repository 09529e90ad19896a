"""Tests for size checks, the checkpoint directory and skew joins."""

import random
import threading
from functools import reduce
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tabwright.errors import ConfigurationError, ResultTooLargeError
from tabwright.plans.concurrency import run_concurrently
from tabwright.plans.sizing import collect_bounded, checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join, skew_join, plan_hot_key_splits
from tabwright.plans.workspace import new_work_dir, get_checkpoint_dir
from tabwright.settings import HOT_KEY_ROWS, SMALL_TABLE_BYTES
from tests.support import (
    LARGE_TABLE_CONFIG,
    assert_same_rows,
    configured,
    frame,
    largest_partition_share,
    physical_plan,
    rows,
)


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_work_dir(spark, "job")
    second_dir = new_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_broadcasts_only_tables_below_size_threshold(spark):
    fact_df = frame(spark, "k INT", 1, 2)
    conf = {SMALL_TABLE_BYTES.key: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, conf):
        for text, is_small in (("short", True), ("long" * 500, False)):
            lookup = checkpoint_and_measure(
                frame(spark, "k INT, text STRING", (1, text))
            )
            joined_df = broadcast_or_skew_join(fact_df, lookup, ["k"], "left")
            assert (lookup.rows, lookup.is_small) == (1, is_small)
            assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_small
            assert_same_rows(joined_df, [(1, text), (2, None)])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "ids", max_rows=3)) == 3
    with pytest.raises(ResultTooLargeError, match="more than 3 ids"):
        collect_bounded(spark.range(4), "ids", max_rows=3)


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join_with_skew_on_any_side(spark, either_plan, how):
    rng = random.Random(3)
    row_counts = {
        1: (90, 2, 1),
        2: (1, 80, 0),
        3: (9, 8, 7),
        4: (0, 50, 3),
        5: (70, 0, 0),
    }
    row_counts[None] = (60, 5, 5)
    row_counts |= {
        key: tuple(rng.randrange(3) for _ in range(3)) for key in range(6, 30)
    }
    base_df, *other_dfs = (
        frame(
            spark,
            f"k INT, v{side} INT",
            *(
                (key, rng.randrange(4))
                for key in row_counts
                for _ in range(row_counts[key][side])
            ),
        )
        for side in range(3)
    )
    expected_df = reduce(
        lambda left, right: left.join(right, "k", how), other_dfs, base_df
    )
    assert_same_rows(skew_join(base_df, other_dfs, ["k"], how), rows(expected_df))


@pytest.mark.parametrize("partitions", [1, 32])
@pytest.mark.parametrize("hot_key", [0, None])
def test_skew_join_spreads_hot_key_across_partitions(spark, hot_key, partitions):
    join_key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(0, 60_000, numPartitions=partitions).select(
        join_key.alias("k")
    )
    with configured(spark, LARGE_TABLE_CONFIG | {HOT_KEY_ROWS.key: "500"}):
        joined_df = skew_join(skewed_df, [spark.range(60_000).toDF("k")], ["k"], "left")
        assert joined_df.count() == 60_000
        assert largest_partition_share(joined_df) < 0.25


def test_thousands_of_hot_keys_are_all_split(spark):
    keys_df = spark.range(100_000).select(
        F.least(F.expr("id DIV 30"), F.lit(2500)).alias("k")
    )
    with configured(spark, {HOT_KEY_ROWS.key: "20"}):
        assert (
            plan_hot_key_splits([keys_df], ["k"], "inner", 32)
            .filter("_strides[1] > 1")
            .count()
            == 2501
        )
    with configured(spark, LARGE_TABLE_CONFIG):
        assert rows(plan_hot_key_splits([keys_df], ["k"], "inner", 32)) == [
            (2500, [1, 32])
        ]


def test_metrics_are_recomputed_when_observation_event_is_dropped(spark, monkeypatch):
    test_finished = threading.Event()
    monkeypatch.setattr("tabwright.plans.sizing.OBSERVATION_SECONDS", 0.1)
    monkeypatch.setattr(
        Observation, "get", property(lambda _: test_finished.wait() and {})
    )
    assert checkpoint_and_measure(spark.range(7), top=F.max("id")).figures == {"top": 6}
    test_finished.set()
