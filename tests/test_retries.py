"""Tests that results stay correct when a task fails midway and its retry reorders the rows."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tabwright.operators.ordering import add_surrogate_key
from tabwright.operators.profiling import ObservedCounts
from tabwright.plans.sizing import checkpoint_and_measure
from tabwright.plans.skew import skew_join
from tabwright.sources.csv_files import write_csv
from tests.support import LARGE_TABLE_CONFIG, assert_same_rows, configured, rows

NUM_ROWS = 3000


@pytest.fixture
def unreliable(spark):
    if "," not in spark.sparkContext.master:
        pytest.skip("a session that was already running allows no retries")

    def fail_first_attempt(batches):
        table = pa.Table.from_batches(list(batches))
        if TaskContext.get().attemptNumber() == 0:
            yield from table.slice(0, len(table) // 2).to_batches()
            raise OSError("a failure made up for the test")
        yield from table.sort_by([("v", "descending")]).to_batches()

    return (
        spark.range(0, NUM_ROWS, numPartitions=3)
        .toDF("v")
        .mapInArrow(fail_first_attempt, "v BIGINT")
    )


def test_surrogate_keys_are_consecutive_and_stable_across_reads(unreliable):
    keyed_df = add_surrogate_key(unreliable)
    ids, values = zip(*rows(keyed_df))
    assert sorted(ids) == list(range(1, NUM_ROWS + 1))
    assert sorted(values) == list(range(NUM_ROWS))
    assert_same_rows(keyed_df.repartition(2), zip(ids, values))


def test_row_counts_exclude_failed_attempts(unreliable, tmp_path):
    counts = ObservedCounts(unreliable)
    write_csv(counts.frame, str(tmp_path))
    assert (
        counts.report()["rows"] == checkpoint_and_measure(unreliable).rows == NUM_ROWS
    )


def test_salted_join_does_not_drop_or_duplicate_rows(spark, unreliable):
    facts = unreliable.withColumn("k", F.col("v") % 2)
    with configured(spark, LARGE_TABLE_CONFIG):
        joined = skew_join(facts, [spark.range(2).toDF("k")], ["k"])
        assert_same_rows(joined, [(v % 2, v) for v in range(NUM_ROWS)])
