"""Tests for feature scaling, categorical encoding, polynomial features and dataset splits."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tabwright.models import encoding, polynomials, scaling, splits
from tabwright.models.metrics import regression_metrics
from tests.support import assert_same_rows, frame, rows


def test_zscore_and_standard_scale_differ_in_ddof_and_on_constant_columns(spark):
    df = frame(spark, "v DOUBLE, flat INT", (1.0, 7), (3.0, 7), (math.inf, None))
    sqrt_half = math.sqrt(0.5)
    assert_same_rows(
        scaling.zscore(df, df.columns),
        [(-sqrt_half, None), (sqrt_half, None), (None, None)],
    )
    assert rows(scaling.standard_scale(df, df.columns)) == [
        (-1.0, 0.0),
        (1.0, 0.0),
        (None, None),
    ]


def test_unseen_category_gets_null_code_and_all_zero_one_hot_vector(spark, either_plan):
    dictionary = encoding.label_encode(
        frame(spark, "v STRING", "b", "a", "b", None, "B"), "v"
    )
    df = frame(spark, "v STRING, x INT", ("a", 5), ("new", 6), (None, 7))
    encoded_df = encoding.lookup_codes(df, "v", dictionary)
    encoded_df = encoded_df.withColumn("hot", encoding.one_hot("code", 3))
    assert_same_rows(
        encoding.assemble_features(encoded_df, ["hot", "x"]).select("code", "features"),
        [
            (1, [0.0, 1.0, 0.0, 5.0]),
            (None, [0.0, 0.0, 0.0, 6.0]),
            (None, [0.0, 0.0, 0.0, 7.0]),
        ],
    )


def test_dummy_encoding_drops_first_level_and_encodes_null_as_zeros(spark):
    values = [(1, "a", "x"), (2, "b.c", "x"), (3, None, "x")]
    df = frame(spark, "id INT, v STRING, one STRING", *values)
    wide_df = encoding.dummy_columns(df, ["v", "one"])
    assert (wide_df.columns, rows(wide_df)) == (
        ["id", "v_b.c"],
        [(1, 0), (2, 1), (3, 0)],
    )
    long_df = encoding.dummy_rows(df, ["v", "one"], ["id"])
    assert_same_rows(long_df, [(1, "v_b.c", 0), (2, "v_b.c", 1), (3, "v_b.c", 0)])
    assert rows(encoding.dummy_rows(df, ["one"], ["id"])) == []
    assert encoding.dummy_columns(df, ["v"], drop_first=False).columns[2:] == [
        "v_a",
        "v_b.c",
    ]


def test_polynomial_features(spark):
    expanded_df = polynomials.polynomial_features(
        frame(spark, "a INT, b INT", (2, 3)), ["a", "b"], 2
    )
    expected = {"intercept": 1, "a": 2, "b": 3, "a*a": 4, "a*b": 6, "b*b": 9}
    assert expanded_df.first().asDict() == expected


@pytest.mark.parametrize("degree", [1, 2, 3])
def test_sparse_terms_match_nonzero_terms_of_dense_expansion(spark, degree):
    vectors = {1: [0, 1, 0, 0, 3], None: [0, 0, 0, 0, 3], 3: [0, 0, 0, 1, 0]}
    df = frame(
        spark, "code INT, x INT", *((code, dense[4]) for code, dense in vectors.items())
    )
    entries = [(F.col("code"), F.lit(1)), (F.lit(4), F.col("x"))]
    expected = [
        (code, index, float(math.prod(factors)))
        for code, dense in vectors.items()
        for index, factors in enumerate(polynomials.monomials(dense, degree))
        if math.prod(factors)
    ]
    terms_df = polynomials.sparse_polynomial_terms(df, entries, 5, degree)
    assert_same_rows(terms_df.drop("x"), expected)


@pytest.mark.parametrize(
    ("boundary", "expected"),
    [
        ("drop", ["train", "test"]),
        ("test", ["train", "test", "test"]),
        ("train", ["train", "train", "test"]),
    ],
)
def test_temporal_split(spark, boundary, expected):
    timestamps = [datetime(2025, 1, day, 23, 59) for day in (22, 23, 24)]
    df = frame(spark, "t TIMESTAMP_NTZ", *timestamps, None)
    split_df = splits.temporal_split(df, "t", date(2025, 1, 23), boundary)
    assert [row["split"] for row in split_df.collect()] == expected


def test_random_split_depends_on_key_and_seed_only(spark):
    keys_df = spark.range(20_000)
    split_by_id = dict(rows(splits.random_split(keys_df, ["id"])))
    assert list(split_by_id.values()).count("validation") == pytest.approx(
        6000, abs=325
    )
    assert (
        dict(rows(splits.random_split(keys_df.repartition(3), ["id"]))) == split_by_id
    )
    assert dict(rows(splits.random_split(keys_df, ["id"], seed=1))) != split_by_id


def test_regression_metrics(spark):
    df = frame(
        spark,
        "y DOUBLE, p DOUBLE",
        (0.0, 1.0),
        (0.0, 7.0),
        (None, 1.0),
        (1.0, math.nan),
    )
    assert rows(regression_metrics(df, "y", "p")) == [(2, 25.0, 5.0)]
