"""Tests for quantiles, distributions, correlations, hypothesis tests and trend fits.

Results are compared with NumPy and known reference values.
"""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.operators import contingency, distributions, tails
from tabwright.operators.correlation import correlation_matrix, correlation_with
from tabwright.operators.density import kernel_density, violin_density
from tabwright.operators.fit_line import prediction_fit
from tabwright.operators.lowess import residual_lowess
from tabwright.operators.quantiles import quantiles
from tabwright.settings import QUANTILE_SORT_ROWS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    configured,
    frame,
    largest_partition_share,
    physical_plan,
    rows,
)

VALUES = [1.0, 2.0, 2.0, 3.0, 3.0, 4.0, 5.0, 100.0, None, math.nan, -math.inf]
PROBABILITIES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1.0}


def assert_exact_quantiles(spark, groups):
    df = frame(
        spark, "g STRING, value DOUBLE", *((g, v) for g in groups for v in groups[g])
    )
    actual = quantiles(df, ["g"], PROBABILITIES).select("g", *PROBABILITIES)
    expected = [
        (g, *np.quantile(groups[g], list(PROBABILITIES.values()))) for g in groups
    ]
    assert_same_rows(actual, expected, tolerance=1e-12)
    assert "percentile" not in physical_plan(actual)


def test_quantiles_are_exact_on_edge_case_distributions(spark, either_plan):
    rng = np.random.default_rng(0)
    groups = {
        "heavy tail": [*rng.lognormal(0, 4, 2000), 1e300],
        "hot value": [*[5.0] * 700, *rng.normal(5, 1e-6, 1400)],
        "widest range": [-1.7e308, 1.7e308, *rng.normal(size=200)],
        "constant": [3.0] * 50,
        "single": [1.5],
    }
    assert_exact_quantiles(spark, groups)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(-1e9, 1e9), min_size=1, max_size=40),
        min_size=10,
        max_size=20,
    )
)
def test_quantiles_match_numpy_for_arbitrary_values(spark, groups):
    with configured(spark, {QUANTILE_SORT_ROWS.key: "8"}):
        assert_exact_quantiles(
            spark, {str(i): values for i, values in enumerate(groups)}
        )


def test_describe_and_box_stats(spark):
    df = frame(spark, "v DOUBLE, empty DOUBLE", *((value, None) for value in VALUES))
    assert_same_rows(
        distributions.describe(df),
        [
            ("v", 8, 15.0, 34.367759, 1.0, 2.0, 3.0, 4.25, 100.0),
            ("empty", 0, *[None] * 7),
        ],
        tolerance=1e-7,
    )
    assert rows(distributions.box_stats(df, ["v"])) == [
        ("v", 8, 2.0, 3.0, 4.25, 1.0, 5.0, 0, 1)
    ]


def test_summaries_support_dots_in_column_names(spark, either_plan):
    df = frame(
        spark, "`stay.days` INT, `ward.name` STRING", *((day, "a") for day in range(41))
    )
    for summarize in (distributions.describe, distributions.box_stats, violin_density):
        summary = summarize(df, ["stay.days"], ["ward.name"]).first().asDict()
        assert (summary["ward.name"], summary["median"]) == ("a", 20.0)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = frame(spark, "id INT, v INT", *enumerate([-2, 2, 3, 4, 7]))
    assert rows(distributions.list_outliers(df, ["v"], ["id"])) == [
        ("v", 0, -2, "low", -1, 7)
    ]


def test_histograms(spark):
    varying = frame(spark, "v DOUBLE", *VALUES)
    constant = frame(spark, "v DOUBLE", 2.0, 2.0)
    expected = [(0, 1.0, 34.0, 7), (1, 34.0, 67.0, 0), (2, 67.0, 100.0, 1)]
    assert_same_rows(distributions.histogram(varying, "v", 3), expected)
    widened = distributions.histogram_auto(constant, "v", density=True)
    assert rows(widened) == [(0, 1.5, 2.5, 2, 1.0)]
    assert rows(distributions.histogram(constant.limit(0), "v", 3, density=True)) == []
    assert rows(distributions.histogram_auto(constant.limit(0), "v")) == []


def test_auto_binning_falls_back_to_sturges_when_iqr_is_zero(spark):
    df = frame(spark, "v DOUBLE", *[0.0] * 15, 5.0)
    assert sorted(rows(distributions.histogram_auto(df, "v"))) == [
        (i, float(i), i + 1.0, count) for i, count in enumerate([15, 0, 0, 0, 1])
    ]


def test_scatter_grid_uses_bin_zero_for_constant_axis(spark):
    df = frame(spark, "x INT, y INT", (0, 5), (10, 5), (10, 5), (None, 9))
    assert_same_rows(
        distributions.scatter_grid(df, "x", "y", 4), [(0, 0, 1), (3, 0, 2)]
    )


@pytest.mark.parametrize(("approximate", "allowed"), [(False, 1e-10), (True, 1e-3)])
def test_kernel_density_matches_brute_force(spark, either_plan, approximate, allowed):
    values = np.append(np.random.default_rng(0).gamma(2, size=3000), [90.0] * 5)
    df = frame(spark, "v DOUBLE, flat DOUBLE", *((value, 1.0) for value in values))
    curve = kernel_density(df, ["v", "flat"], approximate=approximate).toPandas()
    expected = brute_force.kernel_density(values, curve["x"].to_numpy())
    assert sorted(curve["point"]) == list(range(200))
    assert np.abs(curve["density"] - expected).max() < allowed * expected.max()


def test_correlations_use_pairwise_complete_rows_and_are_stable_with_large_offsets(
    spark,
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, 99, (400, 3)).astype(float), columns=["a", "b", "c"]
    )
    pdf["b"] += pdf["a"]
    pdf["step"] = np.where(pdf.index < 150, 0.1, 0.7)
    pdf["constant"], pdf["empty"] = 0.1, np.nan
    pdf.loc[:149, "c"] = np.nan
    expected = pdf.corr()
    pdf["a"] += 1e12
    df = spark.createDataFrame(pdf.sample(frac=1, random_state=0)).repartition(3)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        matrix = {(a, b): r for a, b, _, r in correlation_matrix(df).collect()}
    with_c = {(name, "c"): r for name, _, r in correlation_with(df, "c").collect()}
    assert len(matrix) == 36 and len(with_c) == 6
    for (a, b), r in [*matrix.items(), *with_c.items()]:
        expected_r = expected.loc[a, b]
        assert (
            r is None
            if math.isnan(expected_r)
            else r == pytest.approx(expected_r, abs=1e-5)
        )


def make_df_from_counts(spark, counts):
    cells = [
        (f"r{i}", f"c{j}", n) for i, row in enumerate(counts) for j, n in enumerate(row)
    ]
    pairs = [(a, b) for a, b, n in cells for _ in range(n)]
    return frame(spark, "a STRING, b STRING", *pairs, (None, "c0"), ("r9", None))


@pytest.mark.parametrize(
    ("counts", "correction", "expected"),
    [
        ([[10, 20], [30, 40]], True, (100, 0.446429, 1, 0.504036, False)),
        ([[10, 20], [30, 40]], False, (100, 0.793651, 1, 0.372998, False)),
        ([[10, 10], [10, 11]], True, (41, 0.0, 1, 1.0, False)),
        ([[6, 0], [0, 6]], True, (12, 8.333333, 1, 0.00389242, True)),
        ([[5, 0, 5], [0, 10, 0]], True, (20, 20.0, 2, math.exp(-10), True)),
        ([[5, 7]], True, (12, 0.0, 0, 1.0, False)),
        ([], True, (0, 0.0, 0, 1.0, False)),
    ],
)
def test_chi_square(spark, counts, correction, expected):
    result = contingency.chi_square_screen(
        make_df_from_counts(spark, counts), ["a"], "b", correction
    )
    assert_same_rows(result, [("a", *expected)], tolerance=1e-5)


def test_crosstab_zero_fills_missing_pairs_and_separates_margins_from_level_named_all(
    spark, either_plan
):
    df = frame(
        spark, "a STRING, b STRING", ("All", "x"), ("p", "y"), ("p", "y"), (None, "z")
    )
    assert_same_rows(contingency.crosstab(df, "a", "b"), [("All", 1, 0), ("p", 0, 2)])
    cells = [("All", "x", 1), ("All", "y", 0), ("p", "x", 0), ("p", "y", 2)]
    assert_same_rows(
        contingency.crosstab_margins(df, "a", "b"),
        [
            *(("cell", *cell) for cell in cells),
            ("row_total", "All", "All", 1),
            ("row_total", "p", "All", 2),
            ("column_total", "All", "x", 1),
            ("column_total", "All", "y", 2),
            ("grand_total", "All", "All", 3),
        ],
    )


@pytest.mark.parametrize("dof", [1, 2, 3, 4, 7, 30, 1999, 200_000, 200_001, 10**7])
def test_student_t_p_value_matches_numerical_integration(dof):
    for t in (0.0, 0.3, -1.96, 4.0):
        expected = brute_force.student_t_two_sided_p_value(t, dof)
        assert tails.student_two_sided(t, dof) == pytest.approx(expected, abs=2e-8)
    assert tails.student_two_sided(
        tails.student_critical(0.95, dof), dof
    ) == pytest.approx(0.05)


@pytest.mark.parametrize(
    ("critical", "dof"),
    [
        (3.841459, 1),
        (5.991465, 2),
        (11.070498, 5),
        (124.342113, 100),
        (1002327.31, 10**6),
    ],
)
def test_chi_square_tail_at_five_percent_critical_values(critical, dof):
    assert tails.chi_square_tail(critical, dof) == pytest.approx(0.05, abs=1e-6)


@pytest.mark.parametrize("dof", [1, 2, 9, 10**3, 10**6, 10**9, 10**12])
def test_f_tail_matches_closed_form_for_two_numerator_dof(dof):
    for f in (0.0, 1e-4, 0.9, 3.0, 300.0):
        expected = math.exp(-dof / 2 * math.log1p(2 * f / dof))
        assert tails.f_tail(f, 2, dof) == pytest.approx(expected, rel=1e-12, abs=0)


def test_tail_probabilities_stay_precise_for_extreme_statistics_and_large_dof():
    assert tails.chi_square_tail(1200.0, 2) == pytest.approx(
        math.exp(-600), rel=1e-12, abs=0
    )
    assert tails.student_two_sided(math.inf, 5) == 0.0
    dof, t = 10**9, 2.0
    first_order = math.exp(-t * t / 2) / math.sqrt(math.tau) * (t**3 + t) / (2 * dof)
    expected = math.erfc(t / math.sqrt(2)) + first_order
    assert tails.student_two_sided(t, dof) == pytest.approx(expected, rel=1e-12)
    tail_at_mean = 0.5 - 1 / (3 * math.sqrt(math.pi * dof))
    assert tails.chi_square_tail(dof, dof) == pytest.approx(tail_at_mean, rel=1e-12)


def test_crosstab_counts_every_level(spark):
    df = frame(
        spark, "a STRING, b STRING", ("F", "Yes"), ("F", "yes"), ("M", "Unknown")
    )
    assert_same_rows(
        contingency.crosstab(df, "a", "b"), [("F", 0, 1, 1), ("M", 1, 0, 0)]
    )
    cells = rows(contingency.crosstab(df, "a", "b", wide=False))
    assert (len(cells), sum(n for *_, n in cells)) == (6, 3)


def test_large_contingency_table_is_spread_across_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "string(id % 1500) AS a", "string(id % 1499) AS b"
    )
    assert (
        largest_partition_share(contingency.chi_square_test(df, "a", "b").select("a"))
        < 0.25
    )


def test_kernel_density_includes_distant_kernels_when_bandwidth_is_tiny(spark):
    values = np.append(np.zeros(200), 1.0) * 1e-40
    curve = (
        kernel_density(frame(spark, "v DOUBLE", *values), ["v"])
        .orderBy("point")
        .toPandas()
    )
    exact = brute_force.kernel_density(values, curve["x"].to_numpy())
    assert curve["density"].to_numpy() == pytest.approx(
        np.where(exact >= 1e-12, exact, 0)
    )


@pytest.mark.parametrize("pairs", [[(1, 1), (2, 2)], [(1, 1), (1, 2), (1, 3)]])
def test_prediction_fit_requires_three_points_and_nonzero_x_variance(spark, pairs):
    assert rows(prediction_fit(frame(spark, "x INT, y INT", *pairs), "x", "y")) == []


@pytest.mark.parametrize("shape", ["curve with outliers", "two stacks", "exact zeros"])
def test_lowess_matches_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    x = (
        rng.choice([0.0, 1.0], 30)
        if shape == "two stacks"
        else rng.uniform(0, 6, 2500).round(2)
    )
    y = (
        np.zeros(len(x))
        if shape == "exact zeros"
        else np.sin(x) + rng.standard_cauchy(len(x))
    )
    df = frame(spark, "x DOUBLE, y DOUBLE", *zip(x, y), (None, 1.0), (1.0, math.nan))
    expected = zip(range(50), *brute_force.lowess(x, y))
    assert_same_rows(residual_lowess(df, "x", "y"), expected)


def test_grouped_lowess_allows_groups_to_stop_at_different_iterations(spark):
    x = np.linspace(0, 6, 200)
    curves = {
        "wavy": (x, np.sin(3 * x)),
        "flat": (x + 9, 0 * x),
        "one stack": (0 * x, x),
    }
    pairs = [(name, *pair) for name, curve in curves.items() for pair in zip(*curve)]
    df = frame(spark, "g STRING, x DOUBLE, y DOUBLE", *pairs)
    trends = (
        zip([name] * 50, range(50), *brute_force.lowess(*curves[name]))
        for name in curves
    )
    assert_same_rows(
        residual_lowess(df, "x", "y", by="g"), [row for t in trends for row in t]
    )
    assert rows(residual_lowess(df.limit(0), "x", "y")) == []
