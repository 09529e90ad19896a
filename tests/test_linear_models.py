"""Tests for OLS, PCA and ridge regression on small datasets with known results."""

import math
import random
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.errors import DataError, MissingInputError
from tabwright.models import diagnostics, ols, pca, ridge
from tabwright.models.ridge_model import RidgeDesign, load_model, save_model
from tests import brute_force
from tests.support import assert_same_rows, frame, rows

DESIGN = RidgeDesign("target", ("x", "y"), category="level")
SLOT_SCHEMA = "level STRING, x INT, y INT, target DOUBLE"


@pytest.fixture
def line(spark):
    columns = range(1, 9), [2, 1, 4, 3, 7, 5, 8, 9], [3, 4, 8, 8, 13, 12, 17, 20]
    incomplete_rows = [(None, 1, 1), (1, math.nan, 1), (1, 1, math.inf)]
    return frame(
        spark, "a DOUBLE, b DOUBLE, y DOUBLE", *zip(*columns), *incomplete_rows
    )


def test_ols_coefficients_standard_errors_and_p_values(line):
    fit = ols.ols_fit(line, "y", ["a", "b"])
    assert (fit.n, fit.terms) == (8, ("const", "a", "b"))
    assert fit.coefficients == pytest.approx([-0.142857, 1.290683, 1.017391], abs=1e-6)
    assert fit.std_errors == pytest.approx([0.422965, 0.207607, 0.175348], abs=1e-6)
    assert fit.p_values == pytest.approx([0.749269, 0.001574, 0.002144], abs=1e-6)


def test_pruning_intercept_switches_to_uncentered_r_squared(spark, line):
    full_fit = ols.ols_fit(line, "y", ["a", "b"])
    fits = {
        "full": full_fit,
        "reduced": ols.prune_by_pvalue(full_fit),
        "empty": full_fit.refit([]),
    }
    assert_same_rows(
        ols.compare_models(spark, fits).select("model", "n_terms", "r2", "adj_r2"),
        [("full", 3, 0.994151, 0.991811), ("reduced", 2, 0.998695, 0.998260)],
        tolerance=1e-6,
    )
    assert ols.prune_by_pvalue(full_fit, keep_intercept=True).terms == full_fit.terms
    empty_model_df = ols.fitted_residuals(line, fits).filter("model = 'empty'")
    assert [row["fitted"] for row in empty_model_df.collect()] == [0.0] * 8


def test_intercept_only_model_has_no_f_statistic(spark, line):
    fit = ols.ols_fit(line, "y", ["a"]).refit([ols.CONST])
    summary = ols.compare_models(spark, {"mean": fit}).first()
    assert (summary["r2"], summary["f_statistic"]) == (0.0, None)


def test_collinear_terms_raise_in_ols_fit_but_return_null_vif(line):
    df = line.withColumns({"twice": F.col("a") * 0.2 + 1, "flat": F.lit(3.0)}).filter(
        "y < 99"
    )
    with pytest.raises(DataError, match="dependent"):
        ols.ols_fit(df, "y", ["a", "twice"])
    assert_same_rows(
        ols.vif(df, ["a", "b", "twice", "flat"]),
        [
            ("const", None),
            ("a", None),
            ("b", 6.143478),
            ("twice", None),
            ("flat", None),
        ],
        tolerance=1e-6,
    )


def test_successive_differences_handle_gaps_in_sort_key(spark):
    rng = random.Random(0)
    keys = sorted(
        {rng.randrange(-(2**bits), 2**bits) for bits in range(1, 64) for _ in range(5)}
    )
    values = [rng.random() for _ in keys]
    df = frame(
        spark, "k BIGINT, v DOUBLE", *rng.sample(list(zip(keys, values)), len(keys))
    )
    total_df = diagnostics.squared_successive_differences(df, F.col("v"), "k")
    assert_same_rows(total_df, [((np.diff(values) ** 2).sum(),)])


def test_omnibus_follows_chi_square_with_two_degrees_of_freedom_on_normal_samples():
    samples = np.random.default_rng(0).normal(size=(20_000, 200))
    z_scores = (samples - samples.mean(axis=1, keepdims=True)) / samples.std(
        axis=1, keepdims=True
    )
    sample_moments = zip((z_scores**3).mean(axis=1), (z_scores**4).mean(axis=1))
    statistics = np.array(
        [diagnostics.omnibus_statistic(200, *moments) for moments in sample_moments]
    )
    assert statistics.mean() == pytest.approx(2, abs=0.05)
    assert (statistics > 5.991).mean() == pytest.approx(0.05, abs=0.01)
    assert diagnostics.omnibus_statistic(7, 0.1, 3.0) is None


def test_omnibus_matches_published_example():
    # Skewness and kurtosis of 62 cholesterol values in D'Agostino, Belanger and D'Agostino (1990).
    assert diagnostics.omnibus_statistic(62, 1.0235, 4.5774) == pytest.approx(
        14.75, abs=0.005
    )


def test_principal_components(line):
    finite_target_df = line.filter("y < 99")
    components = pca.fit_pca(finite_target_df, ["a", "b"])
    assert components.eigenvalues == pytest.approx([1.675625, 0.074375], abs=1e-6)
    assert components.loadings == pytest.approx(
        np.array([[1, 1], [1, -1]]) / math.sqrt(2)
    )
    assert (
        pca.pca_scores(finite_target_df, components).filter("pc1 IS NULL").count() == 2
    )
    with pytest.raises(DataError, match="flat"):
        pca.fit_pca(finite_target_df.withColumn("flat", F.lit(0.1)), ["a", "flat"])


def test_ridge_without_categorical_feature(line):
    model = ridge.ridge_fit(line, RidgeDesign("y", ("a", "b")), alpha=2)
    assert model.shared == pytest.approx([0.110974, 1.184546, 1.063296], abs=1e-6)
    assert model.predict(line).first()["predicted"] == pytest.approx(3.422112, abs=1e-5)


def make_slots(scenario):
    rng = random.Random(1)

    def make_slot(level, x, y):
        return level, x, y, rng.gauss(len(level) + x / 9000, 5)

    def random_time():
        return rng.randrange(0, 86_400, 300)

    return {
        "mixed": [
            make_slot("a" * rng.choice([1, 1, 2, 3]), random_time(), random_time())
            for _ in range(60)
        ]
        + [make_slot("rare", random_time(), random_time())],
        "one row per level": [
            make_slot("a" * size, random_time(), random_time()) for size in range(1, 9)
        ],
        "fixed gap per level": [
            make_slot("a" * size, x, x + 3600 * size)
            for size in (1, 2, 3)
            for x in range(0, 9000, 900)
        ],
        "single row": [make_slot("a", 600, 900)],
    }[scenario]


@pytest.mark.parametrize(("order", "standardize"), [(1, False), (1, True), (2, False)])
@pytest.mark.parametrize("shape", ["mixed", "one row per level", "fixed gap per level"])
def test_ridge_matches_exact_solution_even_for_singular_systems(
    spark, either_plan, shape, order, standardize
):
    train_rows = make_slots(shape)
    test_rows = [
        ("a", 30_000, 41_000, 2.0),
        ("aa", 0, 0, -3.0),
        ("unseen", 60_000, 7_200, 9.0),
    ]
    tagged_rows = [(*row, "fit") for row in train_rows] + [
        (*row, "test") for row in test_rows
    ]
    df = frame(
        spark, f"{SLOT_SCHEMA}, role STRING", *tagged_rows, (None, 1, 1, 1.0, "fit")
    )
    design = replace(DESIGN, order=order, standardize=standardize)
    for fit in ridge.ridge_sweep(df, design, [0.0, 0.2, 3.8]):
        reference_model = brute_force.fit_ridge(
            train_rows, fit.model.alpha, order, standardize
        )
        for role, slots in (("fit", train_rows), ("test", test_rows)):
            expected = brute_force.mean_squared_error(reference_model, slots)
            assert fit.mse[role] == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_standardized_ridge_matches_closed_form_solution_on_standardized_data(spark):
    train_rows, alpha = make_slots("mixed"), 1.4
    levels = sorted({level for level, *_ in train_rows})
    matrix = np.array(
        [
            [*(level == category for category in levels), *rest]
            for level, *rest in train_rows
        ]
    )
    mean = matrix.mean(axis=0)
    std = matrix.std(axis=0)
    x, y = np.hsplit((matrix - mean) / std, [-1])
    penalty = alpha / std[-1] * np.eye(x.shape[1])
    weights = np.linalg.solve(x.T @ x / len(x) + penalty, x.T @ y / len(x))
    df = frame(spark, SLOT_SCHEMA, *train_rows)
    model = ridge.ridge_fit(df, replace(DESIGN, standardize=True), alpha)
    predicted = [row["predicted"] for row in model.predict(df).collect()]
    assert predicted == pytest.approx((x @ weights).ravel() * std[-1] + mean[-1])


@pytest.mark.parametrize("standardize", [False, True])
def test_ridge_by_group_handles_group_split_across_tasks(
    spark, monkeypatch, standardize
):
    monkeypatch.setattr(ridge, "LEVELS_PER_TASK", 2)
    groups = {
        scenario: make_slots(scenario) for scenario in ("mixed", "one row per level")
    }
    tagged_rows = [
        (*row, "fit", name) for name, slots in groups.items() for row in slots
    ]
    test_only_row = ("a", 1, 1, 1.0, "test", "nothing to fit on")
    df = frame(
        spark, f"{SLOT_SCHEMA}, role STRING, name STRING", *tagged_rows, test_only_row
    )
    design = replace(DESIGN, standardize=standardize)
    models_df, levels_df = ridge.ridge_by_group(df, design, 0.4, ["name"])
    expected_mse, expected_codes = [], []
    for name, slots in groups.items():
        reference_model = brute_force.fit_ridge(slots, 0.4, standardize=standardize)
        expected_mse.append(
            (name, brute_force.mean_squared_error(reference_model, slots))
        )
        expected_codes += [
            (name, *pair) for pair in enumerate(sorted({slot[0] for slot in slots}))
        ]
    assert_same_rows(models_df.select("name", "mse.fit"), expected_mse)
    assert_same_rows(levels_df.select("name", "code", "level"), expected_codes)


def test_best_fit_breaks_ties_by_smallest_alpha(spark):
    df = frame(spark, SLOT_SCHEMA, *make_slots("single row")).withColumn(
        "role", F.lit("fit")
    )
    fits = ridge.ridge_sweep(df, DESIGN, [1.0, 0.0, 2.0])
    assert ridge.best_fit(fits, "fit").model.alpha == 0.0
    with pytest.raises(DataError):
        ridge.ridge_sweep(df.limit(0), DESIGN, [1.0])


@pytest.mark.parametrize("order", [1, 2, 3])
def test_loaded_model_predictions_match_exact_solution(spark, tmp_path, order):
    train_rows = make_slots("mixed")
    model = ridge.ridge_fit(
        frame(spark, SLOT_SCHEMA, *train_rows), replace(DESIGN, order=order), 3.8
    )
    save_model(spark, model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert (loaded_model.design, loaded_model.alpha) == (model.design, 3.8)
    assert_same_rows(
        loaded_model.levels.frame.drop("own"), rows(model.levels.frame.drop("own"))
    )
    reference_model = brute_force.fit_ridge(train_rows, 3.8, order)
    for level, x, y, _, predicted in rows(
        loaded_model.predict(frame(spark, SLOT_SCHEMA, *train_rows))
    ):
        assert predicted == pytest.approx(reference_model(level, x, y), abs=1e-5)


def test_partially_overwritten_model_cannot_be_loaded(spark, tmp_path, monkeypatch):
    model = ridge.ridge_fit(
        frame(spark, SLOT_SCHEMA, *make_slots("single row")), DESIGN, 3.8
    )
    save_model(spark, model, str(tmp_path))
    monkeypatch.setattr(
        "tabwright.models.ridge_model.save_dictionary", Mock(side_effect=OSError)
    )
    with pytest.raises(OSError):
        save_model(spark, model, str(tmp_path))
    with pytest.raises(MissingInputError):
        load_model(spark, str(tmp_path))
