"""Test the churn models against full-data NumPy least squares, and the jobs on CSV input."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from tabwright.churn import preparation, queries, regression, sql
from tabwright.errors import SchemaError
from tabwright.models.diagnostics import omnibus_statistic
from tabwright.sources.reports import read_report
from tabwright.sources.tables import load_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    query_duckdb,
    tables,
)

SMALL_SF_DIR = tables("sf0.001")
TERMS = ["const", *regression.PREDICTORS]


@pytest.fixture(scope="module")
def accounts(folder):
    table = query_duckdb(
        folder,
        f"""SELECT *, 1 AS const, internet_service_fiber_optic AS fiber_optic,
            contract_two_year AS two_year FROM ({sql.CHURN_PREPARE}) ORDER BY case_order""",
    )
    return table.set_index("case_order")[["churn_yes", *TERMS]].dropna().astype(float)


def fit(accounts, terms, response="churn_yes"):
    result = brute_force.fit_least_squares(
        accounts[terms].to_numpy(), accounts[response].to_numpy()
    )
    return {"terms": terms, **result}


@pytest.fixture(scope="module")
def models(accounts):
    full = fit(accounts, TERMS)
    significant = [term for term, p in zip(TERMS, full["p"]) if p < 0.05]
    return {"full": full, "reduced": fit(accounts, significant)}


def test_coefficient_tables(spark, folder, accounts, models):
    coefficients_df = queries.churn_regression(spark, folder)
    expected = []
    for name, model in models.items():
        columns = (model[key] for key in ("terms", "coefficients", "errors", "t"))
        expected += [(name, *row) for row in zip(*columns, model["p"].round(6))]
    assert_same_rows(coefficients_df.drop("ci_low", "ci_high"), expected)
    for row in coefficients_df.collect():
        dof = len(accounts) - len(models[row["model"]]["terms"])
        for bound in (row["ci_low"], row["ci_high"]):
            t = (bound - row["coefficient"]) / row["std_error"]
            assert brute_force.student_t_two_sided_p_value(t, dof) == pytest.approx(
                0.05
            )


def test_model_comparison(spark, folder, accounts, models):
    y, expected = accounts["churn_yes"], []
    for name, model in models.items():
        n = len(y)
        k = len(model["terms"])
        k_const = int("const" in model["terms"])
        variance = (model["residuals"] ** 2).mean()
        r2 = 1 - variance / ((y - k_const * y.mean()) ** 2).mean()
        normal = NormalDist(0, math.sqrt(variance))
        log_likelihood = sum(
            math.log(normal.pdf(residual)) for residual in model["residuals"]
        )
        f_statistic = r2 / (k - k_const) / ((1 - r2) / (n - k))
        aic_bic = 2 * k - 2 * log_likelihood, k * math.log(n) - 2 * log_likelihood
        adj_r2 = 1 - (1 - r2) * (n - k_const) / (n - k)
        expected.append((name, n, k, r2, adj_r2, f_statistic, log_likelihood, *aic_bic))
    assert_same_rows(queries.churn_model_comparison(spark, folder), expected)


def test_backward_elimination(spark, folder, accounts):
    model, expected = fit(accounts, TERMS), []
    while model["p"].max() >= 0.05:
        idx = np.abs(model["t"]).argmin()
        term = model["terms"][idx]
        expected.append(
            (term, len(expected) + 1, model["coefficients"][idx], model["t"][idx])
        )
        model = fit(accounts, [other for other in model["terms"] if other != term])
    retained = zip(model["terms"], [None] * 14, model["coefficients"], model["t"])
    assert_same_rows(
        queries.churn_backward_elimination(spark, folder), [*expected, *retained]
    )


def test_vif_matches_auxiliary_regressions(spark, folder, accounts):
    expected = []
    for term in TERMS:
        residuals = fit(accounts, [other for other in TERMS if other != term], term)[
            "residuals"
        ]
        total_variance = 1.0 if term == "const" else accounts[term].var(ddof=0)
        expected.append((term, total_variance / (residuals**2).mean()))
    assert_same_rows(queries.churn_vif(spark, folder), expected)


def test_residuals(spark, folder, accounts, models):
    expected = [
        (name, key, int(actual), actual - residual, residual)
        for name, model in models.items()
        for (key, actual), residual in zip(
            accounts["churn_yes"].items(), model["residuals"]
        )
    ]
    assert_same_rows(queries.churn_residuals(spark, folder), expected)


def test_residual_diagnostics(spark, folder, accounts, models):
    residuals = models["full"]["residuals"]
    n = len(accounts)
    skewness, kurtosis = (
        ((residuals / residuals.std()) ** power).mean() for power in (3, 4)
    )
    expected = (
        n,
        skewness,
        kurtosis,
        n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4),
        omnibus_statistic(n, skewness, kurtosis),
        (np.diff(residuals) ** 2).sum() / (residuals**2).sum(),
        np.linalg.cond(accounts[TERMS]),
    )
    assert_same_rows(queries.churn_residual_diagnostics(spark, folder), [expected])


def test_summary_computes_residual_diagnostics_per_model(
    spark, folder, accounts, models
):
    summary = queries.churn_model_summary(spark, folder)
    comparison = queries.churn_model_comparison(spark, folder)
    assert_same_rows(summary.select(*comparison.columns), comparison.collect())
    for row in summary.collect():
        terms, residuals = (models[row.model][key] for key in ("terms", "residuals"))
        z_scores = (residuals - residuals.mean()) / residuals.std()
        assert row.df_model == len({*terms} - {"const"})
        assert row.df_residual == len(z_scores) - len(terms)
        assert (row.skewness, row.kurtosis) == pytest.approx(
            [(z_scores**n).mean() for n in (3, 4)]
        )
        durbin_watson = (np.diff(residuals) ** 2).sum() / (residuals**2).sum()
        assert row.durbin_watson == pytest.approx(durbin_watson)
        assert row.condition_number == pytest.approx(np.linalg.cond(accounts[terms]))
        for name in ("omnibus", "jarque_bera"):
            assert math.log(row[f"{name}_p_value"]) == pytest.approx(-row[name] / 2)
        # Integrate the upper tail of the F density to get the reference p-value.
        a = row.df_model / 2
        b = row.df_residual / 2
        f = row.f_statistic + np.linspace(0, 99, 10**6)
        log_norm = (
            a * math.log(a / b) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        )
        density = np.exp(log_norm + (a - 1) * np.log(f) - (a + b) * np.log1p(a * f / b))
        assert row.f_p_value == pytest.approx(np.trapezoid(density, f), rel=1e-5, abs=0)


def test_residual_trend(spark, folder, accounts, models):
    expected = []
    for name, model in models.items():
        fitted = accounts["churn_yes"].to_numpy() - model["residuals"]
        expected += zip(
            [name] * 50, range(50), *brute_force.lowess(fitted, model["residuals"])
        )
    assert_same_rows(queries.churn_residual_trend(spark, folder), expected)


def test_approximate_density_error_is_within_one_percent_of_peak(spark, folder):
    table = query_duckdb(folder, "FROM subscribers")
    curves = queries.churn_densities_approx(spark, folder).orderBy("point").toPandas()
    assert set(curves["column_name"]) == set(queries.CONTINUOUS_MEASURES)
    for name, curve in curves.groupby("column_name"):
        values = table[name][np.isfinite(table[name])].to_numpy()
        grid = np.linspace(values.min(), values.max(), 200)
        exact = brute_force.kernel_density(values, grid)
        assert curve["x"].to_numpy() == pytest.approx(grid)
        assert np.abs(curve["density"] - exact).max() < 0.01 * exact.max()


@pytest.fixture
def accounts_csv(tmp_path):
    connect_duckdb(SMALL_SF_DIR).execute(
        f"COPY subscribers TO '{tmp_path}/accounts.csv'"
    )
    return f"{tmp_path}/accounts.csv"


def test_preparation_reads_none_string_in_csv_as_category(
    spark, accounts_csv, tmp_path
):
    prepared = preparation.run_preparation(spark, accounts_csv, f"{tmp_path}/prepared")
    assert_matches_sql(prepared, sql.CHURN_PREPARE, SMALL_SF_DIR)


def test_preparation_raises_if_column_to_drop_is_missing(spark):
    with pytest.raises(SchemaError, match="county"):
        preparation.prepare_features(
            load_table(spark, SMALL_SF_DIR, "subscribers").drop("county")
        )


def test_class_report_accepts_custom_column_and_bin_edges(
    spark, accounts_csv, tmp_path
):
    bin_edges = [30, 60, 100, 150]
    report = preparation.run_class_report(
        spark, accounts_csv, f"{tmp_path}/classes", "age", bin_edges
    )
    age_query = sql.INCOME_CLASS_COUNTS.replace("income", "age").replace("0000", "0")
    assert_matches_sql(report, age_query, SMALL_SF_DIR)


def test_regression_reports_dropped_terms_and_both_models(
    spark, accounts_csv, tmp_path
):
    coefficients_df = regression.run_regression(spark, accounts_csv, str(tmp_path))
    report = read_report(spark, str(tmp_path))
    retained_terms = [
        row["term"] for row in coefficients_df.where("model = 'reduced'").collect()
    ]
    assert sorted(retained_terms + report["dropped_terms"]) == sorted(TERMS)
    assert [model["adj_r2"] < model["r2"] for model in report["models"]] == [True, True]
