"""Tests for admission and readmission jobs on CSV input, and queries with no SQL equivalent."""

import math

import numpy as np
import pytest

from tabwright.admissions import cleaning, queries, sql
from tabwright.admissions.schema import STAY_MEASURES
from tabwright.readmissions import association, dashboard
from tabwright.readmissions import sql as readmission_sql
from tabwright.sources.reports import read_report
from tabwright.sources.tables import scan_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    query_duckdb,
    tables,
)

SMALL_SF_DIR = tables("sf0.001")


@pytest.fixture(scope="module")
def raw(folder):
    return query_duckdb(folder, "FROM admissions_raw ORDER BY caseorder")


def test_pca_components_and_scores_match_numpy_svd(spark, folder, raw):
    measures = raw[list(STAY_MEASURES)].to_numpy(dtype=float, na_value=np.nan)
    is_complete = np.isfinite(measures).all(axis=1)
    standardized = (
        measures[is_complete] - measures[is_complete].mean(axis=0)
    ) / measures[is_complete].std(0, ddof=1)
    _, singular_values, components = np.linalg.svd(standardized, full_matrices=False)
    components *= np.sign(components[range(7), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    eigenvalues = singular_values**2 / is_complete.sum()
    assert_same_rows(
        queries.admissions_pca(spark, folder),
        [
            (i + 1, feature, loading, eigenvalues[i], eigenvalues[i] > 1)
            for i in range(7)
            for feature, loading in zip(STAY_MEASURES, components[i])
        ],
    )
    variance_ratios = eigenvalues / eigenvalues.sum()
    scree = zip(
        range(1, 8),
        eigenvalues,
        variance_ratios,
        variance_ratios.cumsum(),
        eigenvalues > 1,
    )
    assert_same_rows(queries.admissions_pca_scree(spark, folder), scree)
    scores = [
        (key, *row)
        for key, row in zip(raw["caseorder"][is_complete], standardized @ components.T)
    ]
    null_scores = [(key, *[None] * 7) for key in raw["caseorder"][~is_complete]]
    assert_same_rows(queries.admissions_pca_scores(spark, folder), scores + null_scores)


def test_approx_distinct_counts_are_within_five_percent(spark, folder, raw):
    estimates = queries.admissions_distinct_approx(spark, folder).collect()
    assert [name for name, _, _ in estimates] == list(raw.columns)
    for name, n_present, estimate in estimates:
        assert estimate <= n_present == raw[name].count()
        assert estimate == pytest.approx(raw[name].nunique(), rel=0.05, abs=2)


def test_approx_median_imputation_fills_only_missing_values(spark, folder, raw):
    imputed = (
        queries.admissions_median_fill_approx(spark, folder)
        .orderBy("caseorder")
        .toPandas()
    )
    for name in ("children", "initial_days"):
        is_present = np.isfinite(raw[name])
        assert imputed[f"{name}_missing"].equals(~is_present)
        assert imputed[name][is_present].equals(raw[name][is_present])
        (fill_value,), sorted_values = set(imputed[name][~is_present]), sorted(
            raw[name][is_present]
        )
        n = len(sorted_values)
        assert (
            sorted_values[math.floor(0.499 * n) - 1]
            <= fill_value
            <= sorted_values[math.ceil(0.501 * n)]
        )


@pytest.fixture
def raw_csv(tmp_path):
    path = tmp_path / "raw.csv"
    indexed_sql = "SELECT caseorder AS position, * FROM admissions_raw"
    connect_duckdb(SMALL_SF_DIR).execute(
        f"COPY ({indexed_sql}) TO '{path}' (NULLSTR 'NA', FORCE_QUOTE (job))"
    )
    path.write_text(path.read_text().replace("position,caseorder", ",CaseOrder", 1))
    return str(path)


def test_cleaning_reads_csv_with_index_column_and_reports_levels_types_and_nulls(
    spark, raw_csv, tmp_path
):
    output = str(tmp_path / "output")
    assert_matches_sql(
        cleaning.run_cleaning(spark, raw_csv, output),
        sql.ADMISSIONS_CLEAN,
        SMALL_SF_DIR,
    )
    report = read_report(spark, output)
    assert report["types"]["readmis"] == "boolean"
    assert [report["nulls"][name] for name in cleaning.FILL_METHODS] == [0] * 7
    gender_levels_df = scan_table(spark, f"{output}/levels").where(
        "column_name = 'gender'"
    )
    assert {"F", "M"} <= {row["level"] for row in gender_levels_df.collect()}


def test_assessment_lists_columns_with_missing_and_duplicate_values(
    spark, raw_csv, tmp_path
):
    profile_df = cleaning.run_assessment(spark, raw_csv, str(tmp_path))
    assert_matches_sql(profile_df, sql.ADMISSIONS_QUALITY_PROFILE, SMALL_SF_DIR)
    report = read_report(spark, str(tmp_path))
    assert "income" in report["with_missing"] and "gender" in report["with_repeats"]
    assert "caseorder" not in report["with_missing"] + report["with_repeats"]


@pytest.fixture
def extract_csv(tmp_path):
    connect_duckdb(SMALL_SF_DIR).execute(
        f"COPY readmissions TO '{tmp_path}/extract.csv'"
    )
    return f"{tmp_path}/extract.csv"


@pytest.mark.parametrize(
    ("risks", "admission_types", "condition"),
    [
        (["High", "Low"], None, "complication_risk IN ('High', 'Low')"),
        (
            ["Low"],
            ["Elective Admission"],
            "complication_risk = 'Low' AND initial_admin ^@ 'El'",
        ),
        ([], None, "false"),
    ],
)
def test_dashboard_filters_apply_to_every_view(
    spark, extract_csv, risks, admission_types, condition
):
    views_df = dashboard.run_dashboard(spark, extract_csv, risks, admission_types)
    filtered_sql = readmission_sql.READMISSION_DASHBOARD.replace(
        "FROM readmissions", f"FROM (FROM readmissions WHERE {condition})"
    )
    assert_matches_sql(views_df, filtered_sql, SMALL_SF_DIR)


def test_overweight_factor_test_reads_curated_csv(spark, extract_csv):
    result_df = association.run_factor_test(spark, extract_csv)
    assert_matches_sql(
        result_df, readmission_sql.READMISSION_OVERWEIGHT_TEST, SMALL_SF_DIR
    )
