"""Queries on the `admissions_raw` table in the source directory `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.admissions import cleaning, schema
from tabwright.functions.bands import assign_band
from tabwright.functions.numbers import finite_or_null
from tabwright.models.pca import fit_pca, pca_eigenvalues, pca_loadings, pca_scores
from tabwright.models.scaling import zscore
from tabwright.operators.categories import category_levels, value_shares
from tabwright.operators.columns import nan_to_null
from tabwright.operators.constraints import check_domain, check_unique
from tabwright.operators.distributions import box_stats, describe, list_outliers
from tabwright.operators.imputation import imputation_report, impute_mean, impute_median
from tabwright.operators.ordering import head_rows
from tabwright.operators.profiling import approx_distinct_counts
from tabwright.operators.reshape import melt
from tabwright.plans.workspace import new_work_dir
from tabwright.readmissions.dashboard import AGE_BANDS
from tabwright.sources.csv_files import read_csv, write_csv
from tabwright.sources.tables import load_table, table_path

TABLE = "admissions_raw"


def admissions_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten admissions in file order."""
    return nan_to_null(head_rows(load_table(spark, sf_dir, TABLE), 10, ["caseorder"]))


def admissions_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export admissions to CSV with an index column and read them back with schema inference."""
    raw_df = load_table(spark, sf_dir, TABLE)
    path = f"{new_work_dir(spark, 'admissions')}/export"
    write_csv(nan_to_null(raw_df), path, index=F.col("caseorder"))
    inferred_df = read_csv(spark, path, index_col=True)
    return inferred_df.select(
        *(F.col(field.name).cast(field.dataType) for field in raw_df.schema)
    )


def admissions_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's type, missing value count and whether it contains duplicates."""
    output = new_work_dir(spark, "admissions-profile")
    return cleaning.run_assessment(spark, table_path(sf_dir, TABLE), output)


def admissions_distinct_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to distinguish categorical columns from identifiers."""
    return approx_distinct_counts(load_table(spark, sf_dir, TABLE))


def admissions_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return describe(load_table(spark, sf_dir, TABLE))


def admissions_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and proportion of each value in the categorical and survey columns."""
    return value_shares(
        load_table(spark, sf_dir, TABLE), schema.PROFILED_CATEGORICAL_COLUMNS
    )


def admissions_category_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sorted levels of each categorical column with their integer codes."""
    return category_levels(load_table(spark, sf_dir, TABLE), schema.CATEGORICAL_COLUMNS)


def admissions_survey_range_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that the eight survey columns are within the valid response range."""
    bounds = dict.fromkeys(schema.SURVEY_COLUMNS, schema.SURVEY_RESPONSE_RANGE)
    return check_domain(load_table(spark, sf_dir, TABLE), bounds)


def admissions_repeated_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the primary key violations (duplicate and null values) in each ID column."""
    ids_df = melt(
        load_table(spark, sf_dir, TABLE),
        schema.ID_COLUMNS,
        "string",
        keep=["caseorder"],
    )
    return check_unique(
        ids_df.withColumnRenamed("value", "id_value"),
        ["column_name", "id_value"],
        F.min("caseorder").alias("first_caseorder"),
        F.max("caseorder").alias("last_caseorder"),
        allow_null=False,
    )


def admissions_boxes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return box-plot statistics for age, children and income."""
    return box_stats(load_table(spark, sf_dir, TABLE), schema.PATIENT_MEASURES)


def admissions_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the age, children and income values outside the box-plot fences."""
    return list_outliers(
        load_table(spark, sf_dir, TABLE), schema.PATIENT_MEASURES, ["caseorder"]
    )


def admissions_fill_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's imputed value and its standard deviation before and after imputation."""
    return imputation_report(load_table(spark, sf_dir, TABLE), cleaning.FILL_METHODS)


def admissions_median_fill_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute child counts and lengths of stay with approximate medians from a single-pass sketch."""
    cols = ["children", "initial_days"]
    missing_flags = (
        finite_or_null(name).isNull().alias(f"{name}_missing") for name in cols
    )
    flagged_df = load_table(spark, sf_dir, TABLE).select(
        "caseorder", *cols, *missing_flags
    )
    return impute_median(flagged_df, cols, approximate=True)


def admissions_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the cleaning job and return the saved admissions."""
    output = new_work_dir(spark, "admissions")
    return cleaning.run_cleaning(spark, table_path(sf_dir, TABLE), output)


def admissions_cleaned_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average charge and readmission rate of cleaned admissions by age band and gender."""
    raw_df = load_table(spark, sf_dir, TABLE).withColumn(
        "is_imputed", finite_or_null("age").isNull()
    )
    cleaned_df = cleaning.recode_admissions(impute_mean(raw_df, ["age"]))
    return cleaned_df.groupBy(
        assign_band("age", AGE_BANDS).alias("age_band"), "gender"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_imputed").alias("n_imputed"),
        F.avg(finite_or_null("totalcharge")).alias("average_charge"),
        F.avg(F.col("readmis").cast("int")).alias("readmission_rate"),
    )


def admissions_zscores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the seven stay measures using their mean and sample standard deviation."""
    measures_df = load_table(spark, sf_dir, TABLE).select(
        "caseorder", *schema.STAY_MEASURES
    )
    return zscore(measures_df, schema.STAY_MEASURES)


def admissions_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the PCA loadings of the stay measures and which components to retain."""
    return pca_loadings(
        spark, fit_pca(load_table(spark, sf_dir, TABLE), schema.STAY_MEASURES)
    )


def admissions_pca_scree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the explained variance ratio of each principal component."""
    return pca_eigenvalues(
        spark, fit_pca(load_table(spark, sf_dir, TABLE), schema.STAY_MEASURES)
    )


def admissions_pca_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each admission onto the principal components."""
    measures_df = load_table(spark, sf_dir, TABLE).select(
        "caseorder", *schema.STAY_MEASURES
    )
    return pca_scores(measures_df, fit_pca(measures_df, schema.STAY_MEASURES)).drop(
        *schema.STAY_MEASURES
    )
