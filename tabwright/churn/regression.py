"""Linear probability models of churn: a full model and a reduced one with its significant terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.churn.preparation import prepare_features
from tabwright.churn.schema import read_accounts
from tabwright.models.diagnostics import summarize_models
from tabwright.models.ols import (
    LinearFit,
    compare_models,
    fitted_residuals,
    insignificant_terms,
    ols_coefficients,
    ols_fit,
    prune_by_pvalue,
)
from tabwright.operators.lowess import residual_lowess
from tabwright.plans.concurrency import write_together
from tabwright.sources.reports import write_report

RESPONSE = "churn_yes"

PREDICTORS = (
    "tenure",
    "monthly_charge",
    "fiber_optic",
    "two_year",
    "children",
    "age",
    "income",
    "outage_sec_perweek",
    "contacts",
    "options",
    "respectful_response",
    "courteous_exchange",
    "active_listening",
)


def build_design_table(accounts_df: DataFrame) -> DataFrame:
    """Return the key, response and predictor columns for each account."""
    column_renames = {
        "case_order": "caseorder",
        "internet_service_fiber_optic": "fiber_optic",
        "contract_two_year": "two_year",
    }
    features_df = prepare_features(accounts_df).withColumnsRenamed(column_renames)
    return features_df.select("caseorder", RESPONSE, *PREDICTORS)


def fit_full_model(design_df: DataFrame) -> LinearFit:
    """Fit OLS on all predictors, using only the rows where all of them are finite."""
    return ols_fit(design_df, RESPONSE, PREDICTORS)


def fit_models(design_df: DataFrame) -> dict[str, LinearFit]:
    """Fit the 'full' model and a 'reduced' model that drops its insignificant terms in one pass."""
    full_model = fit_full_model(design_df)
    return {"full": full_model, "reduced": prune_by_pvalue(full_model)}


def run_regression(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit both models and return their coefficient tables.

    Writes a report of the dropped terms and both models' goodness-of-fit metrics to `output`.
    """
    models = fit_models(build_design_table(read_accounts(spark, source)))
    report = {
        "dropped_terms": insignificant_terms(models["full"]),
        "models": [row.asDict() for row in compare_models(spark, models).collect()],
    }
    write_report(spark, output, report)
    return ols_coefficients(spark, models).withColumn("p_value", F.round("p_value", 6))


def run_model_summary(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit both models and return their complete summaries, including residual diagnostics.

    Writes the `summary` and `coefficients` tables to `output`.
    """
    design_df = build_design_table(read_accounts(spark, source))
    models = fit_models(design_df)
    tables = {
        "summary": summarize_models(design_df, models, order_by="caseorder"),
        "coefficients": ols_coefficients(spark, models),
    }
    return write_together(spark, tables, output)["summary"]


def compute_residual_trends(design_df: DataFrame) -> DataFrame:
    """Return each model's LOWESS curve of residuals against fitted values (flat if well specified)."""
    residuals_df = fitted_residuals(design_df, fit_models(design_df))
    return residual_lowess(residuals_df, "fitted", "residual", by="model")
