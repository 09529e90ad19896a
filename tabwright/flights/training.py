"""Delay model training: a ridge regression of a slot's mean delay on destination and times."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.flights.ingest import read_flights
from tabwright.flights.slots import (
    SLOT_KEYS,
    SLOT_TIME_COLUMNS,
    build_slots,
    filter_test_slots,
    filter_train_slots,
)
from tabwright.models.ridge import (
    RidgeFit,
    SplitRoles,
    best_fit,
    ridge_fit,
    ridge_sweep,
)
from tabwright.models.ridge_model import RidgeDesign, RidgeModel, save_model
from tabwright.models.splits import random_split
from tabwright.operators.constraints import get_single_period
from tabwright.operators.distributions import histogram
from tabwright.operators.fit_line import prediction_fit
from tabwright.plans.concurrency import run_concurrently, write_together
from tabwright.plans.sizing import create_local_df
from tabwright.plans.workspace import checkpoint
from tabwright.sources.reports import write_report
from tabwright.sources.tables import write_table

DELAY_DESIGN = RidgeDesign(
    target="mean_delay",
    numeric=SLOT_TIME_COLUMNS,
    category="dest_airport",
    level_prefix="airport_",
)

DEFAULT_NUM_ALPHAS = 20

# Regularization strength for models fitted without an alpha sweep.
DEFAULT_ALPHA = 3.8

VALIDATION_FRACTION = 0.3

MODEL_GROUP_COLUMNS = ("org_airport", "year", "month")

TRAIN_TEST_ROLES = SplitRoles(column="split", fit="train")
_VALIDATION_ROLES = SplitRoles(column="role", fit="fit", known=("validation",))


def build_alpha_grid(num_alphas: int) -> list[float]:
    """Return `num_alphas` regularization strengths: 0, 0.2, 0.4 and so on."""
    return [step / 5 for step in range(num_alphas)]


def assign_roles(slots: DataFrame, seed: int = 0) -> DataFrame:
    """Add `role`: train slots are randomly assigned 'fit' or 'validation', test slots 'test'."""
    role = F.when(F.col("split") == "test", "test").otherwise(F.col("role"))
    return random_split(slots, SLOT_KEYS, VALIDATION_FRACTION, seed).withColumn(
        "role", role
    )


def _get_error_metrics(fit: RidgeFit, role: str) -> dict[str, float | None]:
    mse = fit.mse.get(role)
    return {f"{role}_mse": mse, f"{role}_rmse": None if mse is None else math.sqrt(mse)}


def train_delay_model(
    slots: DataFrame,
    output: str,
    design: RidgeDesign,
    alphas: Sequence[float],
    seed: int = 0,
) -> dict:
    """Tune alpha on the validation slots, evaluate and save the best model, and return its metrics.

    Writes three directories under `output`: `model` (loaded for scoring), `predictions` (predicted
    and actual delays for all slots) and `chart` (performance chart tables). The selected model is
    not refitted on the validation slots.
    """
    spark = slots.sparkSession
    slots = checkpoint(
        assign_roles(slots, seed).select("split", *SLOT_KEYS, "mean_delay", "role")
    )
    fits = ridge_sweep(slots, design, alphas, _VALIDATION_ROLES)
    best = best_fit(fits, "validation")
    predictions = best.model.predict(slots.withColumn("alpha", F.lit(best.alpha)))
    run_concurrently(
        spark,
        [
            lambda: save_model(spark, best.model, f"{output}/model"),
            lambda: write_table(predictions, f"{output}/predictions"),
            lambda: save_performance_chart(predictions, f"{output}/chart"),
        ],
    )
    return {
        "train_slots": best.n["fit"] + best.n.get("validation", 0),
        "test_slots": best.n.get("test", 0),
        "destinations": best.model.levels.rows,
        "best_alpha": best.alpha,
        **_get_error_metrics(best, "validation"),
        **_get_error_metrics(best, "test"),
        "fits": [
            {
                "alpha": fit.alpha,
                "order": design.order,
                **_get_error_metrics(fit, "validation"),
            }
            for fit in fits
        ],
    }


def run_training(
    spark: SparkSession,
    source: str,
    output: str,
    num_alphas: int = DEFAULT_NUM_ALPHAS,
    order: int = 1,
    seed: int = 0,
) -> dict:
    """Train a model on one month of saved cleaned flights and report the metrics of every fit.

    Features are not scaled and the cutoff day is excluded. Raises if the input spans multiple
    months or years.
    """
    cleaned = read_flights(spark, source)
    year, month = get_single_period(cleaned)
    design = replace(DELAY_DESIGN, order=order)
    alphas = build_alpha_grid(num_alphas)
    metrics = train_delay_model(build_slots(cleaned), output, design, alphas, seed)
    return write_report(spark, output, {"year": year, "month": month, **metrics})


def run_standardized_training(
    spark: SparkSession, source: str, output: str, num_alphas: int = 21, seed: int = 0
) -> dict:
    """Train on saved cleaned flights with standardized features and the cutoff day in the test set.

    Without scaling, regularization barely affects the two time features, whose weights are tiny.
    With standardization, it shrinks time and destination weights alike. Raises if the input spans
    multiple months or years.
    """
    cleaned = read_flights(spark, source)
    year, month = get_single_period(cleaned)
    design = replace(DELAY_DESIGN, standardize=True)
    alphas = build_alpha_grid(num_alphas)
    metrics = train_delay_model(
        build_slots(cleaned, boundary="test"), output, design, alphas, seed
    )
    return write_report(spark, output, {"year": year, "month": month, **metrics})


def build_regularization_path(spark: SparkSession, report: dict) -> DataFrame:
    """Convert a training report to one row per fit. Only the `is_best` row has test metrics."""
    rows = []
    for run, fit in enumerate(report["fits"], start=1):
        is_best = fit["alpha"] == report["best_alpha"]
        test_metrics = (
            (report["test_mse"], report["test_rmse"]) if is_best else (None, None)
        )
        validation_metrics = fit["validation_mse"], fit["validation_rmse"]
        rows.append((run, fit["alpha"], *validation_metrics, is_best, *test_metrics))
    return create_local_df(
        spark,
        rows,
        "run INT, alpha DOUBLE, validation_mse DOUBLE, validation_rmse DOUBLE, is_best BOOLEAN,"
        " test_mse DOUBLE, test_rmse DOUBLE",
    )


def fit_delay_model(
    slots: DataFrame, alpha: float = DEFAULT_ALPHA, order: int = 1
) -> RidgeModel:
    """Fit a ridge model with a fixed alpha on all train slots."""
    return ridge_fit(
        filter_train_slots(slots), replace(DELAY_DESIGN, order=order), alpha
    )


def compare_alphas(slots: DataFrame, num_alphas: int = DEFAULT_NUM_ALPHAS) -> DataFrame:
    """Return one row per alpha, fitted on all train slots; `is_best` flags the lowest test MSE."""
    fits = ridge_sweep(
        slots, DELAY_DESIGN, build_alpha_grid(num_alphas), TRAIN_TEST_ROLES
    )
    best = best_fit(fits, "test")
    return create_local_df(
        slots.sparkSession,
        [
            (
                run,
                fit.alpha,
                fit.mse["train"],
                *_get_error_metrics(fit, "test").values(),
                fit is best,
            )
            for run, fit in enumerate(fits, start=1)
        ],
        "run INT, alpha DOUBLE, train_mse DOUBLE, test_mse DOUBLE, test_rmse DOUBLE,"
        " is_best BOOLEAN",
    )


def compare_polynomial_orders(
    slots: DataFrame, orders: Sequence[int] = (1, 2), alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Return one row per polynomial order, with its term count and train and test errors."""
    slots, rows = checkpoint(slots), []
    for order in orders:
        (fit,) = ridge_sweep(
            slots, replace(DELAY_DESIGN, order=order), [alpha], TRAIN_TEST_ROLES
        )
        rows.append(
            (
                order,
                fit.model.width,
                fit.mse["train"],
                *_get_error_metrics(fit, "test").values(),
            )
        )
    schema = "poly_order INT, n_terms BIGINT, train_mse DOUBLE, test_mse DOUBLE, test_rmse DOUBLE"
    return create_local_df(slots.sparkSession, rows, schema)


def save_performance_chart(
    predictions: DataFrame, output: str, bins: int = 20
) -> DataFrame:
    """Write the chart tables for predicted vs. actual test delays and return the regression line.

    Writes the `line` with its confidence band and one histogram per axis under `output`.
    """
    test_df = checkpoint(
        filter_test_slots(predictions).select("mean_delay", "predicted")
    )
    table_builders = {
        "line": lambda: prediction_fit(test_df, "mean_delay", "predicted"),
        "actual": lambda: histogram(test_df, "mean_delay", bins),
        "predicted": lambda: histogram(test_df, "predicted", bins),
    }
    return write_together(test_df.sparkSession, table_builders, output)["line"]
