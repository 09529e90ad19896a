"""End-to-end workflow that imports and cleans a raw report, then trains and saves a model."""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.flights.cleaning import DEFAULT_AIRPORT, DEFAULT_MONTH, run_cleaning
from tabwright.flights.ingest import run_import
from tabwright.flights.training import DEFAULT_NUM_ALPHAS, run_training
from tabwright.plans.sizing import create_local_df
from tabwright.sources.files import exists, read_json, write_json
from tabwright.sources.reports import read_report

_SUMMARY = {
    "rows_imported": "BIGINT",
    "rows_cleaned": "BIGINT",
    "year": "INT",
    "month": "INT",
    "train_slots": "BIGINT",
    "test_slots": "BIGINT",
    "destinations": "BIGINT",
    "fits": "INT",
    "best_alpha": "DOUBLE",
    "validation_mse": "DOUBLE",
    "test_mse": "DOUBLE",
    "test_rmse": "DOUBLE",
}


def run_delay_workflow(
    spark: SparkSession,
    source: str,
    run_dir: str,
    airport: str = DEFAULT_AIRPORT,
    month: int = DEFAULT_MONTH,
    num_alphas: int = DEFAULT_NUM_ALPHAS,
    order: int = 1,
    resume: bool = False,
    multiline: bool = False,
) -> list[dict]:
    """Run import, cleaning and training, each reading the previous stage's saved output.

    Writes the `import`, `clean` and `train` directories under `run_dir`, each with its report, and
    `run.json` with each stage's status and duration in seconds. The first failure is recorded there
    and raised. `resume` skips the leading stages that already succeeded with the same settings.
    """
    import_path = f"{run_dir}/import"
    clean_path = f"{run_dir}/clean"
    stages = {
        "import": (run_import, {"source": source, "multiline": multiline}),
        "clean": (
            run_cleaning,
            {"source": import_path, "airport": airport, "month": month},
        ),
        "train": (
            run_training,
            {"source": clean_path, "num_alphas": num_alphas, "order": order},
        ),
    }
    log_path = f"{run_dir}/run.json"
    log = []
    for entry in (
        read_json(spark, log_path) if resume and exists(spark, log_path) else []
    ):
        if (
            entry["status"] != "succeeded"
            or entry["settings"] != stages[entry["stage"]][1]
        ):
            break
        log.append(entry)
    for name, (job, settings) in list(stages.items())[len(log) :]:
        log.append({"stage": name, "settings": settings})
        stage = partial(job, spark, output=f"{run_dir}/{name}", **settings)
        _run_stage(spark, stage, log, log_path)
    return log


def _run_stage(
    spark: SparkSession, job: Callable[[], dict], log: list[dict], path: str
) -> None:
    """Run the last log entry's stage, first saving it as 'running' in case the job is killed."""
    log[-1]["status"] = "running"
    write_json(spark, path, log)
    status, start_time = "failed", time.monotonic()
    try:
        job()
        status = "succeeded"
    finally:
        log[-1].update(status=status, seconds=round(time.monotonic() - start_time, 3))
        write_json(spark, path, log)


def summarize_run(spark: SparkSession, run_dir: str) -> DataFrame:
    """Return a single-row summary of a completed run's stage reports."""
    training_report = read_report(spark, f"{run_dir}/train")
    metrics = {
        **training_report,
        "rows_imported": read_report(spark, f"{run_dir}/import")["rows"],
        "rows_cleaned": read_report(spark, f"{run_dir}/clean")["rows"],
        "fits": len(training_report["fits"]),
    }
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _SUMMARY.items())
    return create_local_df(spark, [[metrics[name] for name in _SUMMARY]], schema)
