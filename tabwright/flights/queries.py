"""Flight queries over a source directory, `sf_dir`, of named Parquet tables.

The inputs are `flights`, `flight_files`, `delay_requests`, `served_airports` and `served_weights`.
Queries that write output use a new work directory and return the data read back from it.
Unless stated otherwise, queries cover January departures from LAX.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.flights import (
    cleaning,
    forecast,
    ingest,
    scoring,
    slots,
    streams,
    training,
    uploads,
    workflow,
)
from tabwright.models.encoding import label_encode
from tabwright.models.metrics import regression_metrics
from tabwright.models.ridge_model import RidgeModel, load_model, model_table, save_model
from tabwright.operators.columns import coerce_numeric
from tabwright.operators.distributions import describe
from tabwright.operators.filters import filter_equals
from tabwright.operators.funnel import cleaning_funnel
from tabwright.operators.profiling import null_counts
from tabwright.operators.reshape import union_with_label
from tabwright.plans.workspace import checkpoint, new_work_dir
from tabwright.sources.dictionaries import load_dictionary, save_dictionary
from tabwright.sources.tables import load_table, scan_table, table_path
from tabwright.streaming.feeds import Feed


def _load_imported_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest.import_flights(load_table(spark, sf_dir, "flights"))


def _load_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return slots.build_slots(
        cleaning.clean_flights(_load_imported_flights(spark, sf_dir))
    )


def _save_cleaned(spark: SparkSession, sf_dir: str, folder: str) -> str:
    ingest.save_flights(
        cleaning.clean_flights(_load_imported_flights(spark, sf_dir)), f"{folder}/clean"
    )
    return f"{folder}/clean"


def _train_and_reload_model(spark: SparkSession, sf_dir: str) -> RidgeModel:
    model_dir = new_work_dir(spark, "delay-model")
    save_model(spark, training.fit_delay_model(_load_slots(spark, sf_dir)), model_dir)
    return load_model(spark, model_dir)


def _load_served_model(spark: SparkSession, sf_dir: str) -> RidgeModel:
    airports = load_table(spark, sf_dir, "served_airports")
    return scoring.build_served_model(
        airports, load_table(spark, sf_dir, "served_weights")
    )


def flights_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the full report and return the saved rows in the twelve-column flight schema."""
    output = f"{new_work_dir(spark, 'flights')}/import"
    ingest.run_import(spark, table_path(sf_dir, "flights"), output)
    return ingest.read_flights(spark, output)


def flights_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training input: the saved import without duplicates or null departures."""
    work_dir = new_work_dir(spark, "flights")
    ingest.run_import(spark, table_path(sf_dir, "flights"), f"{work_dir}/import")
    cleaning.run_cleaning(spark, f"{work_dir}/import", f"{work_dir}/clean")
    return ingest.read_flights(spark, f"{work_dir}/clean")


def flights_cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows dropped and retained by each cleaning step."""
    return cleaning_funnel(
        _load_imported_flights(spark, sf_dir), cleaning.build_cleaning_steps()
    )


def flights_null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls per column after import and after cleaning."""
    imported = _load_imported_flights(spark, sf_dir)
    stages = {"imported": imported, "cleaned": cleaning.clean_flights(imported)}
    return union_with_label(
        {name: null_counts(flights) for name, flights in stages.items()}, "stage"
    )


def flights_monthly_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all origins into the partitioned table, reload January and return monthly totals."""
    table = new_work_dir(spark, "flights-by-month")
    imported = _load_imported_flights(spark, sf_dir)
    cleaning.overwrite_monthly_partitions(imported, table)
    cleaning.overwrite_monthly_partitions(filter_equals(imported, {"month": 1}), table)
    return cleaning.compute_monthly_totals(spark, table)


def flight_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive every reported flight's date, departure timestamp, weekday and times in seconds."""
    return slots.derive_time_features(load_table(spark, sf_dir, "flights"))


def flight_files_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import all uploaded files into the flight schema, regardless of their headers."""
    output = f"{new_work_dir(spark, 'uploads')}/import"
    return uploads.import_uploads(
        load_table(spark, sf_dir, "flight_files"), output
    ).flights


def flight_files_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each upload's missing columns and lines with the wrong number of fields."""
    return uploads.check_headers(load_table(spark, sf_dir, "flight_files"))


def flight_files_period_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each upload covers a single month and, if so, which one."""
    return uploads.check_periods(load_table(spark, sf_dir, "flight_files"))


def delay_quartiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize every origin's departure delays, with quartiles within 0.001 relative rank error."""
    delays = coerce_numeric(load_table(spark, sf_dir, "flights"), ["dep_delay"])
    min_max_cols = (F.col(name).cast("int") for name in ("min_value", "max_value"))
    summary = describe(delays, ["dep_delay"], ["origin"], approximate=True)
    return summary.select("origin", "n", "mean", *min_max_cols, "q1", "median", "q3")


def delay_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the model input: mean delay by train/test split, destination and scheduled times."""
    return _load_slots(spark, sf_dir)


def destination_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode the training destinations and return the dictionary reloaded from JSON."""
    train_slots = slots.filter_train_slots(_load_slots(spark, sf_dir))
    path = f"{new_work_dir(spark, 'dictionary')}/destinations.json"
    save_dictionary(label_encode(train_slots, "dest_airport"), path)
    return load_dictionary(spark, path).toDF("airport", "code")


def slot_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each slot's feature vector using the dictionary fitted on the training split."""
    return slots.build_feature_vectors(checkpoint(_load_slots(spark, sf_dir)))


def slot_polynomial_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each slot's features into non-zero polynomial terms up to order two."""
    return slots.build_polynomial_terms(checkpoint(_load_slots(spark, sf_dir)))


def slot_validation_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the training slots 70/30 into fit and validation sets by seeded random assignment."""
    train_slots = slots.filter_train_slots(_load_slots(spark, sf_dir))
    return training.assign_roles(train_slots).select(
        *slots.SLOT_KEYS, "mean_delay", "role"
    )


def delay_model_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each slot's role and prediction using the best of twenty alpha values."""
    work_dir = new_work_dir(spark, "delay-training")
    training.run_training(
        spark, _save_cleaned(spark, sf_dir, work_dir), f"{work_dir}/train"
    )
    return scan_table(spark, f"{work_dir}/train/predictions")


def delay_model_train_standardized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the regularization path for 21 alpha values on standardized features.

    Only the selected alpha is evaluated on the test set.
    """
    work_dir = new_work_dir(spark, "delay-training")
    source = _save_cleaned(spark, sf_dir, work_dir)
    report = training.run_standardized_training(spark, source, f"{work_dir}/train")
    return training.build_regularization_path(spark, report)


def delay_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run import, cleaning and training end to end, and return the summary row."""
    run_dir = new_work_dir(spark, "delay-run")
    workflow.run_delay_workflow(spark, table_path(sf_dir, "flights"), run_dir)
    return workflow.summarize_run(spark, run_dir)


def delay_ridge_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weights of the default-alpha model after saving and reloading it."""
    weights = model_table(spark, _train_and_reload_model(spark, sf_dir))
    return weights.withColumnRenamed("level", "dest_airport")


def delay_ridge_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare twenty alpha values by their error on the held-out last days of the month."""
    return training.compare_alphas(_load_slots(spark, sf_dir))


def delay_ridge_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the linear model with the second-order polynomial model."""
    return training.compare_polynomial_orders(_load_slots(spark, sf_dir))


def delay_prediction_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the regression line of predicted vs. actual test delays, with its 95% band."""
    slots_df = checkpoint(_load_slots(spark, sf_dir))
    predictions = training.fit_delay_model(slots_df).predict(slots_df)
    return training.save_performance_chart(
        predictions, new_work_dir(spark, "delay-chart")
    )


def delay_models_per_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a separate model for every origin and month, and return the test errors."""
    model_dir = new_work_dir(spark, "delay-models")
    return forecast.run_per_origin_training(
        spark, table_path(sf_dir, "flights"), model_dir
    )


def delay_forecast_per_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast every flight's delay with its origin's latest saved model from an earlier month."""
    source = table_path(sf_dir, "flights")
    model_dir = new_work_dir(spark, "delay-models")
    forecast.run_per_origin_training(spark, source, model_dir)
    return forecast.run_forecast(spark, source, model_dir)


def served_model_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the served model on each month's slots to show when it needs retraining."""
    cleaned_flights = cleaning.clean_flights(
        _load_imported_flights(spark, sf_dir), month=None
    )
    slots_df = slots.build_slots(cleaned_flights, by=["year", "month"], boundary="test")
    predictions = _load_served_model(spark, sf_dir).predict(slots_df)
    return regression_metrics(
        predictions, "mean_delay", "predicted", ["year", "month", "split"]
    )


def delay_train_then_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload a model, then score all requests with it."""
    requests = load_table(spark, sf_dir, "delay_requests")
    return scoring.score_requests(requests, _train_and_reload_model(spark, sf_dir))


def requests_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all requests with the served model."""
    requests = load_table(spark, sf_dir, "delay_requests")
    return scoring.score_requests(requests, _load_served_model(spark, sf_dir))


def requests_validation_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accepted and rejected requests by day and first failed validation rule."""
    requests = load_table(spark, sf_dir, "delay_requests")
    return scoring.summarize_validation(
        requests, load_table(spark, sf_dir, "served_airports")
    )


def requests_score_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the scoring stream over all available requests and return the responses."""
    source = Feed(table_path(sf_dir, "delay_requests"))
    output = new_work_dir(spark, "responses")
    streams.score_stream(
        spark, source, _load_served_model(spark, sf_dir), output
    ).awaitTermination()
    return scan_table(spark, output)


def flights_clean_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the cleaning stream over all available reports and return the cleaned flights."""
    output = new_work_dir(spark, "cleaned-flights")
    streams.start_cleaning(
        spark, Feed(table_path(sf_dir, "flights")), output
    ).awaitTermination()
    return streams.read_cleaned_output(spark, output)


def delay_slots_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all available reports and return the monthly slot means for every origin."""
    table = new_work_dir(spark, "slot-means")
    streams.start_slot_means(
        spark, Feed(table_path(sf_dir, "flights")), table
    ).awaitTermination()
    return streams.read_slot_means(spark, table)
