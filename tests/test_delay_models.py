"""Test the delay model queries against high-precision ridge fits on slots built by DuckDB."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.errors import DataError, MissingInputError
from tabwright.flights import forecast, ingest, queries, scoring, sql, training
from tabwright.flights.schema import FLIGHT_SCHEMA
from tabwright.models.ridge_model import load_model, model_table, save_model
from tabwright.sources.tables import load_table, scan_table
from tests import brute_force
from tests.brute_force import mean_squared_error
from tests.support import assert_same_rows, frame, rows, query_duckdb, tables

SLOT_COLUMNS = ["dest_airport", "hour_depart", "hour_arrive", "mean_delay"]
ALPHAS = [step / 5 for step in range(20)]


def filter_slots(table, column, value):
    return list(
        table.loc[table[column] == value, SLOT_COLUMNS].itertuples(
            index=False, name=None
        )
    )


@pytest.fixture(scope="module")
def train(folder):
    return filter_slots(query_duckdb(folder, sql.DELAY_SLOTS), "split", "train")


@pytest.fixture(scope="module")
def held_out(folder):
    return filter_slots(query_duckdb(folder, sql.DELAY_SLOTS), "split", "test")


def errors(predict, train, held_out):
    test_mse = mean_squared_error(predict, held_out)
    return mean_squared_error(predict, train), test_mse, math.sqrt(test_mse)


def test_ridge_alpha_sweep(spark, folder, train, held_out):
    results = [
        errors(brute_force.fit_ridge(train, alpha), train, held_out) for alpha in ALPHAS
    ]
    best_idx = int(np.argmin([test_mse for _, test_mse, _ in results]))
    expected = [
        (i + 1, ALPHAS[i], *result, i == best_idx) for i, result in enumerate(results)
    ]
    assert_same_rows(queries.delay_ridge_sweep(spark, folder), expected)


def test_ridge_polynomial_orders(spark, folder, train, held_out):
    n_inputs = len({slot[0] for slot in train}) + 2
    feature_counts = {1: 1 + n_inputs, 2: 1 + n_inputs + n_inputs * (n_inputs + 1) // 2}
    expected = [
        (
            order,
            n_features,
            *errors(brute_force.fit_ridge(train, 3.8, order), train, held_out),
        )
        for order, n_features in feature_counts.items()
    ]
    assert_same_rows(
        queries.delay_ridge_orders(spark, folder), expected, tolerance=1e-7
    )


def test_ridge_weights(spark, folder, train):
    predict = brute_force.fit_ridge(train, 3.8)
    intercept = predict("unseen", 0, 0)
    expected = [
        ("intercept", None, intercept),
        ("hour_depart", None, predict("unseen", 1, 0) - intercept),
        ("hour_arrive", None, predict("unseen", 0, 1) - intercept),
        *(
            (f"airport_{code}", airport, predict(airport, 0, 0) - intercept)
            for code, airport in enumerate(sorted({slot[0] for slot in train}))
        ),
    ]
    assert_same_rows(queries.delay_ridge_weights(spark, folder), expected)


def test_validation_split_is_near_thirty_percent_in_every_stratum(spark, folder, train):
    split = queries.slot_validation_split(spark, folder).toPandas()
    assert_same_rows(split[SLOT_COLUMNS].itertuples(index=False), train)
    is_validation = split["role"] == "validation"
    for strata in (
        np.zeros(len(split)),
        split["dest_airport"],
        split["hour_depart"] // 3600,
    ):
        for _, mask in is_validation.groupby(strata):
            assert abs(mask.sum() - 0.3 * len(mask)) <= 1 + 5 * math.sqrt(
                0.21 * len(mask)
            )


def test_training_selects_and_reports_model_with_lowest_validation_mse(
    spark, folder, train, held_out
):
    result = queries.delay_model_train(spark, folder).toPandas()
    fit, validation = (
        filter_slots(result, "role", role) for role in ("fit", "validation")
    )
    assert_same_rows(fit + validation, train)
    assert_same_rows(filter_slots(result, "role", "test"), held_out)
    alpha = min(
        ALPHAS,
        key=lambda a: mean_squared_error(brute_force.fit_ridge(fit, a), validation),
    )
    predict = brute_force.fit_ridge(fit, alpha)
    assert set(result["alpha"]) == {alpha}
    expected = [
        predict(*slot) for slot in result[SLOT_COLUMNS[:3]].itertuples(index=False)
    ]
    assert list(result["predicted"]) == pytest.approx(expected, abs=1e-8)

    counts = [
        len(query_duckdb(folder, stage))
        for stage in (sql.FLIGHTS_IMPORT, sql.FLIGHTS_CLEAN)
    ]
    sizes = len(train), len(held_out), len({slot[0] for slot in train})
    summary = (
        *counts,
        2025,
        1,
        *sizes,
        20,
        alpha,
        *errors(predict, validation, held_out),
    )
    assert_same_rows(queries.delay_end_to_end(spark, folder), [summary])


def test_standardized_regularization_path(
    spark, folder, held_out, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "new_work_dir", lambda *_: str(tmp_path))
    ridge_path = queries.delay_model_train_standardized(spark, folder).toPandas()
    saved = scan_table(spark, f"{tmp_path}/train/predictions").toPandas()
    fit, validation, test = (
        filter_slots(saved, "role", r) for r in ("fit", "validation", "test")
    )
    assert len(test) > len(held_out)
    models = [
        brute_force.fit_ridge(fit, step / 5, standardize=True) for step in range(21)
    ]
    expected = [mean_squared_error(predict, validation) for predict in models]
    assert list(ridge_path["validation_mse"]) == pytest.approx(expected)
    (best_idx,) = ridge_path.index[ridge_path["is_best"]]
    assert best_idx == np.argmin(expected)
    assert ridge_path["test_mse"].dropna().item() == pytest.approx(
        mean_squared_error(models[best_idx], test)
    )
    assert load_model(spark, f"{tmp_path}/train/model").design.standardize


def test_held_out_labels_do_not_leak_into_model(spark, tmp_path):
    slots = queries.delay_slots(spark, tables("sf0.001"))
    perturbed = slots.withColumn(
        "mean_delay", F.expr("if(split = 'test', 99, mean_delay)")
    )
    weights = []
    for df in (slots, perturbed):
        training.train_delay_model(df, str(tmp_path), training.DELAY_DESIGN, ALPHAS)
        weights.append(rows(model_table(spark, load_model(spark, f"{tmp_path}/model"))))
    assert_same_rows(*weights)


def test_prediction_line(spark, folder, train, held_out, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "new_work_dir", lambda *_: str(tmp_path))
    line = queries.delay_prediction_line(spark, folder).toPandas().sort_values("point")
    predict = brute_force.fit_ridge(train, 3.8)
    actual = np.array([slot[-1] for slot in held_out])
    predicted = [predict(*slot[:-1]) for slot in held_out]
    coefficients, covariance = np.polyfit(actual, predicted, 1, cov=True)
    grid = np.vander(np.linspace(actual.min(), actual.max(), 100), 2)
    assert line["actual"].to_numpy() == pytest.approx(grid[:, 0])
    assert line["fitted"].to_numpy() == pytest.approx(grid @ coefficients)
    (line_coefficients,) = line[["slope", "intercept"]].drop_duplicates().to_numpy()
    assert line_coefficients == pytest.approx(coefficients)
    t = (
        (line["band_high"] - line["band_low"])
        / 2
        / np.sqrt((grid @ covariance * grid).sum(axis=1))
    )
    for t_value in (t.min(), t.max()):
        assert brute_force.student_t_two_sided_p_value(
            t_value, len(actual) - 2
        ) == pytest.approx(0.05)
    for axis in ("actual", "predicted"):
        assert scan_table(spark, f"{tmp_path}/{axis}").toPandas()[
            "n_values"
        ].sum() == len(actual)


def test_models_per_origin(spark, folder):
    expected = []
    for key, group in query_duckdb(folder, sql.SLOTS_PER_ORIGIN).groupby(
        list(training.MODEL_GROUP_COLUMNS)
    ):
        train, test = (
            filter_slots(group, "split", split) for split in ("train", "test")
        )
        if train and test:
            sizes = len(train), len(test), len({slot[0] for slot in train})
            expected.append(
                (
                    *key,
                    *sizes,
                    *errors(brute_force.fit_ridge(train, 3.8), train, test)[1:],
                )
            )
    assert_same_rows(
        queries.delay_models_per_origin(spark, folder), expected, tolerance=1e-7
    )


def test_newly_trained_model_scores_requests_for_known_destinations(
    spark, folder, train
):
    predict = brute_force.fit_ridge(train, 3.8)
    known_airports = {slot[0] for slot in train}
    responses = rows(queries.delay_train_then_score(spark, folder))
    assert len(responses) == len(query_duckdb(folder, "FROM delay_requests"))
    for _, airport, _, _, status, departure, arrival, prediction in responses:
        if status != "missing_field":
            assert (status == "unknown_airport") == (airport not in known_airports)
        expected = (
            round(predict(airport, departure, arrival), 2) if status == "ok" else None
        )
        assert prediction == expected


def test_approximate_quartiles_are_within_rank_error_bound(spark, folder):
    flights = query_duckdb(
        folder, f"FROM ({sql.FLIGHTS_IMPORT}) WHERE departure_delay IS NOT NULL"
    )
    actual = {
        row["origin"]: row
        for row in queries.delay_quartiles_approx(spark, folder).collect()
    }
    assert set(actual) == set(flights["org_airport"])
    for origin, delays in flights.groupby("org_airport")["departure_delay"]:
        sorted_delays, n = sorted(delays), len(delays)
        assert actual[origin][1:5] == pytest.approx(
            (n, delays.mean(), sorted_delays[0], sorted_delays[-1])
        )
        for p, value in zip((0.25, 0.5, 0.75), actual[origin][5:]):
            low = max(math.floor((p - 0.001) * n), 1)
            high = min(math.ceil((p + 0.001) * n) + 1, n)
            assert sorted_delays[low - 1] <= value <= sorted_delays[high - 1]


def test_train_save_load_and_score_with_high_cardinality_destinations(spark, tmp_path):
    n_destinations = 250_000
    slots = spark.range(2 * n_destinations).selectExpr(
        "'train' AS split",
        "concat('D', id DIV 2) AS dest_airport",
        "int(id % 2 * 3600) AS hour_depart",
        "0 AS hour_arrive",
        "double(id DIV 2 % 10 + id % 2) AS mean_delay",
    )
    save_model(spark, training.fit_delay_model(slots, alpha=2.0), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert model.levels.rows == n_destinations
    requests = spark.range(n_destinations + 1).selectExpr(
        "id AS request_id",
        "concat('d', id) AS arrival_airport",
        "'0100' AS departure_time",
        "'0000' AS arrival_time",
    )
    # With two slots per destination and alpha=2, ridge shrinks each one halfway to the mean.
    abs_error = (
        "abs(predicted_departure_delay_minutes - (5.5 + (request_id % 10 - 4.5) / 2))"
    )
    responses = scoring.score_requests(requests, model).groupBy("status")
    summary_df = responses.agg(F.count("*"), F.max(F.expr(abs_error)))
    assert_same_rows(
        summary_df, [("ok", n_destinations, 0.0), ("unknown_airport", 1, None)]
    )


def test_standardized_training_rejects_multiple_periods(spark, tmp_path):
    flights = [
        (year, 1, 5, 1, "LAX", "SFO", 830, 834, 4, 1000, 1004, 4)
        for year in (2024, 2025)
    ]
    ingest.save_flights(frame(spark, FLIGHT_SCHEMA, *flights), f"{tmp_path}/clean")
    with pytest.raises(DataError, match="2 year"):
        training.run_standardized_training(
            spark, f"{tmp_path}/clean", f"{tmp_path}/train"
        )


def test_forecast_uses_latest_saved_model_from_earlier_month(spark, folder):
    def to_seconds(hhmm):
        is_valid = hhmm == 2400 or (0 <= hhmm < 2400 and hhmm % 100 < 60)
        return hhmm // 100 % 24 * 3600 + hhmm % 100 * 60 if is_valid else None

    models = {}
    slots = query_duckdb(folder, sql.SLOTS_PER_ORIGIN).groupby(
        list(training.MODEL_GROUP_COLUMNS)
    )
    for (origin, *period), group in slots:
        if train := filter_slots(group, "split", "train"):
            known_airports = {slot[0] for slot in train}
            models.setdefault(origin, {})[tuple(period)] = (
                known_airports,
                brute_force.fit_ridge(train, 3.8),
            )

    forecasts = queries.delay_forecast_per_origin(spark, folder).collect()
    flights = load_table(spark, folder, "flights").select(*forecast.SCHEDULE_COLUMNS)
    assert_same_rows(
        flights, [row[: len(forecast.SCHEDULE_COLUMNS)] for row in forecasts]
    )
    for row in forecasts:
        prior_months = [
            month
            for month in models.get(row.origin, ())
            if month < (row.year, row.month)
        ]
        assert (row.model_year, row.model_month) == max(
            prior_months, default=(None, None)
        )
        times = (row.crs_dep_time, row.crs_arr_time)
        expected = ("no_model", None)
        if prior_months:
            known_airports, predict = models[row.origin][max(prior_months)]
            if None in (row.dest, *times):
                expected = "missing_field", None
            elif row.dest not in known_airports:
                expected = "unknown_airport", None
            elif None in map(to_seconds, times):
                expected = "bad_time", None
            else:
                expected = "ok", pytest.approx(
                    predict(row.dest, *map(to_seconds, times)), abs=1e-4
                )
        assert (row.status, row.predicted) == expected


def test_forecast_raises_without_saved_models(spark, tmp_path):
    with pytest.raises(MissingInputError):
        forecast.forecast_delays(
            load_table(spark, tables("sf0.001"), "flights"), str(tmp_path)
        )
