"""Request validation and scoring. The requests and the model are made up for the tests."""

import pytest

from tabwright.errors import MissingInputError
from tabwright.flights import queries, scoring
from tests.support import frame, physical_plan, rows, tables

REQUEST_SCHEMA = "request_id BIGINT, arrival_airport STRING, departure_time STRING, arrival_time STRING"


@pytest.fixture(scope="module")
def airports(spark):
    return frame(spark, "airport STRING, code INT", ("DEN", 0), ("JFK", 1), ("SFO", 2))


@pytest.fixture(scope="module")
def model(spark, airports):
    terms = [
        ("intercept", 7.5),
        ("airport_2", 1.0),
        ("hour_depart", 0.0001),
        ("airport_9", 5.0),
    ]
    return scoring.build_served_model(
        airports, frame(spark, "term STRING, weight DOUBLE", *terms)
    )


def test_valid_requests_are_normalized_and_missing_weights_default_to_zero(
    spark, model
):
    requests = frame(
        spark,
        REQUEST_SCHEMA,
        (1, "SFO", "0100", "0200"),
        (2, " jfk\t", " 0000", "2359"),
    )
    assert rows(scoring.score_requests(requests, model)) == [
        (1, "SFO", "0100", "0200", "ok", 3600, 7200, 8.86),
        (2, "JFK", " 0000", "2359", "ok", 0, 86340, 7.5),
    ]


@pytest.mark.parametrize(
    ("fields", "status"),
    [
        ((None, None, None), "missing_field"),
        (("ZZZ", "0830", None), "missing_field"),
        (("ZZZ", "830", "1015"), "unknown_airport"),
        (("", "0830", "1015"), "unknown_airport"),
        (("SFO", "830", "2500"), "departure_format"),
        (("SFO", "08ab", "1015"), "departure_format"),
        (("SFO", "2400", "1015"), "departure_hour"),
        (("SFO", "0860", ""), "departure_minute"),
        (("SFO", "0830", ""), "arrival_format"),
        (("SFO", "0830", "2560"), "arrival_hour"),
        (("SFO", "0830", "0960"), "arrival_minute"),
    ],
)
def test_invalid_request_returns_first_validation_error_and_null_outputs(
    spark, model, fields, status
):
    (response,) = rows(
        scoring.score_requests(frame(spark, REQUEST_SCHEMA, (1, *fields)), model)
    )
    assert response[4:] == (status, None, None, None)


def test_scoring_raises_when_model_is_missing(spark, airports, tmp_path):
    with pytest.raises(MissingInputError):
        scoring.build_served_model(airports, frame(spark, "term STRING, weight DOUBLE"))
    with pytest.raises(MissingInputError, match="model"):
        scoring.run_scoring(
            spark, "requests.csv", str(tmp_path), str(tmp_path / "responses")
        )


def test_scoring_plan_has_no_shuffle_or_python_udf(spark):
    plan = physical_plan(queries.requests_score(spark, tables("sf0.001")))
    assert "partitioning" not in plan.lower() and "Python" not in plan
