"""Aggregate flights into schedule slots, the input rows of the delay model.

A slot is a combination of destination, scheduled departure time and scheduled arrival time.
`hour_depart` and `hour_arrive` hold those times as seconds since midnight.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.times import (
    date_from_parts,
    timestamp_from_hhmm,
    hhmm_to_seconds,
    extract_time_features,
)
from tabwright.models.encoding import (
    assemble_features,
    label_encode,
    lookup_codes,
    one_hot,
)
from tabwright.models.polynomials import sparse_polynomial_terms, term_count
from tabwright.models.splits import temporal_split
from tabwright.operators.aggregates import means_by_key
from tabwright.operators.columns import coerce_numeric
from tabwright.operators.filters import drop_nulls, filter_below, filter_equals

SLOT_TIME_COLUMNS = ("hour_depart", "hour_arrive")
SLOT_KEYS = ("dest_airport", *SLOT_TIME_COLUMNS)

# Delays of at least this many minutes are outliers: disruptions the schedule cannot predict.
DELAY_LIMIT = 60

# Day of the month used as the train/test split cutoff.
CUTOFF_DAY = 23


def derive_time_features(raw_df: DataFrame) -> DataFrame:
    """Derive each reported flight's date, departure timestamp, weekday and times in seconds."""
    return (
        raw_df.withColumn(
            "flight_date", date_from_parts("year", "month", "day_of_month")
        )
        .withColumn(
            "scheduled_departure", timestamp_from_hhmm("flight_date", "crs_dep_time")
        )
        .transform(coerce_numeric, ["dep_time", "arr_time"])
        .select(
            "carrier",
            "flight_num",
            "origin",
            "dest",
            "flight_date",
            "scheduled_departure",
            extract_time_features("scheduled_departure")["weekday"].alias("weekday"),
            hhmm_to_seconds("crs_dep_time").alias("hour_depart"),
            hhmm_to_seconds("crs_arr_time").alias("hour_arrive"),
            hhmm_to_seconds("dep_time").alias("departure_seconds"),
            hhmm_to_seconds("arr_time").alias("arrival_seconds"),
        )
    )


def filter_schedulable_flights(flights: DataFrame) -> DataFrame:
    """Keep flights that can be assigned to a slot, adding the slot times and `departure_date`.

    A flight needs a valid date, a destination, valid scheduled times and a delay below
    `DELAY_LIMIT`. A departure at 2400 rolls over to the next day.
    """
    day_offset = (F.col("scheduled_departure") == 2400).cast("int")
    flights_with_times = filter_below(
        flights, "departure_delay", DELAY_LIMIT
    ).withColumns(
        {
            "departure_date": F.date_add(
                date_from_parts("year", "month", "day"), day_offset
            ),
            "hour_depart": hhmm_to_seconds("scheduled_departure"),
            "hour_arrive": hhmm_to_seconds("scheduled_arrival"),
        }
    )
    return drop_nulls(flights_with_times, ["departure_date", *SLOT_KEYS])


def build_slots(
    cleaned_flights: DataFrame, by: Sequence[str] = (), boundary: str = "drop"
) -> DataFrame:
    """Compute the flight count, mean delay and mean weekday per `by` group, `split` and slot.

    `boundary` controls how flights on the cutoff day are handled.
    """
    cutoff = date_from_parts("year", "month", F.lit(CUTOFF_DAY))
    flights = temporal_split(
        filter_schedulable_flights(cleaned_flights), "departure_date", cutoff, boundary
    )
    return means_by_key(
        flights.withColumn("weekday", F.weekday("departure_date")),
        [*by, "split", *SLOT_KEYS],
        {"departure_delay": "mean_delay", "weekday": "mean_weekday"},
        count="n_flights",
    )


def filter_train_slots(slots: DataFrame) -> DataFrame:
    """Return the slots in the training split (before the cutoff day)."""
    return filter_equals(slots, {"split": "train"})


def filter_test_slots(slots: DataFrame) -> DataFrame:
    """Return the slots in the test split (after the cutoff day)."""
    return filter_equals(slots, {"split": "test"})


def _encode_destinations(slots: DataFrame) -> tuple[DataFrame, int]:
    """Return the slots with `dest_code` from the training dictionary, and the dictionary size."""
    dictionary = label_encode(filter_train_slots(slots), "dest_airport")
    encoded_df = lookup_codes(
        slots.select("split", *SLOT_KEYS), "dest_airport", dictionary, "dest_code"
    )
    return encoded_df, dictionary.count()


def build_feature_vectors(slots: DataFrame) -> DataFrame:
    """Build each slot's `features`: one-hot training destinations, then the two scheduled times."""
    encoded_df, n_destinations = _encode_destinations(slots)
    one_hot_df = encoded_df.withColumn(
        "indicators", one_hot("dest_code", n_destinations)
    )
    return assemble_features(one_hot_df, ["indicators", *SLOT_TIME_COLUMNS]).drop(
        "indicators"
    )


def build_polynomial_terms(slots: DataFrame, order: int = 2) -> DataFrame:
    """Return each slot's non-zero polynomial terms, with the total number of terms as `width`."""
    encoded_df, n_destinations = _encode_destinations(slots)
    time_features = [
        (F.lit(n_destinations + i), F.col(name))
        for i, name in enumerate(SLOT_TIME_COLUMNS)
    ]
    n_features = n_destinations + len(time_features)
    terms = sparse_polynomial_terms(
        encoded_df, [(F.col("dest_code"), F.lit(1)), *time_features], n_features, order
    )
    width = F.lit(term_count(n_features, order)).cast("bigint")
    return terms.drop("dest_code").withColumn("width", width)
