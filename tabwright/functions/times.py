"""Parse and construct dates, and convert HHMM clock times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def date_from_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build a date from integer parts; return null if it is invalid or outside years 1 to 9999."""
    year = as_column(year)
    month = as_column(month)
    day = as_column(day)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        year.between(1, 9999) & month.between(1, 12),
        F.when(
            day.between(1, 28) | day.between(1, days_in_month),
            F.make_date(year, month, day),
        ),
    )


def parse_us_date(text: ColumnOrName) -> Column:
    """Parse a month/day/year date with optional leading zeros; return null for anything else."""
    text = as_column(text)
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    return F.when(
        text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
        date_from_parts(*(part.try_cast("int") for part in (year, month, day))),
    )


def _hhmm_to_offset_seconds(hhmm: Column) -> Column:
    """Convert a valid HHMM integer to seconds from the start of the day; 2400 maps to 86,400."""
    is_valid = hhmm.between(0, 2400) & (hhmm % 100 < 60)
    return F.when(is_valid, (hhmm / 100).cast("int") * 3600 + hhmm % 100 * 60)


def hhmm_to_seconds(hhmm: ColumnOrName) -> Column:
    """Convert an HHMM integer to seconds since midnight. 2400 maps to 0, invalid times to null."""
    return _hhmm_to_offset_seconds(as_column(hhmm)) % SECONDS_PER_DAY


def timestamp_from_hhmm(date: ColumnOrName, hhmm: ColumnOrName) -> Column:
    """Combine a date and an HHMM integer into a TIMESTAMP_NTZ; 2400 rolls over to the next day."""
    midnight = as_column(date).cast("timestamp_ntz")
    return midnight + _hhmm_to_offset_seconds(as_column(hhmm)).cast("interval second")


def extract_time_features(timestamp: ColumnOrName) -> Column:
    """Extract a struct of `date`, `weekday` (Monday is 0) and `seconds` since midnight."""
    timestamp = as_column(timestamp)
    date = timestamp.cast("date")
    seconds = (
        (timestamp - date.cast("timestamp_ntz")).cast("interval second").cast("int")
    )
    return F.struct(
        date.alias("date"), F.weekday(date).alias("weekday"), seconds.alias("seconds")
    )


def parse_hhmm_strict(text: ColumnOrName) -> Column:
    """Parse a user-entered time into a struct of `seconds` since midnight and `fault`.

    `fault` names the first failed check. After stripping whitespace, the text must be four ASCII
    digits ('format'), with an hour up to 23 ('hour') and a minute up to 59 ('minute').
    """
    digits = F.regexp_extract(as_column(text), r"(?U)\A\s*+([0-9]{4})\s*+\z", 1)
    # Prefixing 1 turns a failed match into a negative number. With a conditional instead, Spark
    # would re-evaluate the regex for every reference to the value.
    hhmm = F.concat(F.lit("1"), digits).cast("int") - 10_000
    error = (
        F.when(hhmm < 0, "format")
        .when(hhmm >= 2400, "hour")
        .when(hhmm % 100 >= 60, "minute")
    )
    seconds = F.when(hhmm < 2400, _hhmm_to_offset_seconds(hhmm))
    return F.struct(seconds.alias("seconds"), error.alias("fault"))
