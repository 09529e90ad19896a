"""Recoding values and casting flags to boolean."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabwright.functions.text import recode, parse_yes_no

# Maps the time zone names found in United States addresses to their labels.
ZONE_LABELS = {
    "America/Adak": "Hawaii-Aleutian Standard Time",
    "America/Anchorage": "Alaska Daylight Time",
    "America/Boise": "Mountain Daylight Time",
    "America/Chicago": "Central Daylight Time",
    "America/Denver": "Mountain Daylight Time",
    "America/Detroit": "Eastern Daylight Time",
    "America/Honolulu": "Hawaii-Aleutian Standard Time",
    "America/Indiana/Indianapolis": "Eastern Daylight Time",
    "America/Indiana/Knox": "Central Daylight Time",
    "America/Indiana/Marengo": "Eastern Daylight Time",
    "America/Indiana/Tell_City": "Central Daylight Time",
    "America/Indiana/Vevay": "Eastern Daylight Time",
    "America/Indiana/Vincennes": "Eastern Daylight Time",
    "America/Indiana/Winamac": "Eastern Daylight Time",
    "America/Kentucky/Louisville": "Eastern Daylight Time",
    "America/Los_Angeles": "Pacific Daylight Time",
    "America/Menominee": "Central Daylight Time",
    "America/New_York": "Eastern Daylight Time",
    "America/Nome": "Alaska Daylight Time",
    "America/North_Dakota/Beulah": "Central Daylight Time",
    "America/North_Dakota/New_Salem": "Central Daylight Time",
    "America/Phoenix": "Mountain Standard Time",
    "America/Puerto_Rico": "Atlantic Standard Time",
    "America/Sitka": "Alaska Daylight Time",
    "America/Toronto": "Eastern Daylight Time",
    "America/Yakutat": "Alaska Daylight Time",
    "Pacific/Honolulu": "Hawaii-Aleutian Standard Time",
}


def recode_values(df: DataFrame, col: str, mapping: Mapping) -> DataFrame:
    """Replace exact matches in a column, leaving other values unchanged."""
    return df.withColumn(col, recode(col, mapping))


def normalize_timezones(
    df: DataFrame, col: str, mapping: Mapping[str, str] = ZONE_LABELS
) -> DataFrame:
    """Map time zone names to labels, case-insensitively. Timestamps are not converted."""
    return df.withColumn(col, recode(col, mapping, ignore_case=True))


def to_boolean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast Yes/No flags to BOOLEAN. Any other string becomes null."""
    return df.withColumns({name: parse_yes_no(name) for name in cols})
