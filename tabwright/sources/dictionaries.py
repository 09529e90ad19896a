"""Category dictionaries stored as JSON, one entry per line so they need not fit in memory."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.sources.files import require_input, write_text

# Matches a JSON string and a number, as an object member or a pair. Some tools quote the number.
_ENTRY_PATTERN = r'("(?:[^"\\]++|\\.)*+")\s*+[:,]\s*+"?+(-?+[0-9]++)"?+'


def save_dictionary(
    dictionary_df: DataFrame, path: str, *, as_pairs: bool = False
) -> None:
    """Write a JSON object mapping `level` to `code`, or an array of [level, code] pairs.

    A single file needs a single writer, so entries stream through the driver partition by partition.
    """
    opening, separator, closing = "[,]" if as_pairs else "{:}"
    json_array = F.to_json(F.array("level"))
    level = F.substring(json_array, 2, F.length(json_array) - 2)
    entries_df = dictionary_df.select(F.concat_ws(f"{separator} ", level, "code"))

    def iter_lines() -> Iterator[str]:
        yield opening
        for i, (entry,) in enumerate(entries_df.toLocalIterator()):
            yield (",\n" if i else "\n") + (f"[{entry}]" if as_pairs else entry)
        yield f"\n{closing}\n"

    write_text(dictionary_df.sparkSession, path, iter_lines())


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read `level` and `code` from a dictionary in either format. Entries must not span lines."""
    line = F.col("value")
    is_valid_line = F.regexp_replace(line, _ENTRY_PATTERN, "").rlike(
        r"\A[\[\]{},\s]*+\z"
    )
    levels, codes = (
        F.regexp_extract_all(line, F.lit(_ENTRY_PATTERN), group) for group in (1, 2)
    )
    entries = F.when(
        is_valid_line, F.arrays_zip(levels.alias("level"), codes.alias("code"))
    )
    parse_error = F.raise_error(
        F.concat(F.lit(f"not a dictionary entry in {path}: "), line)
    )
    level = F.from_json(F.concat(F.lit("["), "level", F.lit("]")), "ARRAY<STRING>")[0]
    return (
        spark.read.text(require_input(spark, path))
        .select(F.inline(entries.otherwise(parse_error)))
        .select(level.alias("level"), F.col("code").cast("int"))
    )
