"""String normalization, concatenation and value mapping."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column

# The lookbehind keeps matching linear-time on text with long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove surrounding Unicode whitespace. `trim` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(as_column(text), _OUTER_WHITESPACE_PATTERN, "")


def normalize_code(text: ColumnOrName) -> Column:
    """Normalize a user-entered code by stripping whitespace and converting to uppercase."""
    return F.upper(strip_whitespace(text))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true unless the text is null or empty. Whitespace-only text counts as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def concat_label(first: ColumnOrName, *rest: ColumnOrName, sep: str = " ") -> Column:
    """Concatenate parts with a separator. Unlike `concat_ws`, return null if any part is null."""
    parts = [as_column(first)]
    for part in rest:
        parts += [F.lit(sep), as_column(part)]
    return F.concat(*parts)


def recode(
    value: ColumnOrName, mapping: Mapping, *, ignore_case: bool = False
) -> Column:
    """Replace values according to `mapping`, leaving unmapped values unchanged."""
    value = as_column(value)
    lookup_key = F.lower(value) if ignore_case else value
    sources_by_target: dict[object, list] = {}
    for source, target in mapping.items():
        sources_by_target.setdefault(target, []).append(
            source.lower() if ignore_case else source
        )
    recoded = F.when(F.lit(False), value)
    for target, sources in sources_by_target.items():
        recoded = recoded.when(lookup_key.isin(sources), F.lit(target))
    return recoded.otherwise(value)


def parse_yes_no(text: ColumnOrName, yes: str = "Yes", no: str = "No") -> Column:
    """Parse exact matches of `yes` and `no` as true and false; return null for anything else."""
    text = as_column(text)
    return F.when(text == yes, True).when(text == no, False)
