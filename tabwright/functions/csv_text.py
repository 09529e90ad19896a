"""Parse CSV text stored in a column into lines and fields.

`from_csv` is unsuitable: it requires one schema for all rows and silently repairs bad quoting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_csv_lines(content: ColumnOrName) -> Column:
    """Split file content on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    content = as_column(content)
    text = F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Parse a line into an array of unquoted fields, or null if its quoting is malformed."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )
