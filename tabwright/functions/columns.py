"""Helpers for safely referencing columns whose names come from file headers or data values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a name with backticks so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column. An existing Column is returned unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def as_columns(values: Iterable[ColumnOrName]) -> list[Column]:
    """Apply `as_column` to each value."""
    return [as_column(value) for value in values]
