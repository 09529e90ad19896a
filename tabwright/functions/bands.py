"""Bucket numeric values into labeled ranges."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column

# Maps each label to its inclusive lower bound. The next band's bound is the exclusive upper bound.
Bands = Mapping[str, float]


def assign_band(value: ColumnOrName, bands: Bands) -> Column:
    """Return a value's band label, or null for null, NaN and values below the lowest band."""
    value = as_column(value)
    label = F.when(F.isnan(value), F.lit(None).cast("string"))
    for name in sorted(bands, key=bands.get, reverse=True):
        label = label.when(value >= bands[name], name)
    return label
