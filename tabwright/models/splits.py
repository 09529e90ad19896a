"""Training, validation and test splits."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column, as_columns

_HASH_BUCKETS = 1 << 30


def temporal_split(
    df: DataFrame,
    ts: ColumnOrName,
    cutoff: Column | datetime.date,
    boundary: str = "drop",
) -> DataFrame:
    """Add `split`: 'train' before the cutoff date and 'test' after it. Null dates are dropped.

    `boundary` controls how rows on the cutoff date are handled: 'drop', 'train' or 'test'.
    """
    if boundary not in ("drop", "train", "test"):
        raise ValueError(
            f"boundary must be 'drop', 'train' or 'test', not {boundary!r}"
        )
    days_after = F.datediff(as_column(ts).cast("date"), F.lit(cutoff))
    is_test = days_after >= 0 if boundary == "test" else days_after > 0
    is_included = days_after != 0 if boundary == "drop" else days_after.isNotNull()
    return df.filter(is_included).withColumn(
        "split", F.when(is_test, "test").otherwise("train")
    )


def random_split(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.3, seed: int = 0
) -> DataFrame:
    """Add `role`: 'validation' for about `fraction` of the keys, and 'fit' for the others.

    The split uses a seeded hash of the key, so partitioning, row order and retries never change it.
    """
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), *as_columns(keys)), F.lit(_HASH_BUCKETS)
    )
    return df.withColumn(
        "role", F.when(bucket < fraction * _HASH_BUCKETS, "validation").otherwise("fit")
    )
