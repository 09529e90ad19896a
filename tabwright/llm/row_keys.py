"""Row keys for joining results back to their source rows after a shuffle.

Ids may be null or duplicated, so the join key is the id plus a hash of the text. Rows that match
on both are interchangeable, because no result here depends on any other column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["key_id", "key_hash"]


def _row_key_columns(prefix: str = "") -> dict[str, Column]:
    doc_id = F.coalesce(F.col(f"{prefix}doc_id").cast("long"), F.lit(0))
    return dict(zip(ROW_KEY, [doc_id, F.xxhash64(f"{prefix}text")]))


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the row key columns, followed by `columns`."""
    return docs.select(
        *(key_col.alias(name) for name, key_col in _row_key_columns().items()), *columns
    )


def join_by_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` (at most one row per key) to `docs`, replacing same-named columns."""
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    join_condition = [
        key_col == F.col(f"found.{name}")
        for name, key_col in _row_key_columns("given.").items()
    ]
    joined = (
        docs.drop(*result_columns)
        .alias("given")
        .join(results.alias("found"), join_condition, "left")
    )
    return joined.select("given.*", *(f"found.{name}" for name in result_columns))
