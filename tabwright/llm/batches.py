"""Utilities for running NumPy kernels over size-bounded Arrow batches of documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tabwright.llm.arrays import lengths_to_offsets
from tabwright.operators.columns import require_columns

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[..., Sequence[pa.Array | np.ndarray]]

# Kernels need roughly 30x their input size in working memory.
BATCH_BYTES = 2 * 1024 * 1024

# Fixed overhead added to each row's size, so that batches of very small rows are also bounded.
_ROW_OVERHEAD_BYTES = 256


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return (
            4 * values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
    return pc.binary_length(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Batches:
    """Split and merge batches so that each ends at the row where `column` reaches `max_bytes`."""
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        byte_offsets = lengths_to_offsets(_estimate_row_bytes(batch[column]))
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            buffered.append(batch.slice(start, end - start))
            remaining_bytes = remaining_bytes - (
                byte_offsets[end] - byte_offsets[start]
            )
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], max_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_rows: int) -> Batches:
    """Merge batches of narrow rows until each has at least `min_rows`. The last may be smaller."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffered)


def append_columns(
    df: DataFrame, kernel: Kernel, schema: str, input_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Append the columns that `kernel` computes from `input_cols`, replacing any of the same name.

    Batches are sized by the first input column.
    """
    added_schema = StructType.fromDDL(schema)
    column_names = [name.lower() for name in df.columns]
    require_columns(df.toDF(*column_names), input_cols)
    input_aliases = [str(column_names.index(name)) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name not in added_schema.names
    ]
    fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]

    # Alias columns by position, since names may contain dots or be duplicated.
    output_schema = StructType(
        [StructField(str(i), field.dataType) for i, field in enumerate(fields)]
    )

    def apply_kernel(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, input_aliases[0]):
            columns = [
                *batch.select(passthrough_indices).columns,
                *kernel(*batch.select(input_aliases).columns),
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    result_df = df.toDF(*map(str, range(len(column_names)))).mapInArrow(
        apply_kernel, output_schema
    )
    return result_df.toDF(*(field.name for field in fields))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of `text` in bytes, which operators use to choose a shard count."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
