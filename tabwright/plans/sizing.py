"""Size checks that guard broadcasts and collects."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tabwright.errors import ResultTooLargeError
from tabwright.functions.columns import as_column
from tabwright.plans.workspace import checkpoint
from tabwright.settings import SMALL_TABLE_BYTES

# Practical upper bound on the columns in a schema, or the levels in a column's metadata.
MAX_SCHEMA_ENTRIES = 200_000

# How long to wait for the listener event with the observed metrics before recomputing them.
OBSERVATION_SECONDS = 30

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Measured:
    """A materialised DataFrame of known size. Small ones are held in a single partition."""

    frame: DataFrame
    rows: int
    is_small: bool
    figures: Mapping[str, object] = field(default_factory=dict)

    @cached_property
    def _fetched(self) -> pa.Table:
        return self.frame.toArrow()

    def map_batches(
        self, func: Callable[[Batches], Batches], schema: str
    ) -> "Measured":
        """Apply `func` as in `mapInArrow`. Its output must not be much larger than its input.

        A small table is collected once and processed on the driver, which saves a job per pass.
        """
        if not self.is_small:
            return checkpoint_and_measure(self.frame.mapInArrow(func, schema))
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)
        batches = [
            batch.cast(arrow_schema) for batch in func(iter(self._fetched.to_batches()))
        ]
        table = (
            pa.Table.from_batches(batches) if batches else arrow_schema.empty_table()
        )
        return Measured(
            self.frame.sparkSession.createDataFrame(table, spark_schema),
            len(table),
            True,
        )


class ObservedMetrics:
    """Aggregate metrics collected while `frame` is computed, which avoids an extra scan."""

    def __init__(self, df: DataFrame, **metrics: Column):
        self._table, self._observation = df, Observation()
        self._figures = [metric.alias(name) for name, metric in metrics.items()]
        self.frame = df.observe(self._observation, *self._figures)

    def figures(self) -> dict[str, object]:
        """Return the metrics after the action has run. Rescans if Spark dropped their event."""
        metrics = {}
        thread = threading.Thread(
            target=lambda: metrics.update(self._observation.get), daemon=True
        )
        thread.start()
        thread.join(OBSERVATION_SECONDS)
        return dict(metrics) or self._table.agg(*self._figures).first().asDict()


def _row_bytes(schema: StructType) -> Column:
    size = F.lit(8 * (len(schema) + 1)).cast("long")
    for column in schema:
        value = as_column(column.name)
        if isinstance(column.dataType, ArrayType | MapType | StructType):
            value = value.cast("string")
        elif not isinstance(column.dataType, StringType | BinaryType):
            continue
        size += F.coalesce(F.octet_length(value), F.lit(0))
    return size


def checkpoint_and_measure(df: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint a summary table and measure its size so that callers can choose a query plan.

    Catalyst cannot estimate the output size of an aggregate, so it would shuffle every fact row
    just to join a few group statistics. `metrics` are extra aggregates computed in the same pass.
    """
    observed = ObservedMetrics(
        df, _rows=F.count("*"), _bytes=F.sum(_row_bytes(df.schema)), **metrics
    )
    checkpointed_df = checkpoint(observed.frame)
    metric_values = observed.figures()
    row_count = metric_values.pop("_rows")
    size_bytes = metric_values.pop("_bytes") or 0
    is_small = size_bytes < SMALL_TABLE_BYTES.get(df.sparkSession)
    return Measured(
        checkpointed_df.coalesce(1) if is_small else checkpointed_df,
        row_count,
        is_small,
        metric_values,
    )


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_SCHEMA_ENTRIES
) -> list[Row]:
    """Collect rows used to build a schema. Raises instead of truncating beyond `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ResultTooLargeError(f"more than {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few rows. It has an exact size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
