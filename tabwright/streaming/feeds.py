"""A file stream source and sinks that support resuming from a checkpoint.

Each stream's checkpoint is stored inside its output folder. The two must stay consistent, and this
keeps them from being moved or reset separately.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabwright.sources.csv_files import csv_options
from tabwright.sources.files import is_file, require_input
from tabwright.sources.tables import scan_table

# Caps the micro-batch size on a backlog, which limits the work lost if the stream stops.
BATCH_BYTES_PER_CORE = 1 << 30

# State that retains every key is stored on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """The path, format ('parquet', or 'csv' with a header) and batching options of a file stream.

    Without a trigger `interval` such as '1 minute', the stream processes all available files and
    stops; the next run resumes from the checkpoint.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the source files with the given schema."""
        reader = spark.readStream.format(self.file_format).schema(schema)
        if self.file_format == "csv":
            reader = reader.options(**csv_options())
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            cores = spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        path = require_input(spark, self.path)
        if is_file(spark, path):
            # The file source accepts only folders and globs, so wrap a single file in a glob.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        return reader.load(path)

    def append_to(self, df: DataFrame, output: str) -> StreamingQuery:
        """Start appending a stateless stream to a Parquet folder."""
        return self._writer(df, output).format("parquet").start(output)

    def for_each_batch(
        self,
        df: DataFrame,
        output: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `process_batch(batch_df, batch_id)`, which must be idempotent."""
        with _apply_state_defaults(df.sparkSession):
            return (
                self._writer(df, output)
                .outputMode(mode)
                .foreachBatch(process_batch)
                .start()
            )

    def _writer(self, df: DataFrame, output: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
        return writer.trigger(**trigger)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STATE_DEFAULTS` for unset keys. A stream copies the config at startup."""
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write a micro-batch to its own folder, so a replay overwrites it without adding duplicates."""
    df.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")


def read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read all rows written by `write_batch`."""
    return scan_table(spark, output, schema).select(*StructType.fromDDL(schema).names)
