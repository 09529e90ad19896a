"""Stream deduplication that handles arbitrarily late and heavily duplicated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_column


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires 'update' mode.

    `dropDuplicates` would shuffle every copy of a row to one task, whereas partial aggregation
    combines copies before the shuffle. A row is new if its first and last batch timestamps match.
    There is no watermark, so late rows are never dropped and the state retains every distinct row.
    """
    columns = [as_column(name) for name in stream_df.columns]
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .select(*columns)
    )
