"""Size thresholds for choosing an execution plan. They never affect results.

Each can be set like any Spark property, for example `--conf spark.tabwright.hotKeyRows=1000000`.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer session property with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A table whose measured size is below this may be broadcast or processed in a single task.
SMALL_TABLE_BYTES = Setting("spark.tabwright.smallTableBytes", 16 * 1024 * 1024)

# A join key that produces more rows than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.tabwright.hotKeyRows", 20_000)

# If a join's fan-out exceeds this factor, its input is first repartitioned evenly across all tasks.
FAN_OUT = Setting("spark.tabwright.fanOut", 16)

# An uploaded file larger than this has its lines parsed by multiple tasks.
LARGE_FILE_BYTES = Setting("spark.tabwright.largeFileBytes", 1024 * 1024)

# Exact quantile computation narrows a value range to this many rows before sorting it.
QUANTILE_SORT_ROWS = Setting("spark.tabwright.quantileSortRows", 50_000)
