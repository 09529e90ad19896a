"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabwright.errors import ConfigurationError
from tabwright.sources.files import create_temp_folder
from tabwright.sources.tables import write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"

_setup_lock = threading.RLock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    A local session that names none gets a temporary folder. On a cluster that is an error,
    since no other machine could see such a folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabwright-"))
        return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory, kept until the application ends."""
    return create_temp_folder(spark, get_checkpoint_dir(spark), label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by staging `df` as Parquet, so readers of wide results can prune columns."""
    return write_table(df, f"{new_work_dir(df.sparkSession, label)}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within the context. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
