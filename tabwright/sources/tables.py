"""Read and write path-based Parquet tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.functions.columns import as_column, as_columns
from tabwright.sources.files import require_input, require_safe_overwrite


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in a source folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. An explicit schema skips inference and allows an empty table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(require_input(spark, path))


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from a source folder."""
    return scan_table(spark, table_path(folder, name))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` and return the stored rows. The write is idempotent."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(
        require_safe_overwrite(df.sparkSession, path)
    )
    stored_df = scan_table(df.sparkSession, path, df.schema)
    return stored_df.select(*as_columns(df.columns)) if partition_by else stored_df


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df`, leaving all others untouched.

    The data is not repartitioned first, so a large partition is written by many tasks.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def insert_select(
    df: DataFrame, path: str, schema: str, column_map: Mapping[str, str] | None = None
) -> None:
    """Append rows to a table with the given schema, creating it if needed.

    Each column of `schema` is populated from the `df` column mapped to it in `column_map` (source
    to target), or else from the column of the same name, and cast to the declared type.
    """
    source_by_target = {target: source for source, target in (column_map or {}).items()}
    typed_columns = [
        as_column(source_by_target.get(field.name, field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    df.select(*typed_columns).write.mode("append").parquet(path)
