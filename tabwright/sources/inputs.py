"""Read job inputs from Parquet tables or CSV files with a header."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.errors import ConfigurationError
from tabwright.plans.concurrency import write_together
from tabwright.plans.workspace import new_work_dir, stage_as_parquet
from tabwright.sources.csv_files import read_typed_csv
from tabwright.sources.files import list_data_files, exists, read_first_bytes
from tabwright.sources.tables import scan_table, table_path

# Session property that forces all inputs to 'parquet' or 'csv', overriding format detection.
INPUT_FORMAT = "spark.tabwright.inputFormat"

_PARQUET_MAGIC = b"PAR1"


def names_parquet(path: str) -> bool:
    """Return whether `path` has a `.parquet` extension."""
    return path.rstrip("/").endswith(".parquet")


def is_parquet_input(spark: SparkSession, path: str) -> bool:
    """Detect Parquet from `INPUT_FORMAT`, else the extension or the first file's magic bytes."""
    input_format = spark.conf.get(INPUT_FORMAT, "")
    if input_format not in ("", "parquet", "csv"):
        raise ConfigurationError(
            f"{INPUT_FORMAT} must be 'parquet' or 'csv', not {input_format!r}"
        )
    if input_format or names_parquet(path):
        return input_format != "csv"
    files = list_data_files(spark, path)
    return (
        bool(files)
        and read_first_bytes(spark, files[0], len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    )


def read_input(
    spark: SparkSession, path: str, schema: str, *, reused: bool = False, **csv_options
) -> DataFrame:
    """Read a Parquet table with its stored schema, or CSV with the given `schema`.

    Set `reused` for inputs scanned multiple times: CSV is then fully parsed once and staged as Parquet.
    """
    if is_parquet_input(spark, path):
        return scan_table(spark, path)
    df = read_typed_csv(spark, path, schema, **csv_options)
    return stage_as_parquet(df, "input") if reused else df


def ensure_parquet_folder(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, str],
    null_text: str | None = None,
) -> str:
    """Return a folder with the given tables as Parquet, converting any stored as `<name>.csv`.

    Queries scan a table many times, so CSV is parsed once and staged in a work folder. If there is
    nothing to convert, `folder` is returned unchanged.
    """
    table_paths = {
        name: path
        for name in schemas
        for path in (f"{folder}/{name}.csv", table_path(folder, name))
        if exists(spark, path)
    }
    if all(map(names_parquet, table_paths.values())):
        return folder
    read = partial(read_input, spark, null_text=null_text)
    staging_dir = new_work_dir(spark, "tables")
    loaders = {
        f"{name}.parquet": partial(read, path, schemas[name])
        for name, path in table_paths.items()
    }
    write_together(spark, loaders, staging_dir)
    return staging_dir
