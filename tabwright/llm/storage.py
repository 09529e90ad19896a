"""Materialization of intermediate tables in shared storage, and raw file I/O for tasks."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from tabwright.plans.workspace import new_work_dir
from tabwright.sources.files import delete_temp_folder
from tabwright.sources.tables import scan_table

# Shuffle files are not needed once a table is written, and no kernel needs larger Arrow batches.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write `df` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    work_dir = new_work_dir(spark, label)
    original_conf = {key: spark.conf.get(key) for key in _MATERIALIZE_CONF}
    try:
        for key, value in _MATERIALIZE_CONF.items():
            spark.conf.set(key, value)
        writer = df.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{work_dir}/rows", compression="zstd")
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    materialized_df = scan_table(spark, f"{work_dir}/rows", df.schema)
    _materialized_paths[materialized_df] = work_dir
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Others are ignored."""
    for df in dfs:
        if work_dir := _materialized_paths.pop(df, None):
            delete_temp_folder(df.sparkSession, work_dir)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if urlsplit(path).scheme not in ("", "file"):
        return FileSystem.from_uri(quote(path, safe=":/@"))
    return LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a path or URI for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file, then rename it, so a failed task leaves no partial file at `path`."""
    fs, fs_path = _resolve_filesystem(path)
    parent_dir, _, filename = fs_path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, fs_path)
