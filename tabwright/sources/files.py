"""Path utilities and small-file I/O through the Hadoop FileSystem API that Spark uses."""

import json
import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from itertools import islice
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tabwright.errors import MissingInputError, OutputConflictError

_CHUNKS_PER_WRITE = 10_000

_temp_folders: set[str] = set()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with Spark's default file system and working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`, which may be a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def require_input(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `MissingInputError` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"input not found: {path}")
    return path


def require_safe_overwrite(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise if it holds data that is not previous Spark output.

    Spark clears a folder before overwriting it, so a mistyped path could delete unrelated files.
    """
    has_data = is_file(spark, path) or exists(spark, f"{path}/*")
    if has_data and not exists(spark, f"{path}/{{_SUCCESS,_temporary,part-*}}"):
        raise OutputConflictError(
            f"not overwriting {path}: Spark did not write what is there"
        )
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that Spark would read at `path`."""
    return sorted(
        map(unquote, spark.read.text(require_input(spark, path)).inputFiles())
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder. It is deleted on application exit; `parent` is not."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temp_folders.add(path)
    return path


def delete_temp_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder from `create_temp_folder` before exit. Any other path raises `KeyError`."""
    _temp_folders.remove(path)
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` bytes from the start of a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def write_text(spark: SparkSession, path: str, chunks: Iterable[str]) -> None:
    """Stream text chunks to a single file."""
    fs, hadoop_path = _resolve_path(spark, path)
    chunks = iter(chunks)
    with closing(fs.create(hadoop_path, True)) as stream:
        while batch := list(islice(chunks, _CHUNKS_PER_WRITE)):
            stream.write("".join(batch).encode())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write one JSON document to a single file."""
    write_text(spark, path, [json.dumps(document, indent=2)])


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file containing a single JSON document."""
    fs, hadoop_path = _resolve_path(spark, require_input(spark, path))
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
