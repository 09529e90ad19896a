"""Lossless I/O for CSV with a header: quotes are doubled, whitespace and newlines are preserved.

A path may be a single file or a folder of files, each with its own column order. Spark can split a
file across tasks only if no value spans lines, so pass `multiline=False` for very large single
files. In that mode, a multiline value raises an error.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabwright.errors import DataError, SchemaError
from tabwright.functions.columns import as_column
from tabwright.functions.numbers import FLOAT_PATTERN
from tabwright.sources.files import escape_glob, require_input, require_safe_overwrite

# Spark reads "" as null when nullValue is empty. A sentinel found in no file keeps them distinct.
_NULL_SENTINEL = f"\uffff{uuid.uuid4().hex}"

# Matches any number of complete fields followed by one with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

# Limits the work per task when an output file is read back without splitting.
ROWS_PER_FILE = 1_000_000

_INTEGER, _REAL, _TEXT = range(3)


def write_csv(df: DataFrame, path: str, *, index: Column | None = None) -> None:
    """Overwrite `path` with CSV files that have a header.

    Null is written as an empty field and an empty string as "". `index`, if given, is written as
    an unnamed leading column.
    """
    if index is not None:
        df = df.select(index.alias(""), "*")
    df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        require_safe_overwrite(df.sparkSession, path),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def csv_options(
    multiline: bool = True, null_text: str | None = None
) -> dict[str, object]:
    """Return reader options that match `write_csv` and reject files with a mismatched header."""
    return {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multiline,
        "nullValue": _NULL_SENTINEL if null_text is None else null_text,
        # Python's float literals. Java's, which `write_csv` emits, are always accepted.
        "nanValue": "nan",
        "positiveInf": "inf",
        "negativeInf": "-inf",
    }


def _build_reader(
    spark: SparkSession, multiline: bool, null_text: str | None = None
) -> DataFrameReader:
    return spark.read.options(**csv_options(multiline, null_text))


class _HeaderGroup(NamedTuple):
    """Files that share the same `header`. An unnamed column appears as ''."""

    header: list[str]
    files: list[str]


def _group_files_by_header(
    spark: SparkSession, path: str, multiline: bool
) -> list[_HeaderGroup]:
    """Group files by their first line, read with Spark. Empty files are skipped."""
    lines_df = spark.read.text(require_input(spark, path))
    line = F.col("value")
    if not multiline:
        has_unclosed_quote = line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
        if (
            malformed_line := lines_df.filter(has_unclosed_quote)
            .agg(F.min(line))
            .first()[0]
        ):
            raise DataError(
                f"{path} has an open quote, so read it as multiline: {malformed_line[:200]}"
            )

    groups = [[path]]
    if len(lines_df.inputFiles()) > 1:
        first_blocks_df = lines_df.filter(
            "_metadata.file_block_start = 0 AND trim(value) != ''"
        )
        hashes_df = first_blocks_df.groupBy("_metadata.file_path").agg(
            F.first(F.xxhash64(line))
        )
        files_by_hash = defaultdict(list)
        for file, header_hash in sorted(hashes_df.collect()):
            files_by_hash[header_hash].append(escape_glob(unquote(file)))
        groups = list(files_by_hash.values()) if len(files_by_hash) > 1 else groups

    def read_header(files: list[str]) -> list[str]:
        first_row = (
            _build_reader(spark, multiline=False)
            .option("header", False)
            .csv(files)
            .head()
        )
        return [name or "" for name in first_row or ()]

    return [_HeaderGroup(read_header(files), files) for files in groups]


def _normalize_column_names(header: Sequence[str]) -> list[str]:
    """Suffix blank and duplicate column names by occurrence, so column order does not matter."""
    counts, names = Counter(), []
    for name in header:
        occurrence = counts[name.lower()]
        names.append(f"{name}_c{occurrence}" if occurrence or not name else name)
        counts[name.lower()] += 1
    return names


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output whose columns match `schema` exactly."""
    return _build_reader(spark, multiline=True).csv(
        require_input(spark, path), schema, mode="FAILFAST"
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    null_text: str | None = None,
    multiline: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read the columns of `schema` as their declared types. Empty fields and `null_text` are null.

    Columns are matched by name, ignoring order and case; the first of any duplicates is used. Extra
    columns, such as a leading index, are dropped. If `strict`, a missing column or a value of the
    wrong type raises an error. Otherwise the column is omitted and the value becomes null.
    """
    target_schema = StructType.fromDDL(schema)
    fields = {field.name.lower(): field for field in target_schema}

    def read_group(group: _HeaderGroup) -> DataFrame:
        names = [name.lower() for name in _normalize_column_names(group.header)]
        missing = [name for name in target_schema.names if name.lower() not in names]
        if missing and strict:
            raise SchemaError(f"{group.files[0]} lacks the columns {missing}")
        return _build_reader(spark, multiline, null_text).csv(
            group.files,
            StructType(
                [fields.get(name, StructField(name, StringType())) for name in names]
            ),
            enforceSchema=True,
            mode="FAILFAST" if strict else "PERMISSIVE",
        )

    group_dfs = map(read_group, _group_files_by_header(spark, path, multiline))
    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), group_dfs
    )
    return df.select(
        *(as_column(name) for name in target_schema.names if name in df.columns)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    na_values: Sequence[str] = ("", "NA"),
    *,
    index_col: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with a header, inferring bigint, double or string from all values of each column.

    Only `na_values` are treated as null, so a category named 'None' is preserved. Spark's built-in
    inference supports just one null marker and would also convert strings to dates and booleans.
    Zero-padded numbers such as '007' remain strings. `index_col` drops the first column. All files
    must have the same column names.
    """
    # The parser handles one null marker and empty strings far more cheaply than a projection.
    null_marker, *extra_markers = [value for value in na_values if value] or [
        _NULL_SENTINEL
    ]
    empty_value = null_marker if "" in na_values else ""

    def read_group(group: _HeaderGroup) -> DataFrame:
        fields = [
            StructField(name, StringType())
            for name in _normalize_column_names(group.header)
        ]
        reader = _build_reader(spark, multiline, null_marker)
        raw_df = reader.csv(
            group.files, StructType(fields), enforceSchema=True, emptyValue=empty_value
        )
        return raw_df.drop(*raw_df.columns[:1]) if index_col else raw_df

    group_dfs = [
        read_group(group) for group in _group_files_by_header(spark, path, multiline)
    ]
    names = group_dfs[0].columns
    if not names:
        raise SchemaError(f"{path} has no header")
    if mismatched := {
        name for df in group_dfs for name in set(df.columns) ^ set(names)
    }:
        raise SchemaError(
            f"only some files of {path} have the columns {sorted(mismatched)}"
        )
    strings_df = reduce(DataFrame.unionByName, group_dfs)
    if extra_markers:
        is_marker = {name: as_column(name).isin(extra_markers) for name in names}
        strings_df = strings_df.select(
            *(F.when(~is_marker[n], as_column(n)).alias(n) for n in names)
        )
    type_codes = strings_df.agg(
        *(F.max(_infer_type(as_column(name))) for name in names)
    ).first()
    return strings_df.select(
        *(
            _cast_to_type(as_column(name), code).alias(name)
            for name, code in zip(names, type_codes)
        )
    )


def _infer_type(column: Column) -> Column:
    return (
        F.when(
            column.rlike(r"\A *+[+-]?+(?:0|[1-9][0-9]*+) *+\z"),
            _infer_integer_type(column),
        )
        .when(column.rlike(r"\A *+[+-]?+0[0-9]"), _TEXT)
        .when(column.rlike(FLOAT_PATTERN), _REAL)
        .when(column.isNotNull(), _TEXT)
    )


def _infer_integer_type(column: Column) -> Column:
    """Classify integers that overflow BIGINT as text, since a double would lose precision."""
    return F.when(column.try_cast("bigint").isNull(), _TEXT).otherwise(_INTEGER)


def _cast_to_type(column: Column, type_code: int | None) -> Column:
    if type_code == _INTEGER:
        return column.cast("bigint")
    if type_code == _REAL:
        return F.nanvl(column.cast("double"), F.lit(None))
    return column
