"""CSV files, tables and dictionaries. The awkward texts here are made up for the tests."""

import json
import math
from dataclasses import replace
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tabwright.errors import MissingInputError, OutputConflictError, SchemaError
from tabwright.sources.csv_files import (
    read_csv,
    read_saved_csv,
    read_typed_csv,
    write_csv,
)
from tabwright.sources.dictionaries import load_dictionary, save_dictionary
from tabwright.sources.inputs import INPUT_FORMAT, read_input
from tabwright.sources.merged_table import MergeOnReadTable
from tabwright.sources.tables import (
    insert_select,
    overwrite_partitions,
    scan_table,
    write_table,
)
from tests.support import assert_same_rows, configured, frame, rows

EDGE_CASE_STRINGS = [
    "",
    None,
    " a ",
    "a,b",
    '"',
    "\\",
    '\\"',
    "x\ny",
    "x\r\ny",
    "#",
    "\u00e9",
    "NA",
    "None",
]
EDGE_CASE_STRINGS += ["\uffff"]


def test_saved_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-300, math.inf, -math.inf, math.nan, None]
    data = [(text, number, text) for text in EDGE_CASE_STRINGS for number in numbers]
    df = frame(spark, "first STRING, number DOUBLE, last STRING", *data)
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_saved_csv(spark, str(tmp_path / "out"), df.schema), data, tolerance=0
    )


def test_read_csv_infers_types_and_applies_only_configured_null_markers(
    spark, tmp_path
):
    path = tmp_path / "in.csv"
    path.write_text(
        "\ufeff,count,share,level,code,day\n"
        '0,1,NA,None,12345678901234567890,2025-01-01\n1,NA,2,"a\nb",1,\n2,3,0.5,NA,2,true\n',
        encoding="utf-8",
    )
    df = read_csv(spark, str(path), index_col=True)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert rows(df) == [
        (1, None, "None", "12345678901234567890", "2025-01-01"),
        (None, 2.0, "a\nb", "1", None),
        (3, 0.5, None, "2", "true"),
    ]


@pytest.mark.parametrize(
    ("markers", "expected"),
    [(["?", "-"], [None, None, "", "NA"]), ([""], ["?", "-", None, "NA"])],
)
def test_read_csv_accepts_custom_null_markers(spark, tmp_path, markers, expected):
    (tmp_path / "in.csv").write_text('id,text\n1,?\n2,-\n3,""\n4,NA\n')
    assert [
        text for _, text in rows(read_csv(spark, str(tmp_path), markers))
    ] == expected


def test_csv_round_trip_is_idempotent(spark, tmp_path):
    df = frame(spark, "id BIGINT, text STRING", *enumerate(EDGE_CASE_STRINGS))
    results = []
    for name in ("first", "second"):
        write_csv(df, str(tmp_path / name), index=F.col("id"))
        df = read_csv(spark, str(tmp_path / name), index_col=True)
        results.append(sorted(rows(df)))
    assert results[0] == results[1]
    assert results[0] == list(
        enumerate(None if text in ("", "NA") else text for text in EDGE_CASE_STRINGS)
    )


def test_typed_csv_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(
        '"",PRICE,Extra,Brand Name\r\n1,9.50,x,""\r\n2,NA,y,\r\n', encoding="utf-8-sig"
    )
    df = read_typed_csv(
        spark, str(path), "`brand name` STRING, price DECIMAL(4,2)", null_text="NA"
    )
    assert rows(df) == [("", Decimal("9.50")), (None, None)]
    with pytest.raises(SchemaError, match="rating"):
        read_typed_csv(spark, str(path), "rating INT")


@pytest.mark.parametrize("multiline", [True, False])
def test_typed_csv_ignores_unnamed_and_duplicate_columns(spark, tmp_path, multiline):
    (tmp_path / "in.csv").write_text(",a,A,\n0,1,2,\n")
    assert rows(read_typed_csv(spark, str(tmp_path), "a INT", multiline=multiline)) == [
        (1,)
    ]


def test_lenient_read_omits_missing_columns_and_pads_short_rows(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\n1\n")
    lenient = read_typed_csv(spark, str(tmp_path), "a INT, b INT, c INT", strict=False)
    assert rows(lenient) == [(1, None)]


@pytest.mark.parametrize("value", ["many", "123.45"])
def test_typed_csv_raises_on_malformed_or_overflowing_value(spark, tmp_path, value):
    (tmp_path / "in.csv").write_text(f"price\n{value}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_typed_csv(spark, str(tmp_path / "in.csv"), "price DECIMAL(4,2)").collect()


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(("before", "after"), [("", ""), (",", ""), ("", ",")])
def test_column_order_is_resolved_per_file_header(
    spark, tmp_path, multiline, before, after
):
    for name, lines in {
        "a.csv": "x,y 1,2",
        "b [2].csv": "y,x 4,3",
        "c.csv": "x,y 5,6",
    }.items():
        (tmp_path / name).write_text(
            "".join(f"{before}{line}{after}\n" for line in lines.split())
        )
    (tmp_path / "empty.csv").touch()
    typed = read_typed_csv(spark, str(tmp_path), "x INT, y INT", multiline=multiline)
    inferred = read_csv(
        spark, str(tmp_path), index_col=bool(before), multiline=multiline
    )
    for df in (typed, inferred.select("x", "y")):
        assert_same_rows(df, [(1, 2), (3, 4), (5, 6)])


def test_mismatched_headers_raise_unless_read_is_lenient(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("z,x\n4,3\n")
    with pytest.raises(SchemaError, match="'y', 'z'"):
        read_csv(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="b.csv"):
        read_typed_csv(spark, str(tmp_path), "x INT, y INT")
    lenient = read_typed_csv(spark, str(tmp_path), "x INT, y INT", strict=False)
    assert_same_rows(lenient, [(1, 2), (3, None)])


def test_zero_padded_numbers_are_inferred_as_strings(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,count,share\n000001,0,0.5\n12,-10,-0.25\n")
    assert rows(read_csv(spark, str(tmp_path))) == [
        ("000001", 0, 0.5),
        ("12", -10, -0.25),
    ]


def test_read_input_detects_format_or_uses_configured_format(spark, tmp_path):
    write_table(frame(spark, "a INT", 1), f"{tmp_path}/table")
    (tmp_path / "misnamed.parquet").write_text("a\n2\n")
    assert rows(read_input(spark, f"{tmp_path}/table", "a INT")) == [(1,)]
    with configured(spark, {INPUT_FORMAT: "csv"}):
        assert rows(read_input(spark, f"{tmp_path}/misnamed.parquet", "a INT")) == [
            (2,)
        ]


@pytest.mark.parametrize("read", [read_csv, scan_table, load_dictionary])
def test_readers_raise_on_missing_input(spark, tmp_path, read):
    with pytest.raises(MissingInputError):
        read(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_writers_only_overwrite_previous_output(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for _ in range(2):
        write(spark.range(1), str(tmp_path / "output"))
    for conflicting_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(OutputConflictError):
            write(spark.range(1), str(conflicting_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_insert_select_renames_casts_and_appends(spark, tmp_path):
    df = frame(spark, "`Unit Price` STRING, id INT", ("1.5", 1))
    path = str(tmp_path / "table")
    for _ in range(2):
        insert_select(
            df, path, "id BIGINT, price DECIMAL(4,2)", {"Unit Price": "price"}
        )
    assert rows(scan_table(spark, path)) == [(1, Decimal("1.50"))] * 2


def test_overwrite_partitions_preserves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_partitions(
        frame(spark, "v STRING, m INT", ("a", 1), ("b", 2)), path, ["m"]
    )
    overwrite_partitions(frame(spark, "v STRING, m INT", ("c", 1)), path, ["m"])
    assert_same_rows(scan_table(spark, path), [("c", 1), ("b", 2)])


@pytest.mark.parametrize("as_pairs", [False, True])
def test_dictionary_round_trip(spark, tmp_path, as_pairs):
    codes = {"b ": 2, "": 0, 'a"\u00e9': 1, '": 7,\n]\\': 3}
    path = tmp_path / "codes.json"
    dictionary = frame(spark, "level STRING, code INT", *codes.items())
    save_dictionary(dictionary, str(path), as_pairs=as_pairs)
    document = json.loads(path.read_text(encoding="utf-8"))
    assert dict(document) == codes and isinstance(document, list) == as_pairs
    (tmp_path / "one-line.json").write_text(json.dumps(document))
    for saved_path in (path, tmp_path / "one-line.json"):
        assert_same_rows(load_dictionary(spark, str(saved_path)), codes.items())


def test_load_dictionary_raises_on_multiline_entry(spark, tmp_path):
    (tmp_path / "codes.json").write_text('{"a":\n0}')
    with pytest.raises(SparkRuntimeException, match="not a dictionary entry"):
        load_dictionary(spark, str(tmp_path)).collect()


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    schema = "key STRING, total BIGINT"
    return MergeOnReadTable(
        spark, str(tmp_path), schema, sum_by_key, keys=["key"], snapshot_every=2
    )


def test_merge_skips_replayed_versions_and_compacts_changes_into_snapshots(
    spark, tmp_path, totals
):
    assert not totals.exists() and rows(totals.read()) == []
    for version in (0, 1, 1, 2, 0, 3):
        totals.merge(frame(spark, totals.schema, ("a", 1), (f"k{version}", 1)), version)
    assert_same_rows(
        totals.read(), [("a", 4), *((f"k{version}", 1) for version in range(4))]
    )
    assert len(list(tmp_path.glob("snapshot-*"))) == 2


def test_uncommitted_merge_is_not_visible_and_can_be_retried(spark, tmp_path, totals):
    change = frame(spark, totals.schema, ("a", 1))
    totals.merge(change)
    change.write.parquet(str(tmp_path / "changes-0000000001"))
    assert rows(totals.read()) == [("a", 1)]
    totals.merge(change)
    assert rows(totals.read()) == [("a", 2)]


def test_read_after_small_merge_combines_only_changed_keys(spark, totals):
    totals.merge(
        frame(spark, totals.schema, (None, 1), *((str(key), 1) for key in range(500)))
    )
    totals.merge(frame(spark, totals.schema, ("7", 1), (None, 1), ("new", 1)))
    row_counts = []
    spy_table = replace(
        totals, combine=lambda df: row_counts.append(df.count()) or totals.combine(df)
    )
    assert_same_rows(spy_table.read().groupBy("total").count(), [(1, 500), (2, 2)])
    assert row_counts == [5]
