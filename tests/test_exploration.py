"""Exploring CSV files of unknown schema. The small files here are made up for the tests."""

import numpy as np
import pytest

from tabwright.exploration.report import run_exploration
from tabwright.sources.tables import scan_table
from tests.support import assert_same_rows, connect_duckdb, query_duckdb, tables

NO_NUMBERS, NO_LEVELS = (None,) * 7, (None,) * 3


def test_builds_summary_and_charts_from_files_with_different_column_orders(
    spark, tmp_path
):
    source = tmp_path / "in"
    output = f"{tmp_path}/out"
    source.mkdir()
    (source / "a.csv").write_text(
        'size.cm,code,note,gap\n1,007," b\n",\n2,12,None,NA\n'
    )
    (source / "b.csv").write_text(
        'gap,note,code,size.cm\nNaN,"",12,6\n,NA,3,-Infinity\n'
    )
    assert_same_rows(
        run_exploration(spark, str(source), output, bins=2),
        [
            (
                "size.cm",
                "numeric",
                4,
                0,
                3.0,
                7**0.5,
                1.0,
                1.5,
                2.0,
                4.0,
                6.0,
                *NO_LEVELS,
            ),
            ("code", "text", 4, 0, *NO_NUMBERS, 3, "12", 2),
            ("note", "text", 2, 2, *NO_NUMBERS, 2, " b\n", 1),
            ("gap", "numeric", 0, 4, *NO_NUMBERS, *NO_LEVELS),
        ],
    )
    expected_bins = [("size.cm", 0, 1.0, 3.5, 2), ("size.cm", 1, 3.5, 6.0, 1)]
    assert_same_rows(scan_table(spark, f"{output}/histograms"), expected_bins)
    for name, count in {"value_counts": 5, "boxes": 1, "correlations": 1}.items():
        assert scan_table(spark, f"{output}/{name}").count() == count


@pytest.mark.parametrize(("content", "kind"), [("a\nx\n", "text"), ("a\n", "numeric")])
def test_handles_file_without_numeric_values(spark, tmp_path, content, kind):
    (tmp_path / "in.csv").write_text(content)
    (row,) = run_exploration(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out").collect()
    assert row.kind == kind and scan_table(spark, f"{tmp_path}/out/boxes").count() == 0


def test_wide_table_summary_matches_pandas(spark, tmp_path):
    connect_duckdb(tables("sf0.001")).execute(
        f"COPY subscribers TO '{tmp_path}/in.csv'"
    )
    pandas_df = query_duckdb(tables("sf0.001"), "FROM subscribers").replace(
        {"": None, "NA": None}
    )
    null_markers = ["", "NA", "nan"]
    summary = run_exploration(
        spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", 30, null_markers
    ).collect()
    assert sorted(row.column_name for row in summary) == sorted(pandas_df.columns)
    for row in summary:
        values = pandas_df[row.column_name].dropna()
        assert (row.n_present, row.n_missing) == (
            len(values),
            len(pandas_df) - len(values),
        )
        if values.dtype == object:
            assert (row.n_levels, row.top_level) == (
                values.nunique(),
                values.mode().min(),
            )
        else:
            expected = np.quantile(values, [0.25, 0.5, 0.75])
            assert (row.q1, row["median"], row.q3) == pytest.approx(expected)
