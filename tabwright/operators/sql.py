"""DuckDB reference SQL for the operators shared by several queries, used in tests."""

from collections.abc import Sequence


def long_form(
    table: str, cols: Sequence[str], as_type: str, keep: str = "caseorder"
) -> str:
    """Build SQL that unpivots `cols` into `column_name` and `value`."""
    return " UNION ALL ".join(
        f"SELECT {keep}, '{name}' AS column_name, {name}::{as_type} AS value FROM {table}"
        for name in cols
    )


def finite_or_null(expr: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"if(isfinite({expr}::DOUBLE), {expr}::DOUBLE, NULL)"


def describe(table: str, cols: Sequence[str]) -> str:
    """Build SQL for the count, mean, standard deviation, min, max and quartiles of each column."""
    return f"""
    SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT column_name, {finite_or_null("value")} AS x FROM ({long_form(table, cols, "DOUBLE")}))
    GROUP BY ALL
    """


def values_with_fences(table: str, cols: Sequence[str], by: Sequence[str] = ()) -> str:
    """Build SQL for each finite value with the quartiles and Tukey fences of its column and group."""
    not_null_filter = "".join(f" AND {name} IS NOT NULL" for name in by)
    return f"""
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1,
        quantile_cont(value, 0.5) OVER box AS median, quantile_cont(value, 0.75) OVER box AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM ({long_form(table, cols, "DOUBLE", ", ".join(["caseorder", *by]))})
    WHERE isfinite(value){not_null_filter} WINDOW box AS (PARTITION BY {", ".join([*by, "column_name"])})
    """


def box_stats(table: str, cols: Sequence[str], by: Sequence[str] = ()) -> str:
    """Build SQL for the quartiles, whiskers and outlier counts per column and group."""
    group_keys = ", ".join([*by, "column_name"])
    return f"""
    SELECT {group_keys}, count(*) AS n, q1, median, q3,
        least(min(value) FILTER (value >= low_fence), q1) AS whisker_low,
        greatest(max(value) FILTER (value <= high_fence), q3) AS whisker_high,
        count(*) FILTER (value < low_fence) AS outliers_low,
        count(*) FILTER (value > high_fence) AS outliers_high
    FROM ({values_with_fences(table, cols, by)}) GROUP BY {group_keys}, q1, median, q3
    """


def histogram(table: str, col: str, bins: str) -> str:
    """Build SQL for equal-width bin counts and densities. `bins` may reference n, lo, hi and iqr."""
    return f"""
    WITH xs AS (SELECT {col} AS x FROM {table} WHERE isfinite({col})),
    spread AS (
        SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
            quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
        FROM xs HAVING n > 0
    ),
    bins AS (
        SELECT n, lo - if(lo = hi, 0.5, 0) AS low, hi + if(lo = hi, 0.5, 0) AS high,
            ({bins})::BIGINT AS k, unnest(range(k))::INTEGER AS bin
        FROM spread
    )
    SELECT bin, low + (high - low) * bin / k AS bin_low,
        low + (high - low) * (bin + 1) / k AS bin_high, count(x) AS n_values,
        n_values / (n * (high - low) / k) AS density
    FROM bins LEFT JOIN xs ON least(floor(k * (x - low) / (high - low)), k - 1) = bin
    GROUP BY bin, low, high, k, n
    """


def scatter_grid(table: str, x: str, y: str, bins: int, by: Sequence[str] = ()) -> str:
    """Build SQL for a 2D histogram of `x` and `y` per group, using equal-width bins."""

    def build_bin_expr(axis: str) -> str:
        low = f"min({axis}) OVER ()"
        high = f"max({axis}) OVER ()"
        bin_index = f"floor({bins} * ({axis} - {low}) / ({high} - {low}))"
        return f"if({low} = {high}, 0, least({bin_index}, {bins - 1}))::INTEGER"

    not_null_filter = "".join(f" AND {name} IS NOT NULL" for name in by)
    return f"""
    SELECT *, count(*) AS n FROM (
        SELECT {"".join(f"{name}, " for name in by)}{build_bin_expr(x)} AS x_bin, {build_bin_expr(y)} AS y_bin
        FROM {table} WHERE isfinite({x}) AND isfinite({y}){not_null_filter}
    ) GROUP BY ALL
    """


def value_shares(table: str, cols: Sequence[str]) -> str:
    """Build SQL for the count, percentage and frequency rank of each non-null value per column."""
    return f"""
    SELECT column_name, value AS level, count(*) AS n,
        100 * n / sum(n) OVER (PARTITION BY column_name) AS percent,
        (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value))::INTEGER AS place
    FROM ({long_form(table, cols, "VARCHAR")}) WHERE value IS NOT NULL GROUP BY column_name, value
    """


def correlations(table: str, cols_a: Sequence[str], cols_b: Sequence[str]) -> str:
    """Build SQL for the pairwise-complete n and Pearson r of each of `cols_a` with each of `cols_b`."""
    return f"""
    SELECT column_a, column_b, count(x + y) AS n,
        if(regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0, corr(x, y), NULL) AS r
    FROM (
        SELECT a.column_name AS column_a, b.column_name AS column_b,
            {finite_or_null("a.value")} AS x, {finite_or_null("b.value")} AS y
        FROM ({long_form(table, cols_a, "DOUBLE")}) a
            JOIN ({long_form(table, cols_b, "DOUBLE")}) b USING (caseorder)
    ) GROUP BY ALL
    """
