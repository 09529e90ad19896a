"""Means and centred sums of products for many columns at once.

Twenty columns need over a thousand running sums, more than Spark's code generation handles well.
Each task instead multiplies its Arrow batches as matrices and emits one row per column pair.
Spark then merges those rows with the update formulas of Chan, Golub and LeVeque (1979).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.errors import DataError
from tabwright.functions.columns import as_column
from tabwright.operators.filters import filter_finite_rows


class _PairMoments(NamedTuple):
    """Pairwise moments. Entry [a, b] describes column a over rows where both a and b are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _summarize_batch(batch: pa.RecordBatch) -> _PairMoments:
    data = np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns])
    finite_mask = np.isfinite(data)
    shift = np.where(
        finite_mask.any(axis=1),
        data[np.arange(len(data)), finite_mask.argmax(axis=1)],
        0,
    )
    shifted = np.where(finite_mask, data - shift[:, None], 0.0)
    weights = finite_mask.astype(float)
    n, sums = weights @ weights.T, shifted @ weights.T
    shifted_mean = sums / np.maximum(n, 1)
    raw_squares = (shifted * shifted) @ weights.T
    mean = shift[:, None] + shifted_mean
    squares = raw_squares - sums * shifted_mean
    products = shifted @ shifted.T - sums * shifted_mean.T
    # On catastrophic cancellation, recompute the pair using one of its own values as the shift.
    for a, b in zip(*np.nonzero(squares < 1e-6 * raw_squares)):
        values_a, values_b = data[np.ix_([a, b], finite_mask[a] & finite_mask[b])]
        mean[a, b] = values_a[0] + (values_a - values_a[0]).mean()
        centred = values_a - mean[a, b]
        squares[a, b] = centred @ centred
        products[a, b] = products[b, a] = centred @ (values_b - values_b.mean())
    return _PairMoments(n, mean, squares, products)


def _merge_moments(left: _PairMoments, right: _PairMoments) -> _PairMoments:
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    return _PairMoments(
        n,
        np.where(left.n > 0, left.mean + delta * right_weight, right.mean),
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )


_PAIR_SCHEMA = (
    "a BIGINT, b BIGINT, n BIGINT, mean_a DOUBLE, mean_b DOUBLE,"
    " squares_a DOUBLE, squares_b DOUBLE, products DOUBLE"
)


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = (_summarize_batch(batch) for batch in batches if batch.num_rows)
    first = next(summaries, None)
    if first is None:
        return
    total = reduce(_merge_moments, summaries, first)
    a, b = np.nonzero(np.triu(total.n))
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "n": total.n[a, b].astype(np.int64),
            "mean_a": total.mean[a, b],
            "mean_b": total.mean[b, a],
            "squares_a": total.squares[a, b],
            "squares_b": total.squares[b, a],
            "products": total.products[a, b],
        }
    )


def pair_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the moments of each column pair over the `n` rows where both are finite.

    `a` <= `b` are indices into `cols`. `squares_a`, `squares_b` and `products` are sums centred on
    `mean_a` and `mean_b`, and are exactly 0 for a constant column. Pairs with no rows are omitted.
    """
    double_cols = (
        as_column(name).cast("double").alias(f"c{i}") for i, name in enumerate(cols)
    )
    partials_df = df.select(*double_cols).mapInArrow(_summarize_partition, _PAIR_SCHEMA)
    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    origins = {
        f"origin_{side}": F.max_by(f"mean_{side}", n).over(pair_window) for side in "ab"
    }
    delta_a, delta_b = (
        F.col(f"mean_{side}") - F.col(f"origin_{side}") for side in "ab"
    )

    def merge_centred_sums(
        name: str, left_delta: Column, right_delta: Column
    ) -> Column:
        correction = F.sum(n * left_delta * right_delta) - F.sum(
            n * left_delta
        ) * F.sum(n * right_delta) / F.sum(n)
        return (F.sum(name) + correction).alias(name)

    return (
        partials_df.withColumns(origins)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n"),
            (F.first("origin_a") + F.sum(n * delta_a) / F.sum(n)).alias("mean_a"),
            (F.first("origin_b") + F.sum(n * delta_b) / F.sum(n)).alias("mean_b"),
            merge_centred_sums("squares_a", delta_a, delta_a),
            merge_centred_sums("squares_b", delta_b, delta_b),
            merge_centred_sums("products", delta_a, delta_b),
        )
    )


@dataclass(frozen=True, eq=False)
class Moments:
    """Sufficient statistics of `n` rows for linear methods. Size depends only on the column count."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    def select(self, names: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the columns, over the same rows."""
        indices = [self.names.index(name) for name in names]
        return Moments(
            tuple(names),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def gram(self) -> np.ndarray:
        """The Gram matrix of uncentred sums of products; `scatter` is the mean-centred version."""
        return self.scatter + self.n * np.outer(self.mean, self.mean)

    @property
    def gram_with_constant(self) -> np.ndarray:
        """The Gram matrix with a leading intercept column of ones added to the data."""
        mean = np.append(1.0, self.mean)
        return np.pad(self.scatter, (1, 0)) + self.n * np.outer(mean, mean)


def joint_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Compute the moments of `cols` in a single scan, over rows where all of them are finite."""
    pairs = pair_moments(filter_finite_rows(df, cols), cols).collect()
    if not pairs:
        raise DataError(f"no row has finite values in all of {list(cols)}")
    mean = np.zeros(len(cols))
    scatter = np.zeros((len(cols), len(cols)))
    for pair in pairs:
        mean[pair.a] = pair.mean_a
        scatter[pair.a, pair.b] = scatter[pair.b, pair.a] = pair.products
    return Moments(tuple(cols), pairs[0].n, mean, scatter)
