"""Ridge regression on numeric features and one categorical, for many alphas in a single scan.

One aggregation computes the moments of each level within each role (training, validation or test).
The rest takes two passes over those moments, so the category may have any cardinality. The first
eliminates the per-level weights, leaving a small system for the shared weights. The second
back-substitutes the shared weights to get the per-level weights and the errors for every role.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.errors import DataError
from tabwright.functions.columns import as_column, as_columns
from tabwright.models.polynomials import term_value
from tabwright.models.ridge_blocks import (
    Blocks,
    BlockElimination,
    compress,
    shared_variances,
    solve_shared_weights,
)
from tabwright.models.ridge_model import LEVELS_SCHEMA, RidgeDesign, RidgeModel
from tabwright.operators.filters import filter_finite_rows
from tabwright.operators.ordering import add_running_offset
from tabwright.plans.sizing import Batches, Measured, checkpoint_and_measure
from tabwright.plans.skew import broadcast_or_skew_join, shuffle_partitions
from tabwright.plans.workspace import checkpoint

# Relative tolerance within which two errors count as tied.
_TIE = 1e-12

# A group with more levels than this is split across several tasks.
LEVELS_PER_TASK = 50_000

_REMAINDER = "remainder ARRAY<DOUBLE>"
_ERRORS = "role STRING, n BIGINT, errors ARRAY<DOUBLE>"


@dataclass(frozen=True)
class SplitRoles:
    """The values of `column` that mark training rows (`fit`) and rows with `known` levels.

    Known levels make up the model's dictionary, which always includes the training rows' levels.
    """

    column: str = "role"
    fit: str = "fit"
    known: tuple[str, ...] = ()


@dataclass(frozen=True)
class RidgeFit:
    """The result for one alpha: the row count `n` and mean squared error `mse` per role."""

    alpha: float
    n: Mapping[str, int]
    mse: Mapping[str, float]
    build_model: Callable[[], RidgeModel]

    @cached_property
    def model(self) -> RidgeModel:
        """The fitted model. Its levels table is computed lazily on first access."""
        return self.build_model()


def _filter_usable_rows(
    df: DataFrame, design: RidgeDesign, roles: SplitRoles
) -> DataFrame:
    level = as_column(design.category).cast("string") if design.category else F.lit("")
    rows = filter_finite_rows(df, [*design.numeric, design.target])
    rows = rows.withColumns({"_level": level, "_role": as_column(roles.column)})
    return rows.where("_level IS NOT NULL AND _role IS NOT NULL")


def _level_moments(
    rows: DataFrame, design: RidgeDesign, roles: SplitRoles, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per `level`, with an `is_known` flag and its `moments` per role."""
    values = [
        term_value(factors) for factors in [*design.shared_terms[1:], (design.target,)]
    ]
    covariances = [
        F.covar_pop(values[i], values[j]) for i, j in zip(*np.triu_indices(len(values)))
    ]
    moments = F.struct(
        F.col("_role").alias("role"),
        F.count("*").alias("n"),
        F.array(*map(F.avg, values)).alias("mean"),
        F.array(*covariances).alias("covariance"),
    )
    is_known = F.max(F.col("_role").isin(roles.fit, *roles.known)).cast("int")
    return (
        rows.groupBy(*as_columns(by), "_role", "_level")
        .agg(moments.alias("moments"))
        .groupBy(*as_columns(by), F.col("_level").alias("level"))
        .agg(is_known.alias("is_known"), F.collect_list("moments").alias("moments"))
    )


def _scaling_aggregates(design: RidgeDesign, roles: SplitRoles) -> list[Column]:
    """Return the aggregate expressions needed to compute a standardised penalty."""
    target = F.when(F.col("_role") == roles.fit, as_column(design.target))
    return [F.count(target).alias("fit_rows"), F.stddev_pop(target).alias("target_std")]


class _EliminatedLevels:
    """A batch of `_level_moments` rows, with block elimination applied to the training levels."""

    def __init__(self, moments: pa.Array, problem: "_Problem"):
        self._size = len(moments)
        entries = moments.flatten()
        self._level_of = np.repeat(np.arange(self._size), moments.value_lengths())
        self._roles = entries.field("role").to_numpy(zero_copy_only=False)
        width = len(problem.design.shared_terms)
        i, j = np.triu_indices(width)
        n = entries.field("n").to_numpy().astype(float)
        covariances = (
            entries.field("covariance").flatten().to_numpy().reshape(-1, len(i))
        )
        scatter = np.zeros((len(n), width, width))
        scatter[:, i, j] = scatter[:, j, i] = n[:, None] * covariances
        mean = entries.field("mean").flatten().to_numpy().reshape(-1, width)
        self._blocks, self._is_fitted = (
            Blocks(n, mean, scatter),
            self._roles == problem.fit_role,
        )
        train_blocks = self._blocks.take(self._is_fitted)
        self.elimination = BlockElimination(
            train_blocks, problem.own_penalty(train_blocks)
        )

    def own_weights(self, alpha: float, shared: np.ndarray) -> np.ndarray:
        """Return one row of weights per level, all zeros for a level with no training rows."""
        fitted_weights = self.elimination.own_weights(alpha, shared)
        level_weights = np.zeros((self._size, fitted_weights.shape[1]))
        level_weights[self._level_of[self._is_fitted]] = fitted_weights
        return level_weights

    def errors(self, alphas: Sequence[float], shared: np.ndarray) -> list[dict]:
        """Return each role's row count and its sum of squared errors for each alpha."""
        total_weights = np.repeat(shared[:, None], self._size, axis=1)
        for weights, alpha, shared_weights in zip(total_weights, alphas, shared):
            level_weights = self.own_weights(alpha, shared_weights)
            weights[:, : level_weights.shape[1]] += level_weights
        records = []
        for role in set(self._roles):
            blocks, idx = (
                self._blocks.take(self._roles == role),
                self._level_of[self._roles == role],
            )
            errors = [blocks.squared_error(weights[idx]) for weights in total_weights]
            records.append({"role": role, "n": int(blocks.n.sum()), "errors": errors})
        return records


@dataclass(frozen=True)
class _Problem:
    """One model's alpha sweep. `fit_rows` and `target_std` apply only to a standardised design."""

    design: RidgeDesign
    alphas: Sequence[float]
    fit_role: str
    fit_rows: int = 0
    target_std: float | None = None

    def __post_init__(self):
        if not self.alphas or min(self.alphas) < 0:
            raise ValueError("a sweep needs at least one alpha, and none below 0")

    def _cost(self, variances: np.ndarray) -> np.ndarray:
        """Return the L2 penalty factors of standardised terms at alpha 1, in unscaled units."""
        return (
            np.where(variances > 0, variances, 1.0)
            * self.fit_rows
            / (self.target_std or 1.0)
        )

    def own_penalty(self, fitted: Blocks) -> np.ndarray:
        """Return each per-level penalty, divided by the number of copies that share the weight."""
        copies = np.array(
            [self.design.copies(factors) for factors in self.design.own_terms]
        )
        if self.design.standardize:
            return (
                self._cost(fitted.own_variances(self.fit_rows))[:, : len(copies)]
                / copies
            )
        return np.ones((len(fitted.n), len(copies))) / copies

    def eliminate(self, batches: Batches) -> Batches:
        """First pass: eliminate the levels in `batches` and yield one merged reduced system."""
        eliminated = (_EliminatedLevels(batch["moments"], self) for batch in batches)
        if remainders := [
            levels.elimination.remainder(self.alphas) for levels in eliminated
        ]:
            yield pa.record_batch(
                {"remainder": [compress(np.hstack(remainders)).ravel()]}
            )

    def solve(self, remainders: Iterable[Sequence[float]]) -> np.ndarray:
        """Merge the reduced systems and solve for the shared weights at each alpha."""
        width = len(self.design.shared_terms) + 1
        shape = (len(self.alphas) + 2, width, width)
        merged = compress(
            np.hstack([np.zeros(shape), *(np.reshape(r, shape) for r in remainders)])
        )
        if not merged.any():
            raise DataError("there are no complete rows to fit on")
        penalty = np.ones(width - 1)
        if self.design.standardize:
            penalty = self._cost(shared_variances(merged))
        penalty[0] = 0.0
        return solve_shared_weights(merged, self.alphas, penalty)

    def score(self, shared: np.ndarray, batches: Batches) -> Batches:
        """Second pass: yield the errors per role for all alphas."""
        for batch in batches:
            if records := _EliminatedLevels(batch["moments"], self).errors(
                self.alphas, shared
            ):
                yield pa.RecordBatch.from_pylist(records)

    def substitute(self, alpha: float, shared: np.ndarray, batches: Batches) -> Batches:
        """Second pass: back-substitute to yield the weights of the known levels for one alpha."""
        for batch in batches:
            weights = _to_list_array(
                _EliminatedLevels(batch["moments"], self).own_weights(alpha, shared)
            )
            levels = {
                "level": batch["level"],
                "code": batch["code"].cast(pa.int32()),
                "own": weights,
            }
            yield pa.record_batch(levels).filter(batch["is_known"].cast(pa.bool_()))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _solve_ridge(
    df: DataFrame, design: RidgeDesign, alphas: Sequence[float], roles: SplitRoles
) -> tuple[_Problem, Measured, np.ndarray]:
    problem = _Problem(design, alphas, roles.fit)
    rows = _filter_usable_rows(df, design, roles)
    if design.standardize:
        problem = replace(
            problem, **rows.agg(*_scaling_aggregates(design, roles)).first().asDict()
        )
    moments = _level_moments(rows, design, roles)
    levels = add_running_offset(moments, ["level"], "code", weight="is_known", start=0)
    task_remainders = levels.map_batches(problem.eliminate, _REMAINDER).frame.collect()
    return problem, levels, problem.solve(row["remainder"] for row in task_remainders)


def _build_model(
    problem: _Problem, levels: Measured, alpha: float, shared: np.ndarray
) -> RidgeModel:
    weights = levels.map_batches(
        partial(problem.substitute, alpha, shared), LEVELS_SCHEMA
    )
    return RidgeModel(problem.design, alpha, shared, weights)


def ridge_sweep(
    df: DataFrame,
    design: RidgeDesign,
    alphas: Sequence[float],
    roles: SplitRoles = SplitRoles(),
) -> list[RidgeFit]:
    """Fit each alpha on the training rows and score all roles. Alpha 0 is the ridgeless limit."""
    problem, levels, shared = _solve_ridge(df, design, alphas, roles)
    scored = levels.map_batches(partial(problem.score, shared), _ERRORS)
    n = {}
    errors = {}
    for role, count, sse in scored.frame.collect():
        n[role], errors[role] = n.get(role, 0) + count, errors.get(
            role, 0.0
        ) + np.array(sse)
    return [
        RidgeFit(
            alpha,
            n,
            {role: float(errors[role][i] / n[role]) for role in n},
            partial(_build_model, problem, levels, alpha, shared[i]),
        )
        for i, alpha in enumerate(alphas)
    ]


def ridge_fit(df: DataFrame, design: RidgeDesign, alpha: float) -> RidgeModel:
    """Fit a model with a single alpha on all complete rows."""
    roles = SplitRoles(column="_role")
    train_df = df.withColumn(roles.column, F.lit(roles.fit))
    problem, levels, (shared,) = _solve_ridge(train_df, design, [alpha], roles)
    return _build_model(problem, levels, alpha, shared)


def best_fit(fits: Sequence[RidgeFit], role: str) -> RidgeFit:
    """Return the fit with the lowest MSE on `role`, or the smallest alpha on ties or no rows."""
    min_mse = min(fit.mse.get(role, 0.0) for fit in fits)
    tied = [fit for fit in fits if fit.mse.get(role, 0.0) <= min_mse * (1 + _TIE)]
    return min(tied, key=lambda fit: fit.alpha)


def _summarize_groups(
    df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[pa.Table], list],
    schema: str,
) -> DataFrame:
    output_schema = StructType(
        [*df.select(*as_columns(keys)).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def summarize_group(rows: pa.Table) -> pa.Table:
        return pa.table(
            [*rows.select(keys).slice(0, 1).columns, *summarize(rows)],
            schema=arrow_schema,
        )

    # Moments are small but CPU-intensive, so AQE must not coalesce their partitions by size.
    repartitioned_df = df.repartition(shuffle_partitions(df), *as_columns(keys))
    return repartitioned_df.groupBy(*as_columns(keys)).applyInArrow(
        summarize_group, output_schema
    )


def ridge_by_group(
    df: DataFrame,
    design: RidgeDesign,
    alpha: float,
    by: Sequence[str],
    roles: SplitRoles = SplitRoles(),
) -> tuple[DataFrame, DataFrame]:
    """Fit a separate model for each group with training rows and no null key. Return two tables.

    The first has a row per group: `alpha`, `poly_order`, the `shared` weights, `n_levels` and, by
    role, `n` and `mse`. The second has a row per known level: `level`, `code` and `own` weights.
    Groups may be arbitrarily skewed and have any number of levels.
    """
    sweep = _Problem(design, [alpha], roles.fit)
    rows = _filter_usable_rows(df, design, roles)
    moments = checkpoint(_level_moments(rows, design, roles, by))
    keys = as_columns(by)
    is_fitted = F.max(F.array_contains("moments.role", roles.fit)).alias("is_fitted")
    num_tasks = F.ceil(F.count("*") / LEVELS_PER_TASK).alias("tasks")
    groups = moments.groupBy(*keys).agg(
        num_tasks, F.sum("is_known").alias("n_levels"), is_fitted
    )
    scaling_cols = ["fit_rows", "target_std"] if design.standardize else []
    if scaling_cols:
        groups = groups.join(
            rows.groupBy(*keys).agg(*_scaling_aggregates(design, roles)), list(by)
        )
    levels = broadcast_or_skew_join(
        moments, checkpoint_and_measure(groups.where("is_fitted")), by
    )
    levels = levels.withColumn("task", F.pmod(F.xxhash64("level"), "tasks"))

    def build_problem(table: pa.Table) -> _Problem:
        return replace(sweep, **{name: table[name][0].as_py() for name in scaling_cols})

    def eliminate(table: pa.Table) -> list:
        return next(build_problem(table).eliminate(table.to_batches())).columns

    def solve(table: pa.Table) -> list:
        return [
            _to_list_array(build_problem(table).solve(table["remainder"].to_pylist()))
        ]

    def back_substitute(table: pa.Table) -> list:
        eliminated = _EliminatedLevels(
            table["moments"].combine_chunks(), build_problem(table)
        )
        shared = np.array(table["shared"][0].as_py())
        own_weights = _to_list_array(eliminated.own_weights(alpha, shared))
        weights = (
            table.select(["level", "is_known"])
            .append_column("own", own_weights)
            .to_struct_array()
        )
        weights_list = pa.ListArray.from_arrays(
            [0, len(table)], weights.combine_chunks()
        )
        return [weights_list, [eliminated.errors([alpha], shared[None])]]

    group_cols = [*by, "n_levels", *scaling_cols]
    remainders = _summarize_groups(levels, [*group_cols, "task"], eliminate, _REMAINDER)
    solved = checkpoint_and_measure(
        _summarize_groups(remainders, group_cols, solve, "shared ARRAY<DOUBLE>")
    )
    task_results = _summarize_groups(
        broadcast_or_skew_join(levels.drop("n_levels", *scaling_cols), solved, by),
        [*by, "task"],
        back_substitute,
        "weights ARRAY<STRUCT<level STRING, is_known INT, own ARRAY<DOUBLE>>>,"
        f" errors ARRAY<STRUCT<{_ERRORS}>>",
    )
    return _build_group_tables(
        checkpoint(task_results), solved.frame.drop(*scaling_cols), by, sweep
    )


def _build_group_tables(
    task_results: DataFrame,
    shared_weights: DataFrame,
    by: Sequence[str],
    sweep: _Problem,
) -> tuple[DataFrame, DataFrame]:
    def collect_by_role(name: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("role", name))).alias(name)

    keys = as_columns(by)
    errors = (
        task_results.select(*keys, F.inline("errors"))
        .groupBy(*keys, "role")
        .agg(
            F.sum("n").alias("n"), (F.sum(F.col("errors")[0]) / F.sum("n")).alias("mse")
        )
        .groupBy(*keys)
        .agg(collect_by_role("n"), collect_by_role("mse"))
    )
    hyperparams = {
        "alpha": F.lit(float(sweep.alphas[0])),
        "poly_order": F.lit(sweep.design.order),
    }
    known_levels = task_results.select(*keys, F.inline("weights")).where("is_known = 1")
    encoded_levels = add_running_offset(
        known_levels, ["level"], "code", by=by, start=0
    ).frame
    return (
        shared_weights.join(errors, list(by)).withColumns(hyperparams),
        encoded_levels.select(*keys, "level", F.col("code").cast("int"), "own"),
    )
