"""Apply ordered cleaning steps and report how many rows each one removes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import as_columns
from tabwright.operators.filters import all_of, distinct_rows
from tabwright.operators.reshape import explode_structs, make_struct
from tabwright.plans.sizing import ObservedMetrics


@dataclass(frozen=True, eq=False)
class Filter:
    """Keep the rows for which `condition` is true."""

    name: str
    condition: Column


@dataclass(frozen=True)
class Deduplicate:
    """Remove duplicate rows."""

    name: str


Step = Filter | Deduplicate


def apply_filters(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Return the rows that pass every `Filter` step, without deduplicating."""
    return df.filter(
        all_of(step.condition for step in steps if isinstance(step, Filter))
    )


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply all cleaning steps. Filters commute with deduplication, so they all run first."""
    filtered_df = apply_filters(df, steps)
    return (
        filtered_df if _find_dedup_index(steps) is None else distinct_rows(filtered_df)
    )


def _find_dedup_index(steps: Sequence[Step]) -> int | None:
    return next(
        (i for i, step in enumerate(steps) if isinstance(step, Deduplicate)), None
    )


def _trace(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Count rows by the first filter they fail, returning `stopped_at`, `row` and `copies`.

    Only rows that reach the deduplication step keep their values in `row`. All others are reduced
    to a count before the shuffle, so the trace costs no more than the cleaning itself.
    """
    failure_indices = [
        F.when(step.condition, F.lit(None)).otherwise(i)
        for i, step in enumerate(steps)
        if isinstance(step, Filter)
    ]
    dedup_index = _find_dedup_index(steps)
    passes_pre_dedup_filters = all_of(step.condition for step in steps[:dedup_index])
    reaches_dedup = passes_pre_dedup_filters & F.lit(dedup_index is not None)
    return df.groupBy(
        F.coalesce(*failure_indices, F.lit(len(steps))).alias("stopped_at"),
        F.when(reaches_dedup, F.struct(*as_columns(df.columns))).alias("row"),
    ).agg(F.count("*").alias("copies"))


def _remaining_counts(steps: Sequence[Step]) -> Column:
    """Build an aggregate over `_trace` output: the input row count, then the count per step."""
    dedup_index = _find_dedup_index(steps)

    def count_after(n_steps: int) -> Column:
        is_deduplicated = dedup_index is not None and n_steps > dedup_index
        weight = F.lit(1) if is_deduplicated else F.col("copies")
        return F.coalesce(
            F.sum(F.when(F.col("stopped_at") >= n_steps, weight)), F.lit(0)
        )

    return F.array(*map(count_after, range(len(steps) + 1))).alias("remaining")


def _build_funnel_report(
    steps: Sequence[Step], remaining: Column | Sequence[int]
) -> list[dict]:
    return [
        {
            "step": i,
            "step_name": name,
            "removed": remaining[max(i - 1, 0)] - remaining[i],
            "remaining": remaining[i],
        }
        for i, name in enumerate(["loaded", *(step.name for step in steps)])
    ]


def cleaning_funnel(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Count rows `removed` and `remaining` per `step` in one scan. Step 0 ('loaded') is the input."""
    rows = [
        make_struct(**fields)
        for fields in _build_funnel_report(steps, F.col("remaining"))
    ]
    return _trace(df, steps).agg(_remaining_counts(steps)).select(explode_structs(rows))


class ObservedFunnel:
    """Collects funnel metrics while the cleaned rows (`frame`) are written, with no extra scan."""

    def __init__(self, df: DataFrame, steps: Sequence[Step]):
        if _find_dedup_index(steps) is None:
            raise ValueError("an observed funnel needs a Deduplicate step")
        self._steps = steps
        self._trace = ObservedMetrics(
            _trace(df, steps), remaining=_remaining_counts(steps)
        )
        self.frame = self._trace.frame.filter(F.col("stopped_at") == len(steps)).select(
            "row.*"
        )

    def report(self) -> list[dict]:
        """Return the `cleaning_funnel` rows as dicts. Call this after writing `frame`."""
        return _build_funnel_report(self._steps, self._trace.figures()["remaining"])
