"""Run independent Spark actions concurrently so that stragglers do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.tables import write_table

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_together(
    spark: SparkSession,
    builders: Mapping[str, DataFrame | Callable[[], DataFrame]],
    folder: str,
) -> dict[str, DataFrame]:
    """Build and overwrite independent tables in `folder` concurrently; return the saved tables."""

    def build_and_write(name: str) -> DataFrame:
        table = builders[name]
        return write_table(table() if callable(table) else table, f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in builders]
            ),
        )
    )
