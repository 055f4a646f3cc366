"""Union DataFrames and run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to unite")
    if len(dfs) == 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(
        union_all(dfs[midpoint:]), allowMissingColumns=True
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Jobs inherit the caller's job group, so cancelling the group cancels them. All jobs finish before the first
    error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
