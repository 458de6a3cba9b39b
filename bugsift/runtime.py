"""Spark runtime helpers for serialization, broadcasting and parallelism."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def broadcast_value(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy the broadcast variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def shuffle_width(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, where input size underestimates the cost."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the number of tasks to use for ``row_count`` rows.

    Add one task per ``min_rows`` rows until all cores are in use, then use the fewest full waves
    of tasks that keep each task within ``max_rows`` rows.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(
        1 + row_count // min_rows,
        cores * max(1, math.ceil(row_count / (cores * max_rows))),
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    On failure, running actions are allowed to finish and pending actions are cancelled.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
        return [future.result() for future in futures]
