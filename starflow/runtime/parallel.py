"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run all tasks to completion, then return the results or raise the first error in task order."""
    # Each thread inherits the caller's job group and scratch scope.
    wrapped_tasks = (inheritable_thread_target(spark)(task) for task in tasks)
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]


def map_parallel(
    spark: SparkSession, items: Iterable[Item], task: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Compute ``{item: task(item)}`` concurrently for a small number of items."""
    items = list(items)
    return dict(
        zip(items, run_parallel(spark, *(partial(task, item) for item in items)))
    )
