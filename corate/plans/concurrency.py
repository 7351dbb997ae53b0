"""Submit independent chains of Spark jobs concurrently to keep the cluster busy."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    func: Callable[[Item], Result], items: Iterable[Item], max_workers: int = 3
) -> list[Result]:
    """Map ``func`` over ``items`` in threads that inherit the caller's job group and scratch scope."""
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(func), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_both_in_parallel(
    first: Callable[[], Item], second: Callable[[], Result]
) -> tuple[Item, Result]:
    """Run two independent callables concurrently and return both results."""
    first_result, second_result = parallel_map(lambda func: func(), [first, second])
    return first_result, second_result
