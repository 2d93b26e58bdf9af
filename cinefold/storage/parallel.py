"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one action per item concurrently, so that a small table does not leave the cluster idle.

    Threads inherit the caller's job group and context. Errors are raised after all threads finish.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def memoize[R](action: Callable[..., R]) -> Callable[..., R]:
    """Cache an action's result by its arguments. Concurrent identical calls share one execution."""
    cached_action, locks = cache(action), {}

    def wrapper(*args) -> R:
        with locks.setdefault(args, Lock()):
            return cached_action(*args)

    return wrapper
