"""Submit independent Spark actions concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently in the caller's job group and return their results in order.

    If any action fails, the first error is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def memoize(action: Callable[[], T]) -> Callable[[], T]:
    """Wrap an action so it runs on first call. Concurrent callers block and share the cached result."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> T:
        with lock:
            return cached_action()

    return wrapper
