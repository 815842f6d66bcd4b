"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(*actions: Callable[[], T]) -> list[T]:
    """Run actions concurrently so that one action's straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group. Waits for all of them to finish before raising the first exception.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
