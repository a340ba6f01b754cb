"""Run independent Spark actions concurrently so small jobs can use idle cores."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run `action` for each name in threads that inherit the caller's job group and tags."""
    with ThreadPoolExecutor() as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(inherit_properties(action), name) for name in names
        }
    return {name: future.result() for name, future in futures.items()}
