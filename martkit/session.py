"""Helpers for creating a SparkSession and running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site costs about a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches repeat the same plans, so they can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Job results do not depend on them."""
    builder = SparkSession.builder.appName("martkit")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value.

    The override is visible to other threads, so only use it for settings that cannot affect results.
    """
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions in a thread pool and return their results in input order.

    Each action inherits the caller's job group and tags, so cancellation applies to all of them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
