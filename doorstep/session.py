"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults; ``spark-submit`` sets the master if omitted."""
    builder = SparkSession.builder.appName("doorstep").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers to avoid a sort in partitioned writes.

    Each task keeps one file open per output partition, up to a limit, instead of first sorting its
    rows by the partition columns. A limit already configured by the user takes precedence.
    """
    if spark.conf.get(_MAX_OPEN_FILES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_OPEN_FILES_KEY)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
