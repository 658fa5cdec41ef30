"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only affect performance; results are the same in any session, regardless of time zone or ANSI mode.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 10

# Approximate number of CSV bytes a task can parse in the time it takes to open a file.
CSV_OPEN_COST_BYTES = 128 * 2**10
_OPEN_COST = "spark.sql.files.openCostInBytes"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` take precedence."""
    builder = SparkSession.builder.appName("stopclock").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_files_packed(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost, unless explicitly configured, to pack more small CSV files per partition.

    With Spark's default open cost of 4 MB per file, each task reads only a few files and writes a tiny output file.
    The maximum partition size is unchanged.
    """
    if spark.conf.get(_OPEN_COST, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_COST, CSV_OPEN_COST_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_COST)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. The actions inherit the caller's job group and context, and the first
    failure is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
