"""Spark session configuration, task sizing based on the rows-per-task setting, and concurrency helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache, partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.flowsieve.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
MIN_TASKS = 8
MAX_CONCURRENT_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def session_builder(app_name: str = "flowsieve") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. They do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the approximate number of graph rows that each task should hold in memory."""
    target_rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    if target_rows < 10:
        raise ValueError(
            f"{ROWS_PER_TASK_SETTING} must be at least 10, not {target_rows}"
        )
    return target_rows


def small_table_threshold(spark: SparkSession) -> int:
    """Return the maximum row count at which data is small enough to broadcast or process in one task."""
    return rows_per_task(spark) // 10


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, row_count: int, at_least: int = MIN_TASKS) -> int:
    """Return the task count needed for each partition to fit in memory, or more if extra parallelism helps."""
    tasks_for_memory = math.ceil(row_count / rows_per_task(spark))
    tasks_for_parallelism = min(
        shuffle_partitions(spark), math.ceil(row_count / small_table_threshold(spark))
    )
    return max(tasks_for_memory, tasks_for_parallelism, at_least)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized DataFrame only if it has too few partitions for expensive downstream work."""
    return (
        df if df.rdd.getNumPartitions() >= MIN_TASKS else df.repartition(MIN_TASKS, key)
    )


def lazy_once(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches the result."""
    lock, cached_func = Lock(), cache(func)

    def get_result() -> Result:
        with lock:
            return cached_func()

    return get_result


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent functions concurrently so that short Spark stages do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
