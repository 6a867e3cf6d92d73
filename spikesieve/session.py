"""Helpers for Spark session creation, configuration, concurrent actions and caching."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def create_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Create a local-mode session. On a cluster, use the one that ``spark-submit`` sets up."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("spikesieve")
        .config("spark.driver.memory", memory)
        .config(
            "spark.sql.shuffle.partitions", os.cpu_count() if cores == "*" else cores
        )
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", 1024)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones are not blocked by others.

    Waits for all actions to finish, then raises the first exception in argument order, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager:
    """Like ``settings``, but only apply keys that are not already set on the session."""
    return settings(
        spark, {k: v for k, v in values.items() if spark.conf.get(k, None) is None}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
