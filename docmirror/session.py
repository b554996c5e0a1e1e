"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only affect performance; results are the same in any session.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with ``TUNING_CONFIG``, overridden by ``settings``."""
    builder = SparkSession.builder.appName("docmirror")
    return builder.config(map={**TUNING_CONFIG, **(settings or {})}).getOrCreate()


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable[[], T]
) -> Future[T]:
    """Submit ``job`` to ``pool``, inheriting the caller's job group, tags and staging scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [submit(pool, spark, job) for job in jobs]
        return [future.result() for future in futures]
