"""Tuned SparkSession configuration and session utilities."""

import contextvars
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings affect performance only, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Main and side outputs are written in one pass; concurrent writers avoid a sort in that pass.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Keep streaming state off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Streams and hierarchy traversals rerun the same plans; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS`` plus ``overrides``. Omit ``master`` to let spark-submit set it."""
    builder = SparkSession.builder.appName("gleanery").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    The actions inherit the caller's job group and temp path scope. All of them finish before any exception is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's helpers by value so that executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
