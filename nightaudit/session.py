"""SparkSession defaults. The library works in any session; these settings improve performance."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

PYTHON_BATCH_BYTES = 1 << 20

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Data can be heavily skewed toward one hotel, so splitting partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Applies to the size measured at runtime. Fits the active inventory of roughly 100,000+ hotels.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # One load generates more classes than the default codegen cache holds; every poll reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    **STATE_STORE_SETTINGS,
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("nightaudit")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession, first: Callable, *others: Callable
) -> list[Any]:
    """Run independent callables concurrently so that their Spark jobs share the executors.

    Return their results in order. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in others
        ]
        return [first(), *(future.result() for future in futures)]


def limit_python_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to ``PYTHON_BATCH_BYTES``.

    A worker holds many copies of a string batch in memory, and Spark's default limit is 64 MB.
    """
    spark.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(PYTHON_BATCH_BYTES)
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
