"""Spark session configuration and concurrent job submission. Results never depend on the settings."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    # The hourly product alone generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM never JIT-compiles methods above this size, which stages over dozens of channels can reach.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A Python task holds several copies of a batch outside the JVM heap, and large rows fill the default of 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def session_builder(app_name: str = "stationqc") -> SparkSession.Builder:
    """Return a builder with :data:`RECOMMENDED_SETTINGS`, leaving the master and resource sizing to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps in separate threads so their stages can use otherwise idle executors."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
