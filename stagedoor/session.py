"""Utilities for creating Spark sessions and running independent jobs concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# None of these settings affect results, including the time zone.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Per-fan date sets are small, so many fit in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Streaming state is never evicted, so store it on disk and checkpoint it incrementally.
    STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A run builds hundreds of query plans, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_JOBS = 8


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("stagedoor").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session on the same cluster with a copy of the caller's config and its own temp views."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **(settings or {}),
    }.items() - session.conf.getAll.items():
        # Spark rejects changes to static configs, which already apply to the whole application.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame's plan to another session in this application without computing or copying data."""
    view_name = f"stagedoor_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    rebound_df = session.table(
        f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    session.catalog.dropGlobalTempView(view_name)
    return rebound_df


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_PARALLEL_JOBS,
) -> list[Result]:
    """Run ``job`` for each item concurrently, so small writes can use the cores a large one leaves idle.

    Results are returned in input order. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
