"""Helpers for building a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # By default, partition discovery launches one task for each of a table's hundreds of date partitions.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Keyed streaming state grows with the catalog, so store it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Arrow batches sent to Python are buffered twice off-heap, which is costly for long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TWO_LEVEL_AGGREGATION = "spark.sql.codegen.aggregate.map.twolevel.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("stockwright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def many_groups(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable two-level hash aggregation. Query results are unaffected.

    High-cardinality keys, such as SKU by day or week, fill the first-level map immediately, so most lookups miss.
    A value explicitly set on the session is left unchanged.
    """
    if spark.conf.get(TWO_LEVEL_AGGREGATION, None) is not None:
        yield
        return
    spark.conf.set(TWO_LEVEL_AGGREGATION, "false")
    try:
        yield
    finally:
        spark.conf.unset(TWO_LEVEL_AGGREGATION)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 12
) -> list[T]:
    """Run independent Spark actions concurrently so that small stages do not leave the cluster idle.

    Results are returned in the order of ``actions``. Threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
