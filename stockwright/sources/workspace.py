"""Helpers for keeping intermediate results in shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.sources.folders import TempDirectory

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[TempDirectory]] = ContextVar("short_lived")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty temporary directory in shared storage. By default it lasts until the application exits."""
    temp_dir = TempDirectory(spark, get_shared_dir(spark))
    _scoped_temp_dirs.get([]).append(temp_dir)
    return temp_dir.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete temporary directories created in the block on exit, so long-running jobs do not accumulate them."""
    temp_dirs: list[TempDirectory] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a shared checkpoint directory, if none is set, so iterative MLlib algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            TempDirectory(spark, get_shared_dir(spark)).path
        )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back, so it is computed only once.

    Unlike caching or checkpointing, Parquet allows downstream column pruning and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_temp_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def computed_once(df: DataFrame) -> Iterator[None]:
    """Lazily persist a DataFrame for the duration of the block, so queries containing the same plan reuse it.

    Uses ``DISK_ONLY`` to leave executor memory free for other stages. An already persisted DataFrame is left as is.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield
        return
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        df.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
