"""DataFrame size and task memory estimates, with size-based broadcast and repartitioning helpers."""

from pyspark.sql import DataFrame, SparkSession

SMALL_DATAFRAME_BYTES = 32 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def heap_mb_per_task(spark: SparkSession) -> int:
    """Return the executor heap size per core in MiB, using the driver's heap in local mode."""
    sc = spark.sparkContext
    if sc._jsc.isLocal():
        return (
            sc._jvm.java.lang.Runtime.getRuntime().maxMemory()
            // 2**20
            // sc.defaultParallelism
        )
    conf = sc._jsc.getConf()
    return conf.getSizeAsMb("spark.executor.memory", "1g") // conf.getInt(
        "spark.executor.cores", 1
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame by ``key`` across all cores before a compute-intensive step.

    Adaptive query execution (AQE) sizes partitions by bytes alone and would run such a step in one or two tasks.
    Larger DataFrames already have enough parallelism and are returned unchanged.
    """
    return (
        _repartition_to_default_parallelism(df, key)
        if estimate_size_bytes(df) < SMALL_DATAFRAME_BYTES
        else df
    )


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by ``partition_col`` to reduce the number of output files.

    Large DataFrames are rebalanced so that AQE splits oversized partitions across tasks. Small DataFrames
    are spread across all cores because opening files dominates their write time.
    """
    return (
        _repartition_to_default_parallelism(df, partition_col)
        if estimate_size_bytes(df) < SMALL_DATAFRAME_BYTES
        else df.hint("rebalance", partition_col)
    )


def _repartition_to_default_parallelism(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
