"""Clustering of SKUs by annual demand profile."""

from datetime import date
from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    datediff,
    floor,
    greatest,
    lit,
    when,
)

from stockwright.models.training import as_vector, build_training_set
from stockwright.operators.periods import latest_date, trailing_window
from stockwright.session import run_concurrently
from stockwright.sources.workspace import materialize

BLOCK_DAYS = 28
NUM_BLOCKS = 13
SHARE_COLUMNS = [f"share_{block}" for block in range(1, NUM_BLOCKS + 1)]


def demand_shapes(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """For each SKU with demand, return its annual demand shares in 13 four-week blocks (oldest first) and peak block."""
    as_of = as_of or latest_date(sales)
    block = NUM_BLOCKS - floor(datediff(lit(as_of), "date") / BLOCK_DAYS)
    block_totals = [
        F.sum(when(col("block") == i, col("demand_units")))
        for i in range(1, NUM_BLOCKS + 1)
    ]
    units = col("units")
    return (
        trailing_window(sales, NUM_BLOCKS * BLOCK_DAYS, as_of)
        .withColumn("block", block)
        .groupBy("sku_id")
        .agg(array(*[greatest(total, lit(0)) for total in block_totals]).alias("units"))
        .withColumn(
            "demand_units",
            aggregate(units, lit(0).cast("long"), lambda acc, x: acc + x),
        )
        .where("demand_units > 0")
        .select(
            "sku_id",
            "demand_units",
            array_position(units, array_max(units)).cast("int").alias("peak_block"),
            *[
                (units[index] / col("demand_units")).alias(name)
                for index, name in enumerate(SHARE_COLUMNS)
            ],
        )
    )


def demand_pattern_clusters(
    shapes: DataFrame, num_clusters: int = 6, restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Cluster :func:`demand_shapes` with k-means and compute each SKU's squared distance to its centroid."""
    clustered = _assign_clusters(
        materialize(shapes), num_clusters, range(seed, seed + restarts)
    )
    centroids = clustered.groupBy("cluster_id").agg(
        *[avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS]
    )
    distance = reduce(
        add, [F.pow(col(name) - col(f"mean_{name}"), 2) for name in SHARE_COLUMNS]
    )
    # Safe to broadcast: there is one row per cluster, regardless of the number of SKUs.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "sku_id",
        "demand_units",
        "peak_block",
        "cluster_id",
        distance.alias("squared_distance"),
    )


def _assign_clusters(shapes: DataFrame, num_clusters: int, seeds: range) -> DataFrame:
    """Add ``cluster_id`` from the lowest-cost restart, since k-means only finds a local optimum."""
    # MLlib fails unless initialization finds k distinct centers, so cap k and allow an init step per additional center.
    k = shapes.select(SHARE_COLUMNS).distinct().limit(num_clusters).count()
    if k < 2:
        return shapes.withColumn("cluster_id", lit(0))
    training = build_training_set(shapes, SHARE_COLUMNS, None, ["sku_id"])
    estimators = [
        KMeans(k=k, initSteps=k - 1, seed=seed, maxIter=50, predictionCol="cluster_id")
        for seed in seeds
    ]
    models = run_concurrently(
        shapes.sparkSession,
        [partial(estimator.fit, training.rows) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(shapes.select("*", as_vector(SHARE_COLUMNS)))
