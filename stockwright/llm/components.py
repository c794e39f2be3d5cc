"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes are omitted. The number of iterations is logarithmic in the longest path, and the edge count never
    grows. No step collects a node's neighbours, so high-degree nodes are safe.
    """
    child = greatest(*edge_list.columns).alias("child")
    parent = least(*edge_list.columns).alias("parent")
    edges = materialize(
        edge_list.select(child, parent).where("child <> parent").distinct()
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's own smallest parent, if it has one."""
    joined = lookup_join(
        edges,
        _min_parents(edges).withColumnRenamed("child", "parent"),
        "parent",
        "left",
    )
    return materialize(
        joined.select("child", coalesce("least", "parent").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    child = when(col("parent") == col("least"), col("child")).otherwise(col("parent"))
    joined = lookup_join(edges, _min_parents(edges), "child")
    return materialize(
        joined.select(child.alias("child"), col("least").alias("parent")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.where("is_child = 1 AND edges > 1").isEmpty()
