"""Inventory rebalancing: cover site shortfalls with surplus from other sites before ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from stockwright.operators.joins import lookup_join
from stockwright.operators.policy import (
    COVER_DAYS,
    REORDER_NOW,
    target_level_hundredths,
)
from stockwright.operators.ranking import rank_rows
from stockwright.sources.workspace import materialize


def target_stock_level(cover_days: int) -> Column:
    """Return ``cover_days`` of demand plus safety stock, rounded up to whole units.

    The result is at least the reorder point, and null if the reorder point is null.
    """
    level = greatest(
        ceil(target_level_hundredths(cover_days) / 100),
        ceil("reorder_point_units"),
        lit(0),
    )
    return when(isnotnull("reorder_point_units"), level)


def stock_transfers(
    reorder_points: DataFrame, within: Sequence[str] = (), cover_days: int = COVER_DAYS
) -> DataFrame:
    """Plan transfers between the sites in ``site_reorder_points``, optionally only ``within`` groups such as region.

    A site's target is ``cover_days`` of demand plus safety stock, and at least its reorder point. Sites above
    target supply their surplus, sites due for a reorder request their shortfall, and the largest of each are
    matched first. Each SKU has fewer transfers than sites.

    A SKU's surpluses and shortfalls are each mapped to consecutive intervals by cumulative sum, and every
    overlap between the two is a transfer. Sorting the endpoints together finds the overlaps without a cross join.
    """
    pool_key = ["sku_id", *within]
    surplus = col("on_hand_units") - target_stock_level(cover_days)
    imbalances = (
        materialize(reorder_points)
        .where((surplus > 0) | (surplus < 0) & (col("action") == REORDER_NOW))
        .select(
            *pool_key,
            "fc_id",
            (surplus > 0).alias("gives"),
            F.abs(surplus).alias("units"),
        )
    )
    intervals = _with_queue_offsets(imbalances, [*pool_key, "gives"])

    # `turn` counts earlier endpoints on the same side; subtracting it gives the matching index on the opposite side.
    endpoints = rank_rows(
        intervals.withColumn("pool", struct(*pool_key)), "pool", ["end", "gives"]
    )
    indexed = endpoints.selectExpr(
        *pool_key,
        "fc_id",
        "gives",
        "start",
        "end",
        "position - first_peer - turn AS turn",
    )
    opposite = intervals.selectExpr(
        *pool_key,
        "NOT gives AS gives",
        "turn",
        "fc_id AS other",
        "start AS other_start",
    )
    return (
        lookup_join(indexed, opposite, [*pool_key, "gives", "turn"], derived=True)
        .selectExpr(
            *pool_key,
            "if(gives, fc_id, other) AS from_fc_id",
            "if(gives, other, fc_id) AS to_fc_id",
            "end - greatest(start, other_start) AS transfer_units",
        )
        .where("transfer_units > 0")
    )


def _with_queue_offsets(imbalances: DataFrame, queue_key: list[str]) -> DataFrame:
    """Add each imbalance's 0-based queue index (``turn``) and its cumulative ``start`` and ``end`` unit offsets."""
    queued = imbalances.withColumn("queue", struct(*queue_key))
    ranked = materialize(
        rank_rows(queued, "queue", [desc("units"), "fc_id"], amount="units").drop(
            "queue"
        )
    )
    base_offsets = ranked.where("position = first_peer").selectExpr(
        *queue_key, "running_total - units AS origin"
    )
    return lookup_join(ranked, base_offsets, queue_key).selectExpr(
        *queue_key,
        "fc_id",
        "position - first_peer AS turn",
        "running_total - origin - units AS start",
        "running_total - origin AS end",
    )
