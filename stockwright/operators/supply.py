"""Site supply planning: net open orders, transfer surplus stock over carrier lanes and purchase the remainder."""

from collections import Counter
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    create_map,
    date_add,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from stockwright.functions.exact import divide_half_up
from stockwright.operators.joins import (
    enrich_with_catalog,
    lookup_join,
    salted_join,
    union_by_name,
)
from stockwright.operators.orders import on_order
from stockwright.operators.policy import (
    COVER_DAYS,
    SUPPLY_TERMS,
    target_level_hundredths,
)
from stockwright.operators.transfers import target_stock_level
from stockwright.sources.schemas import (
    LONG,
    SKU_SITE_KEY,
    RESULT_SCHEMAS,
    conform_to_schema,
    schema,
)
from stockwright.sources.workspace import materialize

ROUTE_KEY = ["from_fc_id", "to_fc_id"]
OPTIONS_PER_TASK = 2**20


def site_positions(
    reorder_points: DataFrame, open_orders: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Enrich ``site_reorder_points`` with ``on_order_units`` (0 if no open orders), unit cost and supply terms."""
    positions = reorder_points.join(on_order(open_orders), SKU_SITE_KEY, "left").fillna(
        {"on_order_units": 0}
    )
    return materialize(
        enrich_with_catalog(
            positions, catalog, *SUPPLY_TERMS, "unit_cost", derived=True
        )
    )


def lane_transfers(
    positions: DataFrame,
    lanes: DataFrame,
    cover_days: int = COVER_DAYS,
    options_per_task: int = OPTIONS_PER_TASK,
) -> DataFrame:
    """Plan transfers between the sites in :func:`site_positions`, each with its lane, transit days and cost.

    A source site supplies its on-hand stock above the target level. A destination site requests its shortfall from
    that level if stock plus open orders is at or below its reorder point. A lane is eligible if its transit time is
    non-null, non-negative and no longer than the supplier lead time.

    Allocation is greedy, ordered by transit time, cost and lane ID. Each lane moves as much as its two sites still
    allow, so no eligible lane is left connecting a surplus to a shortfall. SKUs with at most ``options_per_task``
    candidate lanes are allocated in a single pass. Larger SKUs are first reduced in rounds that are distributed
    across their sites, which gives the same result.
    """
    options = materialize(_transfer_options(positions, lanes, cover_days))
    allocations = []
    while True:
        hot_skus = materialize(
            options.groupBy("sku_id").count().where(col("count") > options_per_task)
        )
        allocations.append(
            _allocate_sequentially(
                lookup_join(options, hot_skus, "sku_id", "left_anti")
            )
        )
        if hot_skus.isEmpty():
            break
        allocations.append(
            materialize(
                _allocate_guaranteed_units(
                    lookup_join(options, hot_skus, "sku_id", "left_semi")
                )
            )
        )
        options = allocations[-1].where("lacking > 0 AND spare > 0").drop("units")
    transfers = (
        union_by_name(allocations)
        .where("units > 0")
        .groupBy("sku_id", *ROUTE_KEY, "lane_id", "transit_days")
    )
    cost = F.sum(col("units") * col("cost_per_unit")).alias("transfer_cost")
    return conform_to_schema(
        transfers.agg(F.sum("units").alias("transfer_units"), cost),
        RESULT_SCHEMAS["stock_transfers"],
    )


def supply_plan(
    positions: DataFrame,
    transfers: DataFrame,
    as_of: date,
    cover_days: int = COVER_DAYS,
) -> DataFrame:
    """Compute each site's position after open orders and transfers, with its purchase quantity, due date and cost.

    A site at or below its reorder point orders up to ``cover_days`` of demand plus safety stock, subject to the
    minimum order quantity.
    """
    units = col("transfer_units")
    site_deltas = create_map("to_fc_id", units, "from_fc_id", -units)
    movements = transfers.select("sku_id", explode(site_deltas).alias("fc_id", "units"))
    position = col("position_units")
    shortfall = divide_half_up(
        target_level_hundredths(cover_days) - position * 100, 100, 0
    ).cast("long")
    needs_purchase = (position <= col("reorder_point_units")) & (shortfall > 0)
    plan = (
        positions.join(
            movements.groupBy(*SKU_SITE_KEY).agg(
                F.sum("units").alias("net_transfer_units")
            ),
            SKU_SITE_KEY,
            "left",
        )
        .fillna({"net_transfer_units": 0})
        .withColumn(
            "position_units",
            expr("on_hand_units + on_order_units + net_transfer_units"),
        )
        .withColumn(
            "purchase_units",
            when(needs_purchase, greatest(shortfall, "moq_units")).otherwise(0),
        )
        .withColumn(
            "due_date",
            when(needs_purchase, date_add(lit(as_of), "supplier_lead_time_days")),
        )
        .withColumn("purchase_cost", col("purchase_units") * col("unit_cost"))
    )
    return conform_to_schema(plan, RESULT_SCHEMAS["supply_plan"])


def _lane_sort_order() -> list[Column]:
    return [asc("transit_days"), asc_nulls_last("cost_per_unit"), asc("lane_id")]


def _allocate_sequentially(options: DataFrame) -> DataFrame:
    """Allocate ``units`` to each option in a single pass per SKU, keeping only per-site totals as state."""

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_sku, allocated = None, Counter()
        for batch in batches:
            units = []
            columns = batch.select(
                ["sku_id", *ROUTE_KEY, "spare", "lacking"]
            ).to_pydict()
            for sku, source, destination, surplus, shortfall in zip(
                *columns.values(), strict=True
            ):
                if sku != current_sku:
                    current_sku, allocated = sku, Counter()
                units.append(
                    min(surplus - allocated[source], shortfall - allocated[destination])
                )
                allocated[source] += units[-1]
                allocated[destination] += units[-1]
            yield batch.append_column("units", pa.array(units, pa.int64()))

    sorted_options = options.repartition("sku_id").sortWithinPartitions(
        "sku_id", *_lane_sort_order()
    )
    return sorted_options.mapInArrow(
        allocate_partition, schema(options.schema, units=LONG)
    )


def _allocate_guaranteed_units(options: DataFrame) -> DataFrame:
    """Allocate the ``units`` each option would receive even if all higher-priority options took their maximum.

    Allocated units are deducted from each site's surplus or shortfall. A SKU's highest-priority option always
    receives its maximum, so every round makes progress.
    """
    windows = {
        "spare": Window.partitionBy("sku_id", "from_fc_id"),
        "lacking": Window.partitionBy("sku_id", "to_fc_id"),
    }
    max_units = least(*windows)
    available = [
        col(name) + max_units - F.sum(max_units).over(w.orderBy(*_lane_sort_order()))
        for name, w in windows.items()
    ]
    remaining = {
        name: col(name) - F.sum("units").over(w) for name, w in windows.items()
    }
    return options.withColumn("units", greatest(least(*available), lit(0))).withColumns(
        remaining
    )


def _best_lanes(lanes: DataFrame) -> DataFrame:
    sort_key = struct(
        "transit_days",
        isnull("cost_per_unit").alias("unpriced"),
        "cost_per_unit",
        "lane_id",
    )
    valid_lanes = lanes.where("transit_days >= 0 AND from_fc_id <> to_fc_id")
    return (
        valid_lanes.groupBy(*ROUTE_KEY)
        .agg(F.min(sort_key).alias("best"))
        .select(*ROUTE_KEY, "best.*")
        .drop("unpriced")
    )


def _transfer_options(
    positions: DataFrame, lanes: DataFrame, cover_days: int
) -> DataFrame:
    """Return the lanes that connect a SKU's source and destination sites within the supplier lead time.

    Hubs have many lanes and popular SKUs have many sources. To limit join fan-out, each destination joins first to
    its SKU's sources or its inbound lanes, whichever are fewer, and then looks up the other side.
    """
    target = target_stock_level(cover_days)
    position = col("on_hand_units") + col("on_order_units")
    lanes = materialize(_best_lanes(lanes))
    surplus = (col("on_hand_units") - target).alias("spare")
    sources = positions.select(
        "sku_id", col("fc_id").alias("from_fc_id"), surplus
    ).where("spare > 0")
    shortfall = (target - position).alias("lacking")
    destinations = positions.where(
        (position <= col("reorder_point_units")) & (position < target)
    ).select(
        "sku_id", col("fc_id").alias("to_fc_id"), shortfall, "supplier_lead_time_days"
    )
    for df, key, name in (sources, "sku_id", "givers"), (lanes, "to_fc_id", "lanes"):
        destinations = materialize(
            lookup_join(destinations, df.groupBy(key).agg(count("*").alias(name)), key)
        )
    by_source = lookup_join(
        salted_join(destinations.where("givers <= lanes"), sources, "sku_id"),
        lanes,
        ROUTE_KEY,
        derived=True,
    )
    by_lane = salted_join(destinations.where("givers > lanes"), lanes, "to_fc_id")
    by_lane = lookup_join(by_lane, sources, ["sku_id", "from_fc_id"], derived=True)
    return (
        union_by_name([by_source, by_lane])
        .where("transit_days <= supplier_lead_time_days")
        .drop("givers", "lanes")
    )
