"""Allocate network-wide orders to the sites that sell each SKU."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, when

from stockwright.functions.exact import WIDE_DECIMAL, integer_divide
from stockwright.operators.demand import STATS_DAYS
from stockwright.operators.joins import lookup_join
from stockwright.operators.periods import trailing_window
from stockwright.operators.policy import REORDER_NOW
from stockwright.operators.ranking import rank_rows
from stockwright.sources.schemas import SKU_SITE_KEY
from stockwright.sources.workspace import materialize


def order_allocation(
    actions: DataFrame,
    sales: DataFrame,
    days: int = STATS_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Allocate each due order to sites in whole units, in proportion to their recent demand.

    Uses the largest remainder method: quotas are rounded down and leftover units go to the largest
    remainders, with ties broken by lowest ``fc_id``. If no site has demand, sites are weighted equally.
    The number of sites per SKU is unbounded, so this uses a distributed ranking instead of a per-SKU window.
    """
    quantity = col("suggested_order_qty")
    demand = col("site_demand_units")
    sites = materialize(
        trailing_window(sales, days, as_of)
        .groupBy(*SKU_SITE_KEY)
        .agg(greatest(F.sum("demand_units"), lit(0)).alias("site_demand_units"))
    )
    orders = (
        materialize(actions.select("sku_id", "action", quantity))
        .where((col("action") == REORDER_NOW) & (quantity > 0))
        .join(
            sites.groupBy("sku_id").agg(
                F.sum(demand).alias("sku_demand"), count("*").alias("sites")
            ),
            "sku_id",
        )
    )

    has_demand = col("sku_demand") > 0
    weighted_qty = quantity.cast(WIDE_DECIMAL) * when(has_demand, demand).otherwise(1)
    total_weight = when(has_demand, col("sku_demand")).otherwise(col("sites"))
    quotas = lookup_join(sites, orders, "sku_id").select(
        *SKU_SITE_KEY,
        quantity,
        demand,
        integer_divide(weighted_qty, total_weight).alias("whole_units"),
        (weighted_qty % total_weight).cast("long").alias("remainder"),
    )

    ranked = rank_rows(quotas, "sku_id", [desc("remainder"), "fc_id"])
    unallocated = ranked.groupBy("sku_id").agg(
        (F.max(quantity) - F.sum("whole_units")).alias("leftover")
    )
    site_ranks = ranked.select(
        *quotas.columns, (col("position") - col("first_peer")).alias("sites_ahead")
    )
    extra_unit = (col("sites_ahead") < col("leftover")).cast("long")
    return lookup_join(site_ranks, unallocated, "sku_id", derived=True).select(
        *SKU_SITE_KEY,
        quantity,
        demand,
        (col("whole_units") + extra_unit).alias("allocated_units"),
    )
