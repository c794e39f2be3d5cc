"""Explicit schemas for the input tables and published job results. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 2)
MONEY = DecimalType(38, 2)

SKU_SITE_KEY = ["sku_id", "fc_id"]
SALES_KEY = ["date", *SKU_SITE_KEY]
SKU_WEEK_KEY = ["sku_id", "week_start"]
FLOW_UNIT_COLUMNS = ["demand_units", "sold_units", "lost_sales_units"]
ALL_UNIT_COLUMNS = [*FLOW_UNIT_COLUMNS, "closing_stock_units"]


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select the columns of ``target_schema`` in order and cast them to its types."""
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in target_schema
        ]
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for final output. Decimals are only needed where sums must be exact."""
    types = {
        f.name: DOUBLE if isinstance(f.dataType, DecimalType) else f.dataType
        for f in df.schema
    }
    return conform_to_schema(df, schema(**types))


SALES_SCHEMA = schema(
    date=DATE,
    sku_id=TEXT,
    fc_id=TEXT,
    day_of_week=INT,
    is_promo_day=INT,
    demand_units=LONG,
    sold_units=LONG,
    lost_sales_units=LONG,
    closing_stock_units=LONG,
)
CATALOG_SCHEMA = schema(
    sku_id=TEXT,
    sku_name=TEXT,
    category=TEXT,
    unit_cost=PRICE,
    unit_price=PRICE,
    supplier_lead_time_days=INT,
    base_daily_demand=DecimalType(10, 1),
    assigned_fcs=TEXT,
    moq_units=LONG,
)
SALES_REPORTS_SCHEMA = schema(SALES_SCHEMA, reported_at=TIMESTAMP)
WEEKLY_DEMAND_SCHEMA = schema(
    sku_id=TEXT, week_start=DATE, demand_units=LONG, is_promo_week=INT
)

INPUT_SCHEMAS = {
    "daily_sales": SALES_SCHEMA,
    "sku_master": CATALOG_SCHEMA,
    "inventory_snapshot": schema(
        sku_id=TEXT,
        fc_id=TEXT,
        on_hand_units=LONG,
        supplier_lead_time_days=INT,
        moq_units=LONG,
    ),
    "fulfillment_centers": schema(
        fc_id=TEXT, fc_city=TEXT, region=TEXT, capacity_units=LONG
    ),
    "promo_windows": schema(
        priority=LONG, start_date=DATE, end_date=DATE, multiplier=DOUBLE
    ),
    "sales_csv_lines": schema(line_id=LONG, file_name=TEXT, line_no=INT, line=TEXT),
    "sales_corrections": schema(
        schema(correction_id=LONG, corrected_at=TIMESTAMP, is_deleted=BOOLEAN),
        SALES_SCHEMA,
    ),
    "sku_updates": schema(
        schema(update_id=LONG, changed_at=TIMESTAMP, is_deleted=BOOLEAN), CATALOG_SCHEMA
    ),
    "purchase_orders": schema(
        order_id=LONG,
        sku_id=TEXT,
        fc_id=TEXT,
        order_date=DATE,
        due_date=DATE,
        receipt_date=DATE,
        ordered_units=LONG,
    ),
    "transfer_lanes": schema(
        lane_id=LONG,
        from_fc_id=TEXT,
        to_fc_id=TEXT,
        transit_days=INT,
        cost_per_unit=PRICE,
    ),
}

RESULT_SCHEMAS = {
    "demand_stats": schema(
        sku_id=TEXT,
        days_observed=LONG,
        avg_daily_demand=DOUBLE,
        stddev_daily_demand=DOUBLE,
    ),
    "abc_classification": schema(
        sku_id=TEXT,
        category=TEXT,
        units_sold_12m=LONG,
        revenue_12m=MONEY,
        gross_margin_12m=MONEY,
        revenue_rank=LONG,
        cumulative_pct_revenue=DOUBLE,
        abc_class=TEXT,
    ),
    "abc_summary": schema(
        abc_class=TEXT,
        sku_count=LONG,
        pct_of_skus=DOUBLE,
        total_revenue=DOUBLE,
        pct_of_revenue=DOUBLE,
    ),
    "reorder_points": schema(
        sku_id=TEXT,
        abc_class=TEXT,
        avg_daily_demand=DOUBLE,
        stddev_daily_demand=DOUBLE,
        supplier_lead_time_days=INT,
        service_level_z=DOUBLE,
        safety_stock_units=DOUBLE,
        reorder_point_units=DOUBLE,
        moq_units=LONG,
    ),
    "reorder_actions": schema(
        sku_id=TEXT,
        abc_class=TEXT,
        network_on_hand_units=LONG,
        reorder_point_units=DOUBLE,
        safety_stock_units=DOUBLE,
        avg_daily_demand=DOUBLE,
        supplier_lead_time_days=INT,
        action=TEXT,
        suggested_order_qty=LONG,
    ),
    "fill_rate_by_class": schema(
        abc_class=TEXT,
        total_demand_units=LONG,
        total_sold_units=LONG,
        total_lost_units=LONG,
        fill_rate_pct=DOUBLE,
    ),
    "network_fill_rate": schema(
        network_fill_rate_pct=DOUBLE,
        total_demand=LONG,
        total_sold=LONG,
        total_lost_sales=LONG,
        pct_demand_lost=DOUBLE,
    ),
    "worst_fill_rate": schema(
        sku_id=TEXT,
        category=TEXT,
        abc_class=TEXT,
        demand=LONG,
        sold=LONG,
        fill_rate_pct=DOUBLE,
    ),
    "baseline_accuracy": schema(
        model=TEXT, level=TEXT, category=TEXT, test_rows=LONG, wmape_pct=DOUBLE
    ),
    "model_comparison": schema(
        model=TEXT, test_rows=LONG, wmape_pct=DOUBLE, error_rank=INT, is_chosen=BOOLEAN
    ),
    "feature_importance": schema(feature=TEXT, importance=DOUBLE, position=INT),
    "holdout_predictions": schema(
        sku_id=TEXT,
        week_start=DATE,
        category=TEXT,
        demand_units=LONG,
        forecast_units=DOUBLE,
        abs_error=DOUBLE,
    ),
    "next_week_forecast": schema(
        sku_id=TEXT, category=TEXT, forecast_week=DATE, forecast_demand_units=DOUBLE
    ),
    "demand_anomalies": schema(
        sku_id=TEXT,
        category=TEXT,
        week_start=DATE,
        demand_units=LONG,
        ratio_to_trend=DOUBLE,
        anomaly_type=TEXT,
        anomaly_score=DOUBLE,
    ),
    "reorder_alerts": schema(
        sku_id=TEXT,
        sku_name=TEXT,
        category=TEXT,
        abc_class=TEXT,
        on_hand_units=LONG,
        days_of_cover=DOUBLE,
        supplier_lead_time_days=INT,
        avg_daily_demand=DOUBLE,
        forecast_demand_units=DOUBLE,
        reorder_point_units=DOUBLE,
        safety_stock_units=DOUBLE,
        needs_reorder=BOOLEAN,
        urgency=TEXT,
        suggested_order_qty=LONG,
        alert_message=TEXT,
    ),
    "policy_impact": schema(
        period=TEXT,
        fill_rate_before_pct=DOUBLE,
        fill_rate_after_pct=DOUBLE,
        improvement_pp=DOUBLE,
        demand_units=LONG,
        lost_sales_before=LONG,
        lost_sales_after_est=LONG,
    ),
    "anomaly_rate": schema(
        sku_weeks=LONG, scored_weeks=LONG, flagged_weeks=LONG, anomaly_rate_pct=DOUBLE
    ),
    "urgency_counts": schema(urgency=TEXT, sku_count=LONG, reorder_count=LONG),
    "open_orders": schema(
        order_id=LONG,
        sku_id=TEXT,
        fc_id=TEXT,
        order_date=DATE,
        due_date=DATE,
        ordered_units=LONG,
        projected_units=DOUBLE,
        status=TEXT,
    ),
    "stock_transfers": schema(
        sku_id=TEXT,
        from_fc_id=TEXT,
        to_fc_id=TEXT,
        transfer_units=LONG,
        lane_id=LONG,
        transit_days=INT,
        transfer_cost=DOUBLE,
    ),
    "supply_plan": schema(
        sku_id=TEXT,
        fc_id=TEXT,
        abc_class=TEXT,
        reorder_point_units=DOUBLE,
        on_hand_units=LONG,
        on_order_units=LONG,
        net_transfer_units=LONG,
        position_units=LONG,
        purchase_units=LONG,
        due_date=DATE,
        purchase_cost=DOUBLE,
    ),
}
