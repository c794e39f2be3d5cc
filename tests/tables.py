"""Small input tables for tests. All names, IDs and malformed lines are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.sources.schemas import (
    INPUT_SCHEMAS,
    SALES_SCHEMA,
    SALES_REPORTS_SCHEMA,
)
from stockwright.sources.workspace import create_local_dataframe

SCHEMAS = INPUT_SCHEMAS | {"daily_sales": SALES_REPORTS_SCHEMA}
BASE_TUESDAY = date(2024, 1, 2)
SALES_CSV_HEADER = ",".join(SALES_SCHEMA.names)


def day(offset: int) -> date:
    return BASE_TUESDAY + timedelta(days=offset)


def make_dataframe(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """A frame from tuples and a column list such as ``"sku_id string, units long"``."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Create an input table from dictionaries, filling omitted columns with nulls."""
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def make_sales_row(
    offset: int, demand: int | None, sku: str = "S", site: str = "F", **overrides
) -> dict:
    """Build a sales row with no lost sales, dated ``offset`` days after ``BASE_TUESDAY``."""
    row = {
        "date": day(offset),
        "sku_id": sku,
        "fc_id": site,
        "demand_units": demand,
        "sold_units": demand,
    }
    return (
        row
        | {
            "lost_sales_units": 0,
            "reported_at": datetime.combine(day(offset + 1), time(3)),
        }
        | overrides
    )


def values(df: DataFrame, *columns: str, by: str | list[str] = "sku_id") -> list:
    """Collect columns of a small DataFrame sorted by ``by``, as scalars for one column or tuples for several."""
    rows = df.orderBy(by).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_file(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Any missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_file(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


SITES = ["F1", "F2", "F3", "f1", "F2 ", "Fé", *[f"G{n}" for n in range(8)]]
SKUS = [
    "HOT",
    *[f"S{n:02d}" for n in range(18)],
    "s01",
    "S01 ",
    "Sÿ",
    "S～",
    "S\U0001f4e6",
    "#S",
]
TIED_SKUS = [f"T{n}" for n in range(6)]
SKU_NAMES = [
    "plain",
    'a 12" pan, deep',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends",
    " back\\slash\\",
    "ünï 100% {x}",
]
CATEGORIES = ["Toys", "Toys", "toys", "Toys ", "Café, Bar", None]
HISTORY_DAYS = 430


@cache
def awkward_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case tables with nulls, negatives, duplicates, gaps, ties, special characters and a hot SKU."""
    rng = random.Random(seed)
    sales = _generate_sales(rng)
    catalog = [
        _generate_catalog_row(rng, sku)
        for sku in [*SKUS[:-1], "#S", "UNSOLD"]
        if sku not in ("s01", "S05")
    ]
    catalog += [
        _generate_catalog_row(rng, sku) | {"unit_price": Decimal("7.50")}
        for sku in TIED_SKUS
    ]
    inventory_keys = [
        (sku, rng.choice(SITES[:4]))
        for sku in [*SKUS[:-2], *TIED_SKUS, "UNSOLD", "STRAY"]
        for _ in range(2)
    ]
    inventory_keys += [("HOT", site) for site in SITES * 2]
    return {
        "daily_sales": sales,
        "sku_master": catalog,
        "inventory_snapshot": [
            {
                "sku_id": sku,
                "fc_id": site,
                "on_hand_units": rng.choice([None, -3, 0, 1, 4, 4, 9, 20, 400]),
            }
            for sku, site in inventory_keys
        ],
        "fulfillment_centers": [
            {
                "fc_id": site,
                "region": rng.choice(["North", "north", None]),
                "capacity_units": capacity,
            }
            for site, capacity in zip(
                SITES, [150, 60, None, 0, -5, 20, 20, 20], strict=False
            )
        ],
        "promo_windows": [
            {
                "priority": priority,
                "start_date": day(start),
                "end_date": day(end),
                "multiplier": 1 + priority / 4,
            }
            for priority, start, end in [
                (5, 3, 9),
                (2, 8, 8),
                (3, 20, 24),
                (1, 60, 50),
                (4, 400, 405),
                (9, 436, 440),
            ]
        ],
        "sales_csv_lines": _generate_csv_lines(rng),
        "sales_corrections": _generate_corrections(rng, sales),
        "sku_updates": _generate_updates(rng),
        "purchase_orders": _generate_orders(rng),
        "transfer_lanes": _generate_lanes(rng),
    }


def _generate_sales_measures(rng: random.Random, offset: int, base_demand: int) -> dict:
    demand = rng.choice(
        [0, base_demand, base_demand, 2 * base_demand, rng.randint(-2, 9)]
    )
    lost_units = rng.choice([0, 0, 0, 1, max(demand, 0)])
    measures = {
        "day_of_week": rng.choice([day(offset).weekday()] * 9 + [3]),
        "is_promo_day": int(rng.random() < 0.02),
        "demand_units": demand,
        "sold_units": demand - lost_units + (rng.random() < 0.03),
        "lost_sales_units": lost_units,
        "closing_stock_units": rng.randint(-2, 30),
    }
    return {
        column: None if rng.random() < 0.04 else value
        for column, value in measures.items()
    }


def _generate_sales(rng: random.Random) -> list[dict]:
    rows = []
    for sku in SKUS:
        start, end = rng.choice(
            [
                (0, HISTORY_DAYS),
                (0, HISTORY_DAYS),
                (0, HISTORY_DAYS),
                (250, HISTORY_DAYS),
                (400, HISTORY_DAYS),
                (0, 50),
                (20, 390),
            ]
        )
        base_demand, density = rng.choice([-2, 0, 1, 3, 3, 40]), rng.choice(
            [0.1, 0.7, 1.0]
        )
        if sku == "HOT":
            start, end, base_demand, density = 0, HISTORY_DAYS, 2, 0.9
        for site in SITES if sku == "HOT" else rng.sample(SITES[:4], rng.randint(1, 3)):
            for offset in (
                offset for offset in range(start, end) if rng.random() < density
            ):
                reported_at = datetime.combine(
                    day(offset + rng.choice([1] * 20 + [0, 2, 15, 40])), time(23, 59)
                )
                rows.append(
                    make_sales_row(offset, 0, sku, site, reported_at=reported_at)
                    | _generate_sales_measures(rng, offset, base_demand)
                )
    rows += [
        make_sales_row(offset, 4, sku, "F1", closing_stock_units=8)
        for sku in TIED_SKUS
        for offset in range(300, HISTORY_DAYS)
    ]
    rows += [make_sales_row(HISTORY_DAYS - 1, None, "S99", "F1", lost_sales_units=None)]
    rows += rng.sample(rows, 200) + [rows[400]] * 50
    rng.shuffle(rows)
    return rows


def _generate_catalog_row(rng: random.Random, sku: str) -> dict:
    site_lists = ["F1|F2|F3|f1", "F1|F2|F3", " F2 | F1||F2|", "F3|X9|F1", "", None]
    row = {
        "sku_id": sku,
        "sku_name": rng.choice(SKU_NAMES),
        "category": rng.choice(CATEGORIES),
        "unit_cost": rng.choice(
            [None, Decimal("0.35"), Decimal("3.00"), Decimal("12.49")]
        ),
        "unit_price": rng.choice(
            [None, Decimal("0.00"), *map(Decimal, ["0.99", "2.50", "2.50", "19.95"])]
        ),
        "supplier_lead_time_days": rng.choice([None, -1, 0, 1, 2, 4, 4, 7, 9, 16, 25]),
        "base_daily_demand": rng.choice(
            [None, *map(Decimal, ["0.0", "-1.0", "0.5", "4.5", "7.3", "30.0"])]
        ),
        "assigned_fcs": rng.choice(site_lists),
        "moq_units": rng.choice([None, -5, 0, 1, 6, 6, 100]),
    }
    hot_sku_overrides = {
        "unit_price": Decimal("0.50"),
        "supplier_lead_time_days": 9,
        "moq_units": 1,
        "assigned_fcs": "|".join(SITES),
    }
    return row | hot_sku_overrides if sku == "HOT" else row


def _generate_corrections(rng: random.Random, sales: list[dict]) -> list[dict]:
    target_rows = rng.sample(sales, 60) + [
        make_sales_row(5, 0, "NEW"),
        make_sales_row(HISTORY_DAYS + 9, 0, "HOT"),
        make_sales_row(HISTORY_DAYS - 1, 0, "S99", "F1"),
    ]
    rows = []
    for correction_id in range(200):
        target_row, is_deleted = rng.choice(target_rows), rng.random() < 0.3
        corrected_at = datetime.combine(day(HISTORY_DAYS + rng.randint(0, 3)), time(12))
        row = {
            "correction_id": correction_id,
            "corrected_at": corrected_at,
            "is_deleted": is_deleted or target_row["sku_id"] == "S99",
        }
        row |= {column: target_row[column] for column in ("date", "sku_id", "fc_id")}
        rows.append(
            row if row["is_deleted"] else row | _generate_sales_measures(rng, 0, 5)
        )
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _generate_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_id in range(120):
        sku = rng.choice(["HOT"] * 8 + SKUS[:14] + ["NEW"])
        is_deleted = rng.random() < 0.2
        changed_at = datetime.combine(
            day(rng.randrange(0, HISTORY_DAYS + 40, 20)),
            rng.choice([time(0), time(23, 59, 59)]),
        )
        row = {
            "update_id": update_id,
            "changed_at": changed_at,
            "is_deleted": is_deleted,
            "sku_id": sku,
        }
        rows.append(row if is_deleted else _generate_catalog_row(rng, "") | row)
    rows += rng.sample(rows, 10)
    rng.shuffle(rows)
    return rows


def order(
    order_id: int,
    order_offset: int,
    due_offset: int | None,
    receipt_offset: int | None,
    units=10,
    sku="S",
    site="F",
) -> dict:
    """Build a purchase order row, with dates given as day offsets from ``BASE_TUESDAY``."""
    offsets = {
        "order_date": order_offset,
        "due_date": due_offset,
        "receipt_date": receipt_offset,
    }
    dates = {
        column: day(offset) for column, offset in offsets.items() if offset is not None
    }
    return {
        "order_id": order_id,
        "sku_id": sku,
        "fc_id": site,
        "ordered_units": units,
    } | dates


def _generate_orders(rng: random.Random) -> list[dict]:
    rows = []
    for order_id in range(500):
        order_offset = rng.choice(
            [rng.randrange(HISTORY_DAYS), HISTORY_DAYS - rng.randint(0, 6)]
        )
        due_offset, receipt_offset = (
            None if rng.random() < 0.08 else order_offset + rng.randint(-1, 14)
            for _ in range(2)
        )
        sku = rng.choice(["HOT"] * 9 + SKUS + ["STRAY"])
        site = rng.choice(SITES[:7])
        rows.append(
            order(
                order_id,
                order_offset,
                due_offset,
                receipt_offset,
                rng.choice([None, -4, 0, 1, 1, 3, 3, 12]),
                sku,
                site,
            )
        )
    return rows + rng.sample(rows, 40) + rows[:1] * 30


def _generate_lanes(rng: random.Random) -> list[dict]:
    costs = [None, Decimal("0.10"), Decimal("0.10"), Decimal("2.35")]
    return [
        {
            "lane_id": lane_id,
            "from_fc_id": rng.choice(SITES),
            "to_fc_id": rng.choice([*SITES, "X9"]),
        }
        | {
            "transit_days": rng.choice([None, -1, 0, 1, 1, 2, 12]),
            "cost_per_unit": rng.choice(costs),
        }
        for lane_id in range(250)
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    dates = (
        ["2025-03-01"] * 8
        + ["2025-03-02"] * 8
        + ["2025-02-30", "2025-3-1", " 2025-03-01", "2025-03-01T00", ""]
    )
    units = ["3,2,1,7"] * 20 + [
        "03,2,1,7",
        "3,,1,7",
        "3,2,2,7",
        "3,2,1,-1",
        "3,2,1",
        "+3,2,1,7",
        "3,2,1,7\r",
    ]
    units += [
        "-0,0,0,",
        "3,２,1,7",
        "3,2,1,1234567890",
        '3,2,1,"1,204"',
        "3,2,1, 7",
        "-,2,1,7",
        "3.0,2,1,7",
    ]
    skus = [*SKUS, "", '"S']
    lines = [
        f"{rng.choice(dates)},{rng.choice(skus)},{rng.choice(SITES[:5])},-1,,{rng.choice(units)}"
        for _ in range(400)
    ]
    lines += rng.sample(lines, 60) + [
        SALES_CSV_HEADER,
        SALES_CSV_HEADER,
        "",
        None,
        " ",
        "\ufeff" + SALES_CSV_HEADER,
        "x" * 20_000,
    ]
    file_lines = [
        (rng.choice(["a.csv", "b 1+1=2 %20 é.csv", "_c.csv"]), line) for line in lines
    ]
    file_lines += [("header_only.csv", SALES_CSV_HEADER)]
    return [
        {"line_id": n, "file_name": file_name, "line_no": n + 1, "line": line}
        for n, (file_name, line) in enumerate(file_lines)
    ]
