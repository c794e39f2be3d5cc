"""Sales ingestion and correction merges shuffle few rows, even if the corrections cannot be broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stockwright.jobs.daily_refresh import DailyRefresh
from stockwright.operators.copies import deduplicate_by_date
from stockwright.operators.joins import split_by_bloom_filter
from stockwright.plans.directory import discover_queries
from stockwright.sources.schemas import SALES_SCHEMA, SALES_KEY, conform_to_schema
from tests.comparison import assert_tables_equal, compute_expected_result
from tests.costs import measure_job_metrics
from tests.tables import make_dataframe, make_sales_row, table, write_tables

DAYS, SKUS, SITES = 10, 4, 500


@pytest.fixture(scope="module")
def busy_folder(tmp_path_factory):
    """Write synthetic sales for many sites, with some duplicate rows and corrections on every date."""
    sales = [
        make_sales_row(d, d + f % 7, f"S{s}", f"F{f}")
        for d in range(DAYS)
        for s in range(SKUS)
        for f in range(SITES)
    ]
    corrections = [
        row
        | {
            "correction_id": n,
            "corrected_at": row["reported_at"],
            "is_deleted": n % 3 == 0,
            "demand_units": 99,
        }
        for n, row in enumerate([*sales[::199], make_sales_row(1, 5, "NEW")])
    ]
    tables = {
        "daily_sales": sales + sales[::50],
        "sales_corrections": corrections,
        "sku_master": [{"sku_id": "S1"}],
    }
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


@pytest.mark.parametrize(
    "query",
    [
        "merge_sales_corrections",
        "daily_refresh_job",
        "stream_sales_ingest",
        "stream_corrected_fill_rate",
    ],
)
def test_query_avoids_full_sales_shuffle(spread_spark, busy_folder, query):
    metrics = measure_job_metrics(
        spread_spark,
        lambda: discover_queries()[query](spread_spark, busy_folder).toArrow(),
    )
    assert_tables_equal(metrics.result, compute_expected_result(busy_folder, query))
    assert metrics.shuffled_rows < DAYS * SKUS * SITES / 4 < metrics.read_rows


def test_deduplication_splits_skewed_date_across_tasks_and_drops_all_duplicates(spark):
    rows = [make_sales_row(0, n % 3 or None, site=f"F{n}") for n in range(1000)] + [
        make_sales_row(1, 2),
        make_sales_row(1, 3),
        make_sales_row(2, 1, date=None),
    ]
    sales = (
        table(spark, "daily_sales", rows * 2).select(SALES_SCHEMA.names).repartition(3)
    )
    deduplicated = deduplicate_by_date(sales, task_rows=200)
    assert_tables_equal(deduplicated, sales.distinct())
    assert (
        max(
            row["count"]
            for row in deduplicated.groupBy(spark_partition_id()).count().collect()
        )
        <= 200
    )
    max_per_key = sales.groupBy(*SALES_KEY).agg(
        F.max("demand_units").alias("demand_units")
    )
    assert_tables_equal(
        deduplicate_by_date(
            sales.select(max_per_key.columns), SALES_KEY, task_rows=200
        ),
        max_per_key,
    )


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spread_spark):
    df = make_dataframe(
        spread_spark, "key long", [(key,) for key in [None, 7, *range(5000)]]
    )
    keys = make_dataframe(
        spread_spark, "key long", [(key,) for key in [None, 7, *range(0, 5000, 7)]]
    )
    candidates, unmatched = split_by_bloom_filter(df, keys, ["key"])
    assert_tables_equal(candidates.union(unmatched), df)
    assert unmatched.join(keys, "key").isEmpty() and unmatched.count() > 4200


def test_daily_refresh_stores_all_facts_within_shuffle_and_write_budget(
    spark, tmp_path
):
    synthetic_sales = spark.range(0, 100_000, 1, 2).selectExpr(
        "date_add(DATE '2020-01-01', int(id DIV 50000)) AS date",
        "concat('SKU', pmod(id * 37, 1000)) AS sku_id",
        "concat('SITE', id DIV 1000 % 50) AS fc_id",
        *[
            f"nullif(pmod(hash(id, '{name}'), 16), 0) AS {name}"
            for name in SALES_SCHEMA.names[3:]
        ],
    )
    sales = conform_to_schema(synthetic_sales, SALES_SCHEMA)
    refresh = DailyRefresh(spark, str(tmp_path))
    metrics = measure_job_metrics(
        spark, refresh.sales.add_reports, sales.union(sales.where("sku_id = 'SKU7'"))
    )
    assert (
        refresh.facts().count() == 100_000 and sales.subtract(refresh.facts()).isEmpty()
    )
    assert metrics.shuffled_bytes + metrics.written_bytes < 9 * 100_000
