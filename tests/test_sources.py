"""Tests for CSV I/O, landing directory ingestion, published results and the shared workspace."""

import os
from decimal import Decimal
from types import SimpleNamespace

import pytest

from stockwright.jobs.exchange import export_source_tables, load_sales_files
from stockwright.operators.csv_lines import validate_lines
from stockwright.operators.stock import book_stock
from stockwright.session import run_concurrently
from stockwright.sources.batch_folders import BatchDirectoryStore
from stockwright.sources.csv_files import read_csv, write_csv
from stockwright.sources.folders import RunProgressLog
from stockwright.sources.inputs import Inputs
from stockwright.sources.landing import read_landing
from stockwright.sources.loaded_sales import IncrementalSalesStore
from stockwright.sources.results import Results
from stockwright.sources.schemas import CATALOG_SCHEMA, INPUT_SCHEMAS, SALES_SCHEMA
from stockwright.sources.workspace import (
    materialize,
    create_temp_dir,
    get_shared_dir,
    short_lived_scratch,
)
from tests.comparison import assert_tables_equal
from tests.stops import stopped_before_commit
from tests.tables import (
    SALES_CSV_HEADER,
    SKU_NAMES,
    day,
    make_dataframe,
    make_sales_row,
    table,
    values,
)

# The CSV lines and strings below are synthetic, and many are intentionally malformed.
EDGE_CASE_TEXTS = [
    *SKU_NAMES,
    "",
    " ",
    " a  ",
    "\ttab\t",
    '"',
    '""',
    '",',
    "#",
    "\\N",
    "null",
    "\n",
    "\r",
    "a\r\n",
    "x" * 70_000,
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [
        {
            "sku_id": text,
            "sku_name": text,
            "assigned_fcs": text,
            "unit_price": Decimal("9999999999.99"),
        }
        for text in EDGE_CASE_TEXTS
    ]
    catalog = table(spark, "sku_master", rows)
    write_csv(table(spark, "sku_master", [{"sku_id": "stale"}]), str(tmp_path))
    write_csv(catalog, str(tmp_path))
    assert_tables_equal(read_csv(spark, str(tmp_path), CATALOG_SCHEMA), catalog)


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert os.listdir(tmp_path) == ["notes.txt"]


def test_export_round_trip_preserves_rows(awkward, tmp_path):
    exported = export_source_tables(awkward, str(tmp_path))
    for name in ("daily_sales", "inventory_snapshot", "fulfillment_centers"):
        assert_tables_equal(exported.read(name), awkward.read(name))


@pytest.mark.parametrize(
    "text",
    [
        "fc_id,fc_city,region,capacity_units\nF,Town,North,plenty\n",
        "fc_id,fc_city,region,capacity_units\nF,Town\n",
        "fc_id,region,fc_city,capacity_units\nF,North,Town,5\n",
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "sites.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), INPUT_SCHEMAS["fulfillment_centers"]).collect()


@pytest.mark.parametrize("line_breaks", [False, True])
def test_read_csv_accepts_crlf_line_endings(spark, tmp_path, line_breaks):
    (tmp_path / "sites.csv").write_bytes(
        b"fc_id,fc_city,region,capacity_units\r\nF,Town,North,5\r\n"
    )
    sites = read_csv(
        spark,
        str(tmp_path),
        INPUT_SCHEMAS["fulfillment_centers"],
        line_breaks=line_breaks,
    )
    assert [tuple(row) for row in sites.collect()] == [("F", "Town", "North", 5)]


def test_validation_reports_first_matching_rejection_reason(spark):
    cases = {
        "2024-02-29,S,F,-3,,5,,1,0": None,
        "2024-02-29;S;F;3;0;1;1;0;0": "field_count",
        "2023-02-29,,F,x,0,1,1,0,0": "bad_date",
        "0000-01-01,S,F,3,0,1,1,0,0": "bad_date",
        "2024-02-29,S,,x,0,1,1,0,0": "missing_id",
        "2024-02-29,S,F,3,0,-1,1,0,7\n": "bad_number",
        "2024-02-29,S,F,3,0,9,1,0,-1": "negative_units",
        "2024-02-29,S,F,3,0,9,1,0,1": "unbalanced",
    }
    lines = make_dataframe(
        spark,
        "file_name string, line string",
        [("f", line) for line in [*cases, SALES_CSV_HEADER, "", None]],
    )
    assert dict(values(validate_lines(lines), "line", "reason", by="line")) == cases


def test_read_landing_preserves_file_names(spark, tmp_path):
    (tmp_path / "a +b%20é.csv").write_text("one\n")
    (tmp_path / "file_name=big%3A1.csv").mkdir()
    (tmp_path / "file_name=big%3A1.csv" / "part-0").write_text("two\n")
    raw_lines = read_landing(spark, str(tmp_path))
    assert values(raw_lines, "file_name", "line", by="line") == [
        ("a +b%20é.csv", "one"),
        ("big:1.csv", "two"),
    ]


def test_reload_is_idempotent_and_preserves_other_date_partitions(spark, tmp_path):
    monday_dir = tmp_path / "monday"
    tuesday_dir = tmp_path / "tuesday"
    output_dir = str(tmp_path / "tables")
    monday_dir.mkdir(), tuesday_dir.mkdir()
    (monday_dir / "a.csv").write_bytes(
        f"{SALES_CSV_HEADER}\r\n2024-01-01,S,F,0,0,1,1,0,5\r\n".encode()
    )
    (tuesday_dir / "b.csv").write_text(
        "2024-01-02,S,F,1,0,2,2,0,3\n2024-01-02,T,F,1,0,2,2,0,3\nbroken\nbroken\n"
    )
    (tuesday_dir / "c.csv").write_text(
        "2024-01-02,S,F,1,0,02,2,0,3\n2024-01-02,T,F,1,0,2,2,0,\n"
    )

    load_sales_files(spark, str(monday_dir), output_dir, line_end="\r\n")
    for _ in range(2):
        loaded = load_sales_files(spark, str(tuesday_dir), output_dir)
        assert values(loaded, "sku_id", "demand_units", by="date") == [
            ("S", 1),
            ("S", 2),
        ]
        rejected = values(
            IncrementalSalesStore(spark, output_dir).rejected(),
            "file_name",
            "reason",
            "copies",
            by="line",
        )
        assert rejected == [
            ("c.csv", "conflict", 1),
            ("b.csv", "conflict", 1),
            ("b.csv", "field_count", 2),
        ]
    partitions = sorted(
        path.name for path in tmp_path.glob("tables/daily_sales/batch=*/date=*")
    )
    assert partitions == ["date=2024-01-01", "date=2024-01-02"]


LANDING_FILES = {
    "a.csv": "2024-01-02,A,F,1,0,1,1,0,3\n2024-01-02,B,F,1,0,2,2,0,3\n2024-01-03,A,F,2,0,5,5,0,3\ncut off",
    "b.csv": "2024-01-02,B,F,1,0,9,9,0,3\n2024-01-02,C,F,1,0,3,3,0,3\n2024-01-03,A,F,2,0,6,6,0,3",
}


def load_files(spark, tmp_path, *file_names):
    landing_dir = tmp_path / "+".join(file_names)
    landing_dir.mkdir(exist_ok=True)
    for name in file_names:
        (landing_dir / name).write_text(LANDING_FILES[name])
    return load_sales_files(spark, str(landing_dir), str(tmp_path / "tables"))


def assert_both_files_loaded(spark, tmp_path):
    assert values(
        Inputs(spark, f"{tmp_path}/tables").sales, "sku_id", "demand_units"
    ) == [("A", 1), ("C", 3)]
    quarantine = IncrementalSalesStore(spark, f"{tmp_path}/tables").rejected()
    expected_conflicts = [("a.csv", "conflict", 1), ("b.csv", "conflict", 1)] * 2
    assert values(quarantine, "file_name", "reason", "copies", by="line") == [
        *expected_conflicts,
        ("a.csv", "field_count", 1),
    ]


@pytest.mark.parametrize(
    "deliveries", ["a.csv b.csv", "b.csv a.csv", "a.csv+b.csv", "a.csv a.csv+b.csv"]
)
def test_load_is_independent_of_file_arrival_order(spark, tmp_path, deliveries):
    for delivery in deliveries.split():
        load_files(spark, tmp_path, *delivery.split("+"))
    assert_both_files_loaded(spark, tmp_path)


@pytest.mark.parametrize("stopped_table", ["daily_sales", "quarantine", "valid_lines"])
def test_interrupted_load_keeps_non_conflicting_rows_and_completes_on_retry(
    spark, tmp_path, stopped_table
):
    load_files(spark, tmp_path, "a.csv")
    with stopped_before_commit(f"tables/{stopped_table}/"):
        load_files(spark, tmp_path, "b.csv")
    assert ("A", 1) in values(
        Inputs(spark, f"{tmp_path}/tables").sales, "sku_id", "demand_units"
    )
    load_files(spark, tmp_path, "b.csv")
    assert_both_files_loaded(spark, tmp_path)


def test_load_raises_instead_of_shadowing_plain_parquet_sales(spark, tmp_path):
    table(spark, "daily_sales", [make_sales_row(0, 1)]).write.parquet(
        f"{tmp_path}/tables/daily_sales.parquet"
    )
    with pytest.raises(FileExistsError, match="plain Parquet"):
        load_files(spark, tmp_path, "a.csv")


def test_sales_reads_prune_date_partitions(spark, tmp_path):
    path = tmp_path / "daily_sales.parquet"
    sales = table(
        spark,
        "daily_sales",
        [make_sales_row(offset, 1, closing_stock_units=offset) for offset in range(3)],
    )
    sales.write.partitionBy("date").parquet(str(path))
    for part_file in path.glob(f"date={day(1)}/*.parquet"):
        part_file.write_text("damaged on purpose, so that any read of this day fails")
    inputs = Inputs(spark, str(tmp_path))
    assert inputs.as_of == day(2)
    assert values(
        book_stock(inputs.sales, [day(0), day(2)]), "on_hand_units", by="date"
    ) == [0, 2]


def test_as_of_date_ignores_empty_partitions(spark, tmp_path):
    table(spark, "daily_sales", [make_sales_row(0, 1)]).write.partitionBy(
        "date"
    ).parquet(f"{tmp_path}/daily_sales.parquet")
    (tmp_path / "daily_sales.parquet" / f"date={day(9)}").mkdir()
    assert Inputs(spark, str(tmp_path)).as_of == day(0)


def test_landing_directory_without_valid_lines_loads_no_rows(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(f"{SALES_CSV_HEADER}\n")
    assert load_sales_files(
        spark, str(tmp_path / "landing"), str(tmp_path / "tables")
    ).isEmpty()


def test_reading_partially_written_result_raises(spark, tmp_path):
    (tmp_path / "urgency_counts").mkdir()
    (tmp_path / "urgency_counts" / "part-0.csv").write_text(
        "urgency,sku_count,reorder_count\nOK,1,0\n"
    )
    with pytest.raises(FileNotFoundError, match="incomplete"):
        Results(spark, str(tmp_path)).read("urgency_counts")


def test_progress_log_rejects_duplicate_entry_number(spark, tmp_path):
    progress_log = RunProgressLog(spark, str(tmp_path))
    progress_log.write(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        progress_log.write(1, {"writer": "second"})
    assert progress_log.latest() == (1, {"writer": "first"})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_cleanup_removes_only_temp_dirs_created_in_scope(spark):
    outer_dir = create_temp_dir(spark)
    with short_lived_scratch():
        scoped_dirs = [
            create_temp_dir(spark),
            *run_concurrently(spark, [lambda: create_temp_dir(spark)]),
        ]
        assert all(map(os.path.exists, scoped_dirs))
    assert os.path.exists(outer_dir) and not any(map(os.path.exists, scoped_dirs))


def test_progress_log_returns_latest_entry_as_log_grows(spark, tmp_path):
    progress_log = RunProgressLog(spark, str(tmp_path))
    assert progress_log.latest() == (0, {})
    for number in range(1, 19):
        progress_log.write(number, {"number": number})
        assert progress_log.latest() == (number, {"number": number})


@pytest.mark.parametrize("partition_by", [None, "date"])
def test_batch_commits_are_atomic_and_idempotent(spark, tmp_path, partition_by):
    store = BatchDirectoryStore(spark, f"{tmp_path}/sales", SALES_SCHEMA, partition_by)
    first_batch, second_batch = (
        table(spark, "daily_sales", [make_sales_row(offset, offset)])
        for offset in (1, 2)
    )
    assert store.read().schema == SALES_SCHEMA and store.read().isEmpty()
    store.add(first_batch)
    with stopped_before_commit("sales/batch"):
        store.add(second_batch)
    snapshot = store.read()
    for _ in range(2):
        store.add(second_batch, 1)
    assert values(store.read_last(), "demand_units") == [2]
    store.add(first_batch.limit(0))
    assert (
        list(store.finished()) == [0, 1, 2] and len(os.listdir(tmp_path / "sales")) == 4
    )
    assert values(store.read_with_batch(), "date", "demand_units", by="batch") == [
        (day(1), 1),
        (day(2), 2),
    ]
    assert (
        values(snapshot, "demand_units")
        == values(store.read(before=1), "demand_units")
        == [1]
    )
