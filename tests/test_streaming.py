"""Streaming jobs match the batch result regardless of arrival order, micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from stockwright.operators.policy import policy_from_sales
from stockwright.outputs import read_output
from stockwright.sources.batch_folders import BatchDirectoryStore
from stockwright.sources.inputs import Inputs
from stockwright.sources.landing import read_landing_stream
from stockwright.streaming.alerts import LiveReorderAlerts
from stockwright.streaming.demand import TrendMonitor, WeeklyDemandStream
from stockwright.streaming.intake import CsvIntake, SalesIngest
from stockwright.streaming.service import CorrectedFillRate, SiteFillRate
from tests.comparison import assert_tables_equal, compute_expected_result
from tests.stops import stopped_before_commit
from tests.tables import (
    SALES_CSV_HEADER,
    SCHEMAS,
    awkward_tables,
    day,
    make_sales_row,
    values,
    write_file,
    write_tables,
)


class IncrementalFileSource:
    """A streaming source table that appends one Parquet file per delivery."""

    def __init__(self, spark, folder, table):
        self.inputs = Inputs(spark, str(folder))
        self.path = folder / f"{table}.parquet"
        self.table = table
        self.deliveries = 0

    def deliver(self, rows):
        self.deliveries += 1
        write_file(self.path / f"{self.deliveries}.parquet", self.table, rows)
        return self.inputs.stream(self.table, SCHEMAS[self.table])


def live_alerts(spark, folder, inputs):
    return LiveReorderAlerts(
        spark, folder, policy_from_sales(inputs.sales, inputs.catalog)
    )


def corrected_fill_rate(spark, folder, inputs):
    return CorrectedFillRate(spark, folder, inputs.sales)


def make_job_factory(job_class):
    return lambda spark, folder, inputs: job_class(spark, folder)


# Query name -> (job factory, source table, output table whose commit is interrupted).
SCENARIOS = {
    "stream_sales_ingest": (make_job_factory(SalesIngest), "daily_sales", "facts"),
    "stream_csv_intake": (make_job_factory(CsvIntake), "sales_csv_lines", "log"),
    "stream_weekly_demand": (
        make_job_factory(WeeklyDemandStream),
        "daily_sales",
        "weeks",
    ),
    "stream_site_fill_rate": (
        make_job_factory(SiteFillRate),
        "daily_sales",
        "site_weeks",
    ),
    "stream_trend_monitor": (make_job_factory(TrendMonitor), "daily_sales", "signals"),
    "stream_reorder_alerts": (live_alerts, "daily_sales", "alerts"),
    "stream_corrected_fill_rate": (
        corrected_fill_rate,
        "sales_corrections",
        "applied_corrections",
    ),
}


def run_with_a_stop(inputs, folder, make_job, source, stopped_table):
    rows = awkward_tables()[source]
    feed = IncrementalFileSource(inputs.spark, folder, source)
    job = make_job(inputs.spark, f"{folder}/job", inputs)
    job.catch_up(feed.deliver(rows[0::3]))
    with stopped_before_commit(f"{folder}/job/{stopped_table}/"):
        job.catch_up(feed.deliver(rows[1::3]))
    restarted_job = make_job(inputs.spark, f"{folder}/job", inputs)
    restarted_job.catch_up(feed.deliver(rows[2::6]))
    # Simulate a crash after a batch's last write, but before Spark records it in the checkpoint commit log.
    last_commit = max((folder / "job/checkpoint/commits").glob("[0-9]*"))
    for commit_file in last_commit, last_commit.with_name(f".{last_commit.name}.crc"):
        commit_file.unlink()
    restarted_job.catch_up(feed.deliver(rows[5::6]))
    restarted_job.catch_up(feed.deliver([]))
    return read_output(inputs.spark, f"{folder}/job")


@pytest.fixture(scope="module")
def final_results(request, spark, awkward_folder, tmp_path_factory):
    """Run the selected scenarios concurrently, since a single scenario leaves most cores idle."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "final_results" in item.fixturenames
    ]
    inputs = Inputs(spark, awkward_folder)
    mktemp = tmp_path_factory.mktemp
    with ThreadPoolExecutor(len(SCENARIOS)) as pool:
        yield {
            query: pool.submit(
                run_with_a_stop, inputs, mktemp(query), *SCENARIOS[query]
            )
            for query in queries
        }


@pytest.mark.parametrize("query", SCENARIOS)
def test_out_of_order_stream_matches_batch_result_after_crash_and_replay(
    final_results, awkward_folder, query
):
    assert_tables_equal(
        final_results[query].result(), compute_expected_result(awkward_folder, query)
    )


def test_reports_after_grace_period_are_routed_to_late_reports(spark, tmp_path):
    job = WeeklyDemandStream(spark, f"{tmp_path}/job")
    feed = IncrementalFileSource(spark, tmp_path, "daily_sales")
    on_time_ts = make_sales_row(19, 0)["reported_at"]
    late_ts = make_sales_row(20, 0)["reported_at"]
    weekly_df = job.catch_up(
        feed.deliver(
            [
                make_sales_row(0, 1, reported_at=on_time_ts),
                make_sales_row(6, 10, reported_at=late_ts),
            ]
        )
    )
    assert values(weekly_df, "row_count", "demand_units") == [(1, 1)]
    assert values(job.late_reports.read(), "date", "demand_units") == [(day(6), 10)]


def test_signals_update_on_late_rows_and_when_another_sku_completes_the_week(
    spark, tmp_path
):
    job = TrendMonitor(spark, f"{tmp_path}/job")
    feed = IncrementalFileSource(spark, tmp_path, "daily_sales")

    def ingest_and_get_signals(rows):
        return values(job.catch_up(feed.deliver(rows)), "week_start", "signal")

    assert ingest_and_get_signals(
        [
            make_sales_row(0, 10),
            make_sales_row(7, 10),
            make_sales_row(14, 10),
            make_sales_row(21, 1),
        ]
    ) == [(day(14), "NORMAL")]
    assert ingest_and_get_signals([make_sales_row(15, 30)]) == [
        (day(14), "DEMAND SPIKE")
    ]
    assert ingest_and_get_signals([make_sales_row(27, 5, sku="OTHER")]) == [
        (day(21), "DEMAND DROP")
    ]


def test_trend_monitor_evicts_expired_weeks_from_state(spark, tmp_path):
    job = TrendMonitor(spark, f"{tmp_path}/job")
    feed = IncrementalFileSource(spark, tmp_path, "daily_sales")
    job.catch_up(feed.deliver([make_sales_row(7 * week, week) for week in range(30)]))
    signals_df = job.catch_up(
        feed.deliver([make_sales_row(7 * 22, 1000), make_sales_row(7 * 23, 3)])
    )
    assert values(signals_df, "week_start", "trend_units") == [(day(7 * 28), 26.0)]
    state_df = spark.read.format("statestore").load(f"{tmp_path}/job/checkpoint")
    assert state_df.select("value.groupState.demands").collect() == [
        ([29, 28, 27, 26, 25, 24, 23 + 3],)
    ]


@pytest.mark.parametrize(
    ("query", "written", "updated_keys"),
    [
        ("stream_site_fill_rate", [100], []),
        ("stream_trend_monitor", [200], [100]),
        ("stream_reorder_alerts", [100], [100, 100]),
        ("stream_corrected_fill_rate", [0, 100, 100], []),
    ],
)
def test_small_batch_updates_large_state_incrementally(
    spark, tmp_path, query, written, updated_keys
):
    def make_rows(num_skus, offsets):
        correction_fields = {
            "correction_id": 10**6 - num_skus,
            "corrected_at": make_sales_row(0, 0)["reported_at"],
            "is_deleted": False,
        }
        return [
            make_sales_row(offset, 3, f"S{n}", f"F{n}", closing_stock_units=1)
            | correction_fields
            for n in range(num_skus)
            for offset in offsets
        ]

    make_job, source, _ = SCENARIOS[query]
    history = make_rows(3000, [0, 7, 14, 22])
    catalog = [{"sku_id": f"S{n}"} for n in range(3000)]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path / "fixed", {"daily_sales": history, "sku_master": catalog}
        ),
    )
    job = make_job(spark, f"{tmp_path}/job", inputs)
    feed = IncrementalFileSource(spark, tmp_path, source)
    job.catch_up(feed.deliver(history))
    outputs = [
        output
        for output in vars(job).values()
        if isinstance(output, BatchDirectoryStore)
    ]
    snapshots = [output.read() for output in outputs]
    streaming_query = job.start(feed.deliver(make_rows(100, [23])))
    streaming_query.awaitTermination()
    for snapshot_df, output, rows_added in zip(
        snapshots, outputs, written, strict=True
    ):
        assert set(snapshot_df.inputFiles()) <= set(output.read().inputFiles())
        assert (
            snapshot_df.count() >= 3000
            and output.read().count() - snapshot_df.count() == rows_added
        )
    assert [
        operator.numRowsUpdated
        for operator in streaming_query.lastProgress.stateOperators
    ] == updated_keys


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = CsvIntake(spark, f"{tmp_path}/job")
    landing_dir.mkdir()
    # Synthetic CSV lines; the last one is deliberately truncated.
    (landing_dir / "a.csv").write_text(
        f"{SALES_CSV_HEADER}\n2024-01-02,S,F,1,0,2,2,0,3\n2024-01-02,S,F,1,0,2,2,0,3\n2024-01-\n"
    )
    with stopped_before_commit("job/log/"):
        job.catch_up(read_landing_stream(spark, str(landing_dir)))
    (landing_dir / "b.csv").write_text(f"{SALES_CSV_HEADER}\n")
    log_df = job.catch_up(read_landing_stream(spark, str(landing_dir)))

    assert values(
        log_df, "valid_lines", "invalid_lines", "demand_units", by="file_name"
    ) == [(2, 1, 4), (0, 0, 0)]
    assert (
        values(job.staging.read(), "date", "closing_stock_units") == [(day(0), 3)] * 2
    )
    assert [tuple(row) for row in job.quarantine.read().collect()] == [
        ("a.csv", "2024-01-", "field_count")
    ]


def backdate(path, days):
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def test_report_file_with_old_mtime_is_ingested(spark, tmp_path):
    job = SalesIngest(spark, f"{tmp_path}/job")
    feed = IncrementalFileSource(spark, tmp_path, "daily_sales")
    job.catch_up(feed.deliver([make_sales_row(60, 1)]))
    stream_df = feed.deliver([make_sales_row(0, 2)])
    backdate(feed.path / "2.parquet", days=60)
    assert values(job.catch_up(stream_df), "demand_units", by="date") == [2, 1]


def test_csv_file_with_old_mtime_is_ingested(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = CsvIntake(spark, f"{tmp_path}/job")
    landing_dir.mkdir()
    for file_name, days_old in [("new.csv", 0), ("old.csv", 60)]:
        (landing_dir / file_name).write_text(f"{SALES_CSV_HEADER}\n")
        backdate(landing_dir / file_name, days_old)
        log_df = job.catch_up(read_landing_stream(spark, str(landing_dir)))
    assert values(log_df, "file_name", by="file_name") == ["new.csv", "old.csv"]
