"""Tests that batch jobs publish correct results, are idempotent and recover from interruptions."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from stockwright.jobs import analytics, daily_alerts, merges, report
from stockwright.jobs.daily_refresh import DailyRefresh
from stockwright.jobs.replenishment import STAGES, ReplenishmentRun
from stockwright.models.trees import GradientBoosting, RandomForest
from stockwright.operators.alerts import URGENCY_SEVERITY
from stockwright.outputs import read_output
from stockwright.plans import anomalies, jobs
from stockwright.sources.inputs import Inputs
from tests.comparison import assert_tables_equal, compute_expected_result
from tests.stops import stopped_before_commit
from tests.tables import (
    HISTORY_DAYS,
    awkward_tables,
    day,
    make_sales_row,
    table,
    values,
    write_tables,
)

TINY_MODELS = (RandomForest(trees=2, depth=3), GradientBoosting(trees=2))


def read_csv_parts_in_order(path: str) -> pd.DataFrame:
    return pd.concat(
        [
            pd.read_csv(part, keep_default_na=False)
            for part in sorted(Path(path).glob("*.csv"))
        ]
    )


@pytest.fixture(scope="module")
def planning(spread_spark, awkward_folder, tmp_path_factory):
    """Return a completed run that was interrupted at the end of its second stage and then resumed."""
    run_args = (
        Inputs(spread_spark, awkward_folder),
        str(tmp_path_factory.mktemp("run")),
        TINY_MODELS,
    )
    with stopped_before_commit("progress", after=3):
        ReplenishmentRun(*run_args).run()
    resumed = ReplenishmentRun(*run_args)
    assert resumed.run() == ["forecasting", "automation", "report"]
    return resumed


@pytest.mark.parametrize(("view", "query"), analytics.VIEWS.items())
def test_sql_views_return_expected_results(planning, awkward_folder, view, query):
    assert_tables_equal(
        planning.inputs.spark.sql(f"SELECT * FROM {view}"),
        compute_expected_result(awkward_folder, query),
    )


def test_open_alerts_match_baseline_skus_and_use_model_forecast(
    planning, awkward_folder
):
    forecast_cols = ["forecast_demand_units", "suggested_order_qty", "alert_message"]
    alerts = planning.report.read("open_alerts")
    assert_tables_equal(
        alerts.drop(*forecast_cols),
        compute_expected_result(awkward_folder, "open_alerts").drop(forecast_cols),
    )
    forecast = planning.results.read("next_week_forecast")
    assert alerts.join(
        forecast, ["sku_id", "forecast_demand_units"], "left_anti"
    ).isEmpty()
    assert (
        len(planning.report.names()) == 9
        and planning.report.read("model_comparison").count() == 4
    )


def test_published_rows_are_sorted_across_part_files(planning):
    classes, actions, alerts, demand_anomalies = (
        read_csv_parts_in_order(planning.results.path(name))
        for name in (
            "abc_classification",
            "reorder_actions",
            "reorder_alerts",
            "demand_anomalies",
        )
    )
    assert (
        classes.revenue_rank.is_monotonic_increasing
        and demand_anomalies.anomaly_score.is_monotonic_increasing
    )
    for sort_keys in (
        zip(actions.action == "OK", actions.abc_class),
        zip(-alerts.urgency.map(URGENCY_SEVERITY), alerts.abc_class),
    ):
        sort_keys = list(sort_keys)
        assert sort_keys == sorted(sort_keys)
    assert ((alerts.alert_message == "") == (alerts.urgency == "OK")).all()


def test_rerunning_one_stage_invalidates_only_downstream_stages(planning):
    assert planning.run() == []
    alerts_before = planning.report.read("open_alerts").toArrow()
    planning.run_stage("automation")
    assert planning.run() == ["report"]
    assert_tables_equal(planning.report.read("open_alerts"), alerts_before)


def test_changed_inputs_invalidate_all_stages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ReplenishmentRun, "_execute", lambda run, stage: None)
    job = ReplenishmentRun(
        Inputs(spark, write_tables(tmp_path / "in", {})), str(tmp_path / "out")
    )
    assert (job.run(), job.run()) == (list(STAGES), [])
    write_tables(tmp_path / "in", awkward_tables())
    assert job.run() == list(STAGES)


def test_missing_column_fails_run_before_any_write(spark, awkward, tmp_path):
    awkward.sales.write.parquet(f"{tmp_path}/in/daily_sales.parquet")
    awkward.catalog.drop("moq_units").write.parquet(f"{tmp_path}/in/sku_master.parquet")
    with pytest.raises(ValueError, match="lacks the columns moq_units"):
        ReplenishmentRun(Inputs(spark, f"{tmp_path}/in"), f"{tmp_path}/out").run()
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("format", report.FORMATS)
def test_export_overwrites_previous_report(spark, awkward, tmp_path, format):
    catalog = awkward.catalog.drop("assigned_fcs")
    output_report = report.Report(spark, str(tmp_path))
    output_report.export({"catalog": awkward.sites, "dropped": awkward.sites})
    output_report.export({"catalog": catalog, "nothing": catalog.limit(0)}, format)
    assert (
        output_report.names() == ["catalog", "nothing"]
        and output_report.read("nothing").isEmpty()
    )
    assert sorted(path.name for path in tmp_path.glob("[!_]*")) == [
        "catalog",
        "nothing",
    ]
    assert_tables_equal(output_report.read("catalog"), catalog)


def test_alert_history_is_correct_after_interruption_backfill_and_rerun(
    spark, awkward, awkward_folder, tmp_path
):
    path = str(tmp_path)
    dates = [day(HISTORY_DAYS - offset) for offset in range(7, 0, -1)]
    assert daily_alerts.run_daily_alerts(awkward, path, dates[5]) == [dates[5]]
    with stopped_before_commit("run_date=", after=3):
        daily_alerts.run_daily_alerts(
            awkward, path, dates[0], dates[-1], dates_per_pass=3
        )
    assert daily_alerts.run_daily_alerts(awkward, path, dates[0], dates[-1]) == [
        dates[3],
        dates[4],
        dates[6],
    ]
    assert daily_alerts.run_daily_alerts(awkward, path, dates[2], redo=True) == [
        dates[2]
    ]
    assert_tables_equal(
        daily_alerts.alert_history(spark, path),
        compute_expected_result(awkward_folder, "scheduled_alert_job"),
    )


def test_date_without_alerts_is_marked_complete(awkward, tmp_path):
    assert daily_alerts.run_daily_alerts(awkward, str(tmp_path), day(-5)) == [day(-5)]
    assert daily_alerts.run_daily_alerts(awkward, str(tmp_path), day(-5)) == []


def test_run_date_after_latest_sales_is_rejected(awkward, tmp_path):
    with pytest.raises(ValueError, match="no sales for"):
        daily_alerts.run_daily_alerts(awkward, str(tmp_path), day(HISTORY_DAYS))


@pytest.mark.parametrize(
    ("kind", "base", "feed", "query"),
    [
        (
            merges.CorrectedSales,
            "daily_sales",
            "sales_corrections",
            "merge_sales_corrections",
        ),
        (merges.UpdatedCatalog, "sku_master", "sku_updates", "merge_catalog_updates"),
    ],
)
def test_merge_is_idempotent_and_handles_out_of_order_and_interrupted_batches(
    spark, awkward, tmp_path, kind, base, feed, query
):
    target = kind(spark, str(tmp_path))
    changes = awkward.read(feed)
    batch_1, batch_2, batch_3 = (
        changes.where(col(changes.columns[0]) % 3 == bucket) for bucket in (2, 0, 1)
    )
    target.start_from(awkward.read(base))
    target.merge(batch_1)
    with stopped_before_commit("batch="):
        target.merge(batch_2)
    target.start_from(awkward.read(base))
    target.merge(batch_3)
    target.merge(batch_2)
    assert_tables_equal(target.read(), compute_expected_result(awkward.folder, query))

    files_before = sorted(tmp_path.rglob("*"))
    target.merge(changes)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_merge_appends_corrections_without_rewriting_existing_rows(
    spread_spark, tmp_path
):
    target = merges.CorrectedSales(spread_spark, str(tmp_path))
    target.start_from(
        table(
            spread_spark,
            "daily_sales",
            [make_sales_row(offset, 1, sku) for offset in range(5) for sku in "AB"],
        )
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    change_metadata = {
        "correction_id": 1,
        "corrected_at": make_sales_row(9, 0)["reported_at"],
        "is_deleted": False,
    }
    target.merge(
        table(
            spread_spark,
            "sales_corrections",
            [make_sales_row(2, 50, "A") | change_metadata],
        )
    )
    files_after = set(tmp_path.rglob("*.parquet"))
    assert (
        files_before < files_after
        and sum(len(pd.read_parquet(file)) for file in files_after - files_before) == 1
    )
    assert sorted(row.demand_units for row in target.read().collect()) == [1] * 9 + [50]


def test_weekly_demand_refresh_is_idempotent(spark, awkward, tmp_path):
    target = merges.WeeklyDemandTable(spark, str(tmp_path))
    target.start_from(awkward.sales)
    files_before = set(target.read().inputFiles())
    for _ in range(2):
        refreshed = target.refresh(awkward.sales, awkward.read("sales_corrections"))
    expected = compute_expected_result(awkward.folder, "refresh_weekly_demand")
    assert_tables_equal(
        refreshed.drop("previous_demand_units"), expected.drop("previous_demand_units")
    )
    assert files_before & set(target.read().inputFiles())


def test_stored_tables_ingest_reports_arriving_after_their_corrections(
    spark, awkward, tmp_path
):
    initial_sales = awkward.sales.where(col("date") < day(300))
    corrections = awkward.read("sales_corrections")
    sales = merges.CorrectedSales(spark, f"{tmp_path}/sales")
    weekly = merges.WeeklyDemandTable(spark, f"{tmp_path}/w")
    sales.start_from(initial_sales)
    sales.merge(corrections)
    sales.add_reports(awkward.sales.where(col("date") >= day(290)))
    assert_tables_equal(
        sales.read(), compute_expected_result(awkward.folder, "merge_sales_corrections")
    )

    weekly.start_from(initial_sales)
    weekly.refresh(awkward.sales, corrections, since=day(300))
    expected = compute_expected_result(awkward.folder, "refresh_weekly_demand")
    assert_tables_equal(
        read_output(spark, f"{tmp_path}/w"),
        expected.drop(["previous_demand_units", "touched"]),
    )


def test_automation_digest_matches_upstream_results(spark, realistic_folder):
    digest = jobs.automation_job(spark, realistic_folder)
    alert_cols = ["sku_id", "urgency", "suggested_order_qty"]
    assert_tables_equal(
        digest.select(alert_cols),
        compute_expected_result(realistic_folder, "reorder_alerts").select(alert_cols),
    )
    messages = compute_expected_result(realistic_folder, "open_alerts").select(
        ["sku_id", "alert_message"]
    )
    assert_tables_equal(
        digest.where("NOT alert_message <=> ''").select(messages.column_names), messages
    )

    pdf = digest.toPandas().set_index("sku_id")
    anomaly_counts = (
        anomalies.demand_anomalies(spark, realistic_folder)
        .toPandas()
        .sku_id.value_counts()
    )
    assert (
        pdf.anomaly_weeks.any()
        and (pdf.anomaly_weeks == anomaly_counts.reindex(pdf.index, fill_value=0)).all()
    )
    (impact,) = compute_expected_result(realistic_folder, "policy_impact").to_pylist()
    assert set(pdf.fill_rate_after_pct) == {impact["fill_rate_after_pct"]}


def test_daily_refresh_is_independent_of_batching_and_recovers_from_interruption(
    spark, awkward, tmp_path
):
    batches = [
        {name: rows[start::2] for name, rows in awkward_tables().items()}
        for start in (1, 0)
    ]
    lines = awkward_tables()["sales_csv_lines"]
    for tables, has_file_a in zip(batches, (True, False), strict=True):
        tables["sales_csv_lines"] = [
            line for line in lines if (line["file_name"] == "a.csv") == has_file_a
        ]
    batch_1, batch_2 = (
        Inputs(spark, write_tables(tmp_path / str(i), tables))
        for i, tables in enumerate(batches)
    )
    job = DailyRefresh(spark, f"{tmp_path}/out")
    job.run(batch_1, batch_1.read("sales_csv_lines"))
    with stopped_before_commit("valid_lines"):
        job.run(batch_2, batch_2.read("sales_csv_lines"))
    alerts = job.run(batch_2, batch_2.read("sales_csv_lines"))

    expected = compute_expected_result(awkward.folder, "daily_refresh_job")
    assert_tables_equal(alerts.select(expected.column_names), expected)
    assert_tables_equal(
        job.loaded.rejected(),
        compute_expected_result(awkward.folder, "sales_csv_quarantine"),
    )
    assert_tables_equal(
        job.catalog.read(),
        compute_expected_result(awkward.folder, "merge_catalog_updates"),
    )


def test_daily_refresh_precedence_is_corrections_then_csv_then_reports(spark, tmp_path):
    change_metadata = {
        "corrected_at": make_sales_row(70, 0)["reported_at"],
        "is_deleted": False,
    }
    lines = [f"{day(offset)},S,F,1,0,20,20,0,{offset}" for offset in (61, 62, 63, 64)]
    tables = {
        "daily_sales": [
            make_sales_row(offset, 1, sku, closing_stock_units=0)
            for offset in range(64)
            for sku in ("S", "GONE")
        ],
        "sales_csv_lines": [{"file_name": "a.csv", "line": line} for line in lines],
        "sales_corrections": [
            make_sales_row(62, 300) | change_metadata | {"correction_id": 1},
            make_sales_row(64, None)
            | change_metadata
            | {"correction_id": 2, "is_deleted": True},
        ],
        "sku_master": [
            {"sku_id": sku, "supplier_lead_time_days": 30} for sku in ("S", "GONE")
        ],
        "sku_updates": [
            {
                "update_id": 1,
                "changed_at": change_metadata["corrected_at"],
                "is_deleted": True,
                "sku_id": "GONE",
            }
        ],
    }
    feeds = Inputs(spark, write_tables(tmp_path / "feeds", tables))
    alerts = DailyRefresh(spark, f"{tmp_path}/out").run(
        feeds, feeds.read("sales_csv_lines")
    )
    assert values(alerts, "sku_id", "as_of_date", "on_hand_units", "urgency") == [
        ("S", day(63), 63, "CRITICAL")
    ]
    sales = read_output(spark, f"{tmp_path}/out").where("sku_id = 'S'")
    assert values(sales, "demand_units", by="date") == [1] * 61 + [20, 300, 20]
