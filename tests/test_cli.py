"""Tests that each CLI command runs its job with the given input and output paths."""

import pytest

from stockwright.cli import main
from stockwright.jobs.report import Report
from stockwright.operators.policy import PolicySettings
from stockwright.plans.alerts import reorder_alerts_sql
from stockwright.plans.policy import reorder_actions_sql, reorder_points_sql
from stockwright.sources.results import Results
from tests.comparison import assert_tables_equal, compute_expected_result, run_sql


def test_baseline_run_on_csv_input_produces_expected_report(
    spark, awkward_folder, tmp_path
):
    main(["export", "--input", awkward_folder, "--output", f"{tmp_path}/csv"])
    main(
        [
            "run",
            "--input",
            f"{tmp_path}/csv",
            "--format",
            "csv",
            "--output",
            f"{tmp_path}/out",
            "--baseline",
        ]
    )
    report = Report(spark, f"{tmp_path}/out/report")
    for name in (
        "open_alerts",
        "reorder_points_stepwise",
        "impact_metrics",
        "baseline_accuracy",
    ):
        assert_tables_equal(
            report.read(name), compute_expected_result(awkward_folder, name)
        )


def test_query_writes_result_to_parquet(spark, awkward_folder, tmp_path):
    main(
        [
            "query",
            "demand_stats",
            "--input",
            awkward_folder,
            "--output",
            f"{tmp_path}/stats",
        ]
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/stats"),
        compute_expected_result(awkward_folder, "demand_stats"),
    )


def test_sql_can_join_input_tables_and_views(spark, awkward_folder, tmp_path):
    statement = """
        SELECT abc_class, sum(demand_units) AS total_demand_units
        FROM daily_sales JOIN v_abc_classification USING (sku_id) GROUP BY abc_class"""
    main(
        ["sql", statement, "--input", awkward_folder, "--output", f"{tmp_path}/totals"]
    )
    expected = compute_expected_result(awkward_folder, "fill_rate_by_class").select(
        ["abc_class", "total_demand_units"]
    )
    assert_tables_equal(spark.read.parquet(f"{tmp_path}/totals"), expected)


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "alerts --date 2025-01-06 --until 2025-01-07",
            "run_date=2025-01-07/batch=*/_SUCCESS",
        ),
        ("supply", "supply_plan/_SUCCESS"),
        ("snapshot", "inventory_snapshot.csv/_SUCCESS"),
        ("merge sales --since 2025-03-01", "reports/batch=*1-*/_SUCCESS"),
        ("merge catalog", "updates/batch=*/_SUCCESS"),
        ("stream site-fill-rate", "site_weeks/batch=*/_SUCCESS"),
        (
            "refresh --since 2025-02-01 --extra-days 7",
            "results/reorder_alerts/_SUCCESS",
        ),
    ],
)
def test_command_writes_its_output(spark, awkward_folder, tmp_path, command, written):
    main([*command.split(), "--input", awkward_folder, "--output", str(tmp_path)])
    assert list(tmp_path.glob(written))


def test_merged_table_can_be_shown_and_used_as_input(spark, awkward_folder, tmp_path):
    expected = compute_expected_result(awkward_folder, "merge_catalog_updates").drop(
        "last_update_id"
    )
    main(
        [
            "merge",
            "catalog",
            "--input",
            awkward_folder,
            "--output",
            f"{tmp_path}/catalog",
        ]
    )
    main(["show", "--input", f"{tmp_path}/catalog", "--output", f"{tmp_path}/shown"])
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/shown").select(expected.column_names), expected
    )

    stored_args = ["--stored", f"sku_master={tmp_path}/catalog"]
    main(
        [
            "sql",
            "SELECT * FROM sku_master",
            "--input",
            awkward_folder,
            *stored_args,
            "--output",
            f"{tmp_path}/used",
        ]
    )
    assert_tables_equal(spark.read.parquet(f"{tmp_path}/used"), expected)


@pytest.mark.parametrize("command", ["query demand_stats", "snapshot"])
def test_missing_column_raises_instead_of_reading_nulls(awkward, tmp_path, command):
    awkward.sales.drop("demand_units").write.parquet(f"{tmp_path}/daily_sales.parquet")
    with pytest.raises(ValueError, match="lacks the columns demand_units"):
        main(
            [*command.split(), "--input", str(tmp_path), "--output", f"{tmp_path}/out"]
        )


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--input", "anywhere"])
    assert "reorder_actions" in capsys.readouterr().err


def test_policy_settings_apply_to_published_actions(
    spark, awkward_folder, tmp_path, capsys
):
    policy_args = (
        "--stats-days 56 --revenue-days 182 --cuts 70 90 --z 2.33 1.88 1.04".split()
    )
    main(["policy", *policy_args, "--input", awkward_folder, "--output", str(tmp_path)])
    assert "default_action" in capsys.readouterr().out
    columns = ["sku_id", "abc_class", "reorder_point_units", "action"]
    published = Results(spark, str(tmp_path)).read("reorder_actions").select(columns)
    assert_tables_equal(
        published,
        compute_expected_result(awkward_folder, "policy_settings_job").select(columns),
    )


def test_cover_settings_combine_with_policy_settings_and_overwrite_results(
    spark, awkward_folder, tmp_path, capsys
):
    command = [
        "policy",
        "--input",
        awkward_folder,
        "--output",
        str(tmp_path),
        "--compare",
        "quantities",
    ]
    results = Results(spark, str(tmp_path))
    results.publish(
        reorder_actions=spark.createDataFrame(
            compute_expected_result(awkward_folder, "reorder_actions")
        )
    )
    main(
        [
            *command,
            *"--stats-days 56 --cover-days 35 --extra-days 0 --critical-fraction 0.1".split(),
        ]
    )
    assert "default_cover_order_qty" in capsys.readouterr().out
    points_sql = reorder_points_sql(settings=PolicySettings(stats_days=56))
    assert_tables_equal(
        results.read("reorder_actions"),
        run_sql(awkward_folder, reorder_actions_sql(points_sql, 35)),
    )
    alerts = results.read("reorder_alerts").drop("alert_message")
    assert_tables_equal(
        alerts, run_sql(awkward_folder, reorder_alerts_sql(points_sql, 0, 0.1))
    )
