"""Tests for the physical plan properties that let queries scale to very large tables."""

import re

import pytest

from stockwright.plans.directory import discover_queries


@pytest.fixture
def plan_of(spread_spark, awkward_folder, capsys):
    def explain(name):
        discover_queries()[name](spread_spark, awkward_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_trailing_window_pushes_down_date_filter_and_prunes_columns(plan_of):
    plan = plan_of("demand_stats")
    assert (
        "GreaterThanOrEqual(date,2024-12-07), LessThanOrEqual(date,2025-03-06)" in plan
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<date:date,sku_id:string,demand_units:bigint>"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "abc_classification",
        "abc_classification_peers",
        "open_alerts",
        "densify_daily",
        "tag_promotions",
        "promo_uplift",
        "revenue_at_effective_price",
        "rolling_demand_stats",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, name):
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan_of(name)
    )


@pytest.mark.parametrize("name", ["demand_anomalies", "backtest_periodic_review"])
def test_python_udfs_run_once_on_arrow_batches(plan_of, name):
    assert re.findall(r"\(\d+\) (\w+EvalPython)", plan_of(name)) == ["ArrowEvalPython"]


def test_per_sku_windows_and_aggregations_share_one_shuffle(plan_of):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of("isolation_scores"))) == 2


def test_gap_filling_avoids_joins_and_shuffling_by_date(plan_of):
    plan = plan_of("densify_daily")
    shuffle_keys = [
        re.sub(r"#\d+", "", match)
        for match in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]
    assert (
        len(shuffle_keys) == 2
        and not any("date" in key for key in shuffle_keys)
        and "Join" not in plan
    )


@pytest.mark.parametrize(
    ("name", "spread_by"),
    [
        ("approx_sales_profile", "merge_part"),
        ("approx_demand_quantiles", "demand_units"),
    ],
)
def test_group_summaries_use_two_stage_aggregation(plan_of, name, spread_by):
    *_, partial_keys, final_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", plan_of(name)
    )
    assert spread_by in partial_keys and spread_by not in final_keys
