"""Test that walk-forward optimizations leave the weekly plans unchanged."""

import random

import pytest
from pyspark.sql.functions import col

from stockwright.models import walk_forward
from stockwright.models.linear import LinearDemandLearner
from stockwright.operators.demand import weekly_demand
from stockwright.operators.policy_history import _window_totals
from tests import test_tree_growth
from tests.comparison import assert_tables_equal
from tests.costs import measure_job_metrics
from tests.tables import day, make_sales_row, table, values

weeks = test_tree_growth.weeks


def test_fits_models_for_all_origins_in_one_pass(spark, weeks):
    learner = LinearDemandLearner()
    origins = [day(7 * week) for week in (0, *range(38, 50))]
    single_origin_run, multi_origin_run = (
        measure_job_metrics(spark, learner.fit_before, weeks, fit_origins)
        for fit_origins in (origins[-1:], origins)
    )
    assert (
        multi_origin_run.jobs == single_origin_run.jobs
        and list(multi_origin_run.result) == origins[1:]
    )
    for origin in origins[1], origins[-1]:
        models = multi_origin_run.result[origin], learner.fit(
            weeks.where(col("week_start") < origin)
        )
        actual, expected = (
            values(model.predict(weeks), "forecast_units", by=["sku_id", "week_start"])
            for model in models
        )
        assert actual == pytest.approx(expected, abs=1e-6)


def test_weekly_rollup_of_old_history_preserves_window_totals(spark):
    rng = random.Random(2)
    cutoff_dates = [day(482), day(489)]
    last_offset = 490
    start_offsets = {"OLD": 3, "AT_OPENING": 118, "BEFORE_STATISTICS": 392, "NEW": 450}
    rows = [
        make_sales_row(
            offset, rng.randint(offset == start_offset, 3), sku, is_promo_day=0
        )
        for sku, start_offset in start_offsets.items()
        for offset in range(start_offset, last_offset + 1)
    ]
    sales_df = table(spark, "daily_sales", rows)
    rollup_df = walk_forward._fill_missing_days(
        sales_df, cutoff_dates, day(last_offset)
    )
    assert rollup_df.select("date").distinct().count() < last_offset / 3
    assert_tables_equal(weekly_demand(rollup_df), weekly_demand(sales_df))
    assert_tables_equal(
        _window_totals(rollup_df, cutoff_dates), _window_totals(sales_df, cutoff_dates)
    )
