"""Tests for windows, week boundaries, demand statistics and forecast features against hand-computed values."""

from datetime import date

import pytest

from stockwright.functions.dates import last_complete_week
from stockwright.functions.measures import wmape
from stockwright.operators import baselines, features
from stockwright.operators.demand import (
    demand_stats,
    rolling_demand_stats,
    weekly_demand,
)
from stockwright.operators.periods import calendar_features, date_span, trailing_window
from stockwright.operators.prepare import densify_daily
from stockwright.operators.trend import trend_ratio, trend_signals
from tests.tables import day, make_dataframe, make_sales_row, table, values


def make_daily_sales(spark, demands):
    return table(
        spark,
        "daily_sales",
        [make_sales_row(offset, demand) for offset, demand in enumerate(demands)],
    )


def make_weekly_demand(spark, **series):
    rows = [
        make_sales_row(7 * week, demand, sku)
        for sku, demands in series.items()
        for week, demand in enumerate(demands)
    ]
    return weekly_demand(table(spark, "daily_sales", rows))


def make_forecast_features(spark, **series):
    catalog = table(
        spark, "sku_master", [{"sku_id": sku, "category": "Toys"} for sku in series]
    )
    return features.forecast_features(make_weekly_demand(spark, **series), catalog)


def test_trailing_window_bounds_are_inclusive(spark):
    sales = make_daily_sales(spark, [1] * 100)
    assert date_span(trailing_window(sales, 90)) == (day(10), day(99))
    assert date_span(trailing_window(sales, 7, as_of=day(20))) == (day(14), day(20))


def test_weeks_run_from_tuesday_to_monday(spark):
    dates = make_dataframe(
        spark,
        "date date",
        [(date(2024, 1, 1),), (date(2024, 1, 2),), (date(2025, 12, 31),)],
    )
    assert values(
        calendar_features(dates),
        "week_start",
        "weekday",
        "week_of_year",
        "month",
        by="date",
    ) == [
        (date(2023, 12, 26), 0, 1, 1),
        (date(2024, 1, 2), 1, 1, 1),
        (date(2025, 12, 30), 2, 1, 12),
    ]
    assert [last_complete_week(day(offset)) for offset in (5, 6, 7)] == [
        day(-7),
        day(0),
        day(0),
    ]


@pytest.mark.parametrize(
    ("first", "last"), [(-9, 40), (4, 18), (10, 12), (19, 19), (35, 36), (5, 4)]
)
def test_densify_daily_forward_fills_stock_and_includes_pairs_without_sales(
    spark, first, last
):
    closing_stock = {2: None, 3: 9, 5: 7, 19: None, 20: 4}
    sales = table(
        spark,
        "daily_sales",
        [
            make_sales_row(n, 1, closing_stock_units=units)
            for n, units in closing_stock.items()
        ]
        * 2,
    )
    pairs = make_dataframe(
        spark, "sku_id string, fc_id string", [("S", "F"), ("S", "NEW"), ("S", "NEW")]
    )

    def get_last_known_stock(offset):
        return next(
            (
                units
                for n, units in reversed(closing_stock.items())
                if n <= offset and units is not None
            ),
            None,
        )

    offsets = range(first, last + 1)
    expected = [
        (
            "F",
            day(n),
            int(n in closing_stock),
            get_last_known_stock(n),
            n not in closing_stock,
        )
        for n in offsets
    ]
    expected += [("NEW", day(n), 0, None, True) for n in offsets]
    grid = densify_daily(sales, pairs, (day(first), day(last)))
    key_cols = ["fc_id", "date"]
    assert (
        values(
            grid,
            *key_cols,
            "demand_units",
            "closing_stock_units",
            "is_filled",
            by=key_cols
        )
        == expected
    )


def test_demand_stats_use_population_stddev(spark):
    stats = demand_stats(make_daily_sales(spark, [2, 4, 4, None, 4, 5, 5, 7, 9]))
    assert values(
        stats, "days_observed", "avg_daily_demand", "stddev_daily_demand"
    ) == [(9, 5.0, 2.0)]


def test_demand_stats_handle_large_values_without_overflow_or_precision_loss(spark):
    sales = make_daily_sales(spark, [10**11, 10**11 + 1] * 45)
    assert values(demand_stats(sales), "avg_daily_demand", "stddev_daily_demand") == [
        (10**11 + 0.5, 0.5)
    ]
    assert (
        values(rolling_demand_stats(sales), "stddev_daily_demand", by="date")[-1] == 0.5
    )


def test_features_start_at_ninth_week_and_are_computed_per_sku(spark):
    (row,) = make_forecast_features(spark, A=[1000] * 8, B=range(1, 10)).collect()
    assert (row.sku_id, row.lag_1, row.lag_2, row.lag_4, row.lag_8) == ("B", 8, 7, 5, 1)
    assert (row.roll_mean_4, row.roll_mean_8, row.roll_std_4) == (
        6.5,
        4.5,
        pytest.approx(1.290994),
    )


def test_features_do_not_leak_current_or_future_demand(spark):
    feature_dfs = (
        make_forecast_features(spark, S=[*range(10), demand, demand])
        for demand in (0, 999)
    )
    without_spike, with_spike = (
        values(df, *features.FEATURES, by="week_start") for df in feature_dfs
    )
    assert without_spike[:3] == with_spike[:3] and without_spike[3] != with_spike[3]


@pytest.mark.parametrize(
    ("exact", "expected"),
    [(False, (9, 8, 7, 5, 6.5, 4.5)), (True, (9, 8, 6, 2, 7.5, 5.5))],
)
def test_next_week_features(spark, exact, expected):
    next_week = features.next_week_features(
        make_forecast_features(spark, S=range(1, 10)), exact
    )
    assert values(
        next_week, "lag_1", "lag_2", "lag_4", "lag_8", "roll_mean_4", "roll_mean_8"
    ) == [expected]


def test_category_codes_follow_lexicographic_order_with_nulls_last(spread_spark):
    df = make_dataframe(
        spread_spark,
        "category string",
        [("b",), (None,), ("",), ("B",), ("b",), ("é",)],
    )
    encoded = features.encode_category(df).distinct()
    assert values(encoded, "category", by="category_enc") == ["", "B", "b", "é", None]


def test_baseline_forecast_rounds_half_even_and_is_non_negative(spark):
    features_df = make_forecast_features(
        spark, A=[0] * 7 + [1, 50], B=[0] * 7 + [3, 50], C=[-9] * 12
    )
    forecast = baselines.baseline_next_week_forecast(features_df)
    assert values(forecast, "forecast_demand_units", "forecast_week") == [
        (units, day(84)) for units in (0.2, 0.8, 0.0)
    ]


def test_wmape_pools_errors_across_rows(spark):
    df = make_dataframe(
        spark, "actual long, predicted long", [(10, 12), (0, 3), (30, 25)]
    )
    assert df.agg(wmape("actual", "predicted")).first()[0] == 25.0


def test_trend_ratio_requires_three_weeks_and_minimum_history(spark):
    ratios = trend_ratio(
        make_weekly_demand(
            spark, LONG=[10, 10, 40] + [20] * 7, SHORT=[5] * 9, IDLE=[0] * 9 + [5] * 7
        )
    )
    assert values(ratios, "sku_id") == ["LONG"] * 8
    assert values(ratios, "week_start", "ratio_to_trend", by="week_start")[0] == (
        day(14),
        2.0,
    )


def test_trend_signal_thresholds_are_inclusive(spark):
    signals = trend_signals(
        make_weekly_demand(
            spark, A=[1, 1, 2], B=[2, 3, 1], C=[2, 2, 2], D=[0, 0, 0], E=[1, 9]
        )
    )
    assert values(signals, "signal") == [
        "DEMAND SPIKE",
        "DEMAND DROP",
        "NORMAL",
        "NORMAL",
    ]
