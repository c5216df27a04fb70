"""Tests for piecewise linear, robust and daily trend models."""

from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tallyhouse.forecasting.bands import compute_uncertainty_bands
from tallyhouse.forecasting.daily import (
    build_daily_histories,
    forecast_days,
    solve_daily,
)
from tallyhouse.forecasting.robust_trend import least_absolute_line
from tallyhouse.forecasting.trend_seasonality import (
    fit_trend_seasonality,
    solve_monthly,
)
from tallyhouse.queries import forecasts, models
from tallyhouse.queries.series import robust_sales_trend
from tallyhouse.queries.sql_parts import SALES_TOTAL
from tests.brute_force import (
    assert_optimal_piecewise_fit,
    group_by_series,
    min_absolute_error,
    min_grid_search_error,
    monthly_series,
)
from tests.building import (
    create_input_df,
    create_histories_df,
    month,
    generate_noisy_series,
    collect_sorted_rows,
    make_order_lines,
)
from tests.comparing import run_duckdb
from tests.odd_tables import write_tables

# Sampling from a few distinct values produces ties, constant segments and exact fits.
AMOUNTS = st.sampled_from([0.0, 0.0, 0.0, 1.0, -1.0, 1e6]) | st.integers(-999, 999).map(
    float
)
SERIES = st.integers(2, 60).flatmap(lambda n: st.lists(AMOUNTS, min_size=n, max_size=n))
HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(SERIES, st.integers(0, 2))
def test_solve_monthly_finds_optimal_piecewise_fit(values, smoothness):
    y = np.array(values)
    for _ in range(smoothness):
        y = y.cumsum()
    fit = {name: param[0] for name, param in solve_monthly(y[None]).items()}
    t = np.arange(len(y))
    changepoint_effect = (
        np.maximum(t[:, None] - fit["bend_months"], 0) @ fit["slope_changes"]
    )
    trend = fit["start_level"] + fit["start_trend"] * t + changepoint_effect
    assert_optimal_piecewise_fit(y, trend, fit["season"][t % 12])


@HYPOTHESIS_SETTINGS
@given(SERIES)
def test_least_absolute_line_minimizes_absolute_error(values):
    error = least_absolute_line(np.array([values]))["abs_error"][0]
    assert error == approx(min_absolute_error(values), abs=1e-6)


@pytest.mark.parametrize(
    ("query", "key", "horizon"),
    [
        (models.trend_seasonality_train, "productline", 0),
        (forecasts.product_trend_seasonality_forecast, "productcode", 12),
    ],
)
def test_stored_components_are_optimal_and_extrapolate_over_horizon(
    spark, data_dir, query, key, horizon
):
    expected = {
        name: s for name, s in monthly_series(data_dir, key).items() if s.n_obs >= 2
    }
    result_df = query(spark, data_dir)
    fitted = group_by_series(result_df.collect(), result_df.columns[0])
    assert fitted.keys() == expected.keys()
    for name, rows in fitted.items():
        y, n = expected[name].y, len(expected[name].y)
        trend, seasonal = np.array([(row.trend, row.seasonal) for row in rows]).T
        assert [row.ds for row in rows[:n]] == expected[name].months
        assert [row.y for row in rows] == approx(y + [None] * horizon)
        assert_optimal_piecewise_fit(y, trend[:n], seasonal[:n])
        assert np.allclose(np.diff(trend[n - 2 :], 2), 0, atol=1e-6)
        assert np.array_equal(seasonal[12:], seasonal[:-12])


def test_fit_results_include_every_product(spark, data_dir):
    fits = models.trend_seasonality_fit(spark, data_dir).collect()
    assert {fit.series: (fit.n_obs, fit.sse is None) for fit in fits} == {
        name: (series.n_obs, series.n_obs < 2)
        for name, series in monthly_series(data_dir).items()
    }


def test_training_run_stores_both_families_with_finite_forecasts(spark, data_dir):
    expected = monthly_series(data_dir, "productline")
    rows = models.training_run(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 2 * len(expected)
    for row in rows:
        series = expected[row.productline]
        assert row[3:6] == (series.n_obs, series.months[0], series.months[-1])
        if series.n_obs < 2:
            assert (row.method, row.sse, row.next_yhat) == ("too_short", None, None)
            continue
        t = np.arange(len(series.y))
        is_seasonal = series.n_obs >= 24 if row.family == "smoothing" else len(t) >= 25
        design = np.column_stack(
            [t**0, t, *(t % 12 == month for month in range(11 * is_seasonal))]
        )
        ols_sse = (
            (series.y - design @ np.linalg.lstsq(design, series.y)[0]) ** 2
        ).sum()
        max_sse = (
            min_grid_search_error(series) if row.family == "smoothing" else ols_sse
        )
        assert row.method == ("seasonal" if is_seasonal else "trend")
        assert row.sse <= max_sse * (1 + 1e-9) + 1e-9 and np.isfinite(row.next_yhat)


def test_both_families_extrapolate_linear_growth(spark, tmp_path):
    lines = make_order_lines({"long": range(30), "short": range(3), "new": [1]})
    data_dir = write_tables(tmp_path, {"order_lines": lines})
    assert collect_sorted_rows(forecasts.product_line_forecast(spark, data_dir)) == [
        (family, name, month(length + step - 1), step, approx(length + step - 1))
        for family in ("smoothing", "trend_seasonality")
        for name, length in [("long", 30), ("short", 3)]
        for step in range(1, 13)
    ]


def test_changepoint_and_seasonality_are_recovered_independently_of_other_series(spark):
    t = np.arange(48)
    y = 500 + 10 * t - 25 * np.maximum(t - 21, 0) + np.where(t % 12 == 7, 110, -10)
    single_fit = fit_trend_seasonality(create_histories_df(spark, {"bent": y})).first()
    assert (single_fit.start_trend, single_fit.trend) == approx((10, -15), abs=1e-3)
    assert single_fit.season == approx([-10] * 11 + [110], abs=1e-3)
    batch_df = create_histories_df(
        spark, generate_noisy_series(40, 48) | {"bent": y}
    ).coalesce(1)
    assert single_fit in fit_trend_seasonality(batch_df).collect()


def test_uncertainty_bands_cover_about_80_percent_of_holdout_months(spark):
    series = generate_noisy_series(300, 48)
    fits_df = fit_trend_seasonality(
        create_histories_df(spark, {name: y[:36] for name, y in series.items()})
    )
    rows = compute_uncertainty_bands(fits_df).collect()
    covered = [
        row.yhat_lower <= series[row.series][35 + row.step] <= row.yhat_upper
        for row in rows
    ]
    assert len(covered) == 300 * 12 and 0.76 <= np.mean(covered) <= 0.84


def test_changepoint_widens_uncertainty_bands(spark):
    t = np.arange(48)
    noise = np.random.default_rng(0).normal(0, 3, 48).round(2)
    series = {"straight": 10 * t + noise, "bent": 10 * np.abs(t - 21) + noise}
    bands = group_by_series(
        compute_uncertainty_bands(
            fit_trend_seasonality(create_histories_df(spark, series))
        ).collect()
    )
    widths = {
        name: steps[-1].yhat_upper - steps[-1].yhat_lower
        for name, steps in bands.items()
    }
    assert widths["bent"] > 5 * widths["straight"]


def test_uncertainty_bands_contain_forecast_and_never_narrow(spark, data_dir):
    bands = group_by_series(
        forecasts.trend_uncertainty_intervals(spark, data_dir).collect()
    )
    assert bands.keys() == {
        name for name, s in monthly_series(data_dir).items() if s.n_obs >= 2
    }
    for rows in bands.values():
        assert len(rows) == 12 and all(
            r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows
        )
        assert np.all(
            np.diff([row.yhat_upper - row.yhat_lower for row in rows]) >= -1e-7
        )


def test_robust_sales_trend_minimizes_absolute_error(spark, data_dir):
    expected = {
        name: s.y for name, s in monthly_series(data_dir).items() if s.n_obs >= 6
    }
    rows = robust_sales_trend(spark, data_dir).collect()
    assert sorted(row.series for row in rows) == sorted(expected)
    for row in rows:
        y = expected[row.series]
        yhat = row.intercept + row.slope * np.arange(row.n_months)
        assert row.abs_error == approx(np.abs(y - yhat).sum(), abs=1e-6)
        assert row.abs_error == approx(min_absolute_error(y), abs=1e-6)


def test_daily_components_are_recovered(spark):
    t = np.arange(830)
    yearly = 30 * np.cos(t / 365.25 * 2 * np.pi)
    components = np.array([100 + t / 4, np.where(t % 7 == 2, 60, -10), yearly])
    lines = [
        {
            "productline": "Kites",
            "orderdate": date(2021, 1, 1) + timedelta(day),
            "sales": total,
        }
        for day, total in enumerate(components.sum(axis=0)[:800].round(2))
    ]
    rows = forecast_days(
        build_daily_histories(create_input_df(spark, "order_lines", lines)), 30
    ).collect()
    estimated = np.array(
        [(row.trend, row.weekly, row.yearly) for row in group_by_series(rows)["Kites"]]
    )
    assert estimated.T == approx(components[:, 800:], abs=0.05)
    assert {row.actual for row in rows} == {None}


def test_daily_forecast_is_robust_to_single_outlier():
    y = np.random.default_rng(0).normal(100, 10, (1, 900))
    y[0, 550] = 50_000
    assert sum(solve_daily(y, 91).values()) == approx(100, abs=5)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "empty_dir"])
def test_daily_forecasts_are_no_worse_than_baselines_on_holdout(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT productline AS series, orderdate AS ds, {SALES_TOTAL} AS y FROM order_lines
        WHERE productline IS NOT NULL AND orderdate IS NOT NULL GROUP BY ALL"""
    result = group_by_series(
        forecasts.daily_sales_forecast(spark, data_dir).collect(), "productline"
    )
    errors = np.zeros(3)
    for name, days in group_by_series(run_duckdb(sql, data_dir).to_pylist()).items():
        y = np.bincount(
            [(d["ds"] - days[0]["ds"]).days for d in days], [d["y"] for d in days]
        )
        assert (name in result) == (len(y) >= 822)
        if rows := result.get(name):
            assert [row.actual for row in rows] == approx(y[-91:]) and rows[
                -1
            ].ds == days[-1]["ds"]
            predictions = ([row.yhat for row in rows], y[-455:-364], y[-455:-91].mean())
            errors += [((y[-91:] - yhat) ** 2).sum() for yhat in predictions]
    assert errors[0] <= errors[1:].min()
