"""Tests for backtesting forecast models on holdout months."""

from collections import Counter

import numpy as np
from pytest import approx

from tallyhouse.forecasting.backtests import holdout_forecasts
from tallyhouse.plans.training import train_and_test_pooled
from tallyhouse.queries.forecasts import holdout_evaluation, pooled_sales_model
from tests.brute_force import monthly_series
from tests.building import (
    create_input_df,
    create_histories_df,
    month,
    generate_noisy_series,
    collect_sorted_rows,
    make_order_lines,
)


def test_each_family_forecasts_six_month_holdout_for_long_series(spark, data_dir):
    expected = {
        name: s for name, s in monthly_series(data_dir).items() if s.n_obs >= 30
    }
    rows = holdout_evaluation(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 3 * 6 * len(expected)
    for row in rows:
        series = expected[row.series]
        t = series.months.index(row.ds, -6)
        assert row.actual == approx(series.y[t]) and np.isfinite(row.yhat)
        assert row.family != "seasonal_naive" or row.yhat == approx(series.y[t - 12])


def test_both_families_outperform_seasonal_naive_baseline(spark, medium_dir, capsys):
    errors = Counter()
    for row in holdout_evaluation(spark, medium_dir).collect():
        errors[row.family] += abs(row.yhat - row.actual)
    assert (
        max(errors["smoothing"], errors["trend_seasonality"]) < errors["seasonal_naive"]
    )
    assert "seasonal_naive" in capsys.readouterr().out


def test_holdout_values_do_not_leak_into_training(spark):
    y = generate_noisy_series(1, 40)["s0"]
    series = {"plain": y, "changed": np.concatenate([y[:-6], 50 * y[-6:]])}
    rows = collect_sorted_rows(
        holdout_forecasts(create_histories_df(spark, series)),
        "series",
        "family",
        "ds",
        "yhat",
    )
    assert [row[1:] for row in rows[:18]] == [row[1:] for row in rows[18:]]


def test_pooled_model_predicts_all_test_months_with_one_year_of_history(
    spark, data_dir
):
    series_by_name = monthly_series(data_dir)
    latest_month = max(
        (series.months[-1] for series in series_by_name.values()), default=None
    )
    expected = sorted(
        (name, ds, approx(series.y[t]), approx(series.y[t - 1]))
        for name, series in series_by_name.items()
        for t, ds in enumerate(series.months)
        if t >= 12 and ds >= month(-5, latest_month)
    )
    rows = collect_sorted_rows(pooled_sales_model(spark, data_dir))
    assert [row[:4] for row in rows] == expected and np.isfinite(
        [row[4] for row in rows]
    ).all()


def test_pooled_model_outperforms_naive_baseline(spark, medium_dir):
    result_df = pooled_sales_model(spark, medium_dir)
    actual, previous, yhat = np.array(
        collect_sorted_rows(result_df, "actual", "previous", "yhat")
    ).T
    assert np.abs(actual - yhat).sum() < 0.9 * np.abs(actual - previous).sum()


def test_pooled_model_has_no_leakage_from_current_or_future_months(spark, warehouse):
    def get_predictions(series):
        result_df = train_and_test_pooled(
            warehouse, create_input_df(spark, "order_lines", make_order_lines(series))
        )
        return [
            row[2]
            for row in collect_sorted_rows(result_df, "series", "ds", "yhat")
            if row[1] <= month(33)
        ]

    original = generate_noisy_series(20, 36)
    perturbed = {
        name: np.concatenate([y[:33], 9 * y[33:]]) for name, y in original.items()
    }
    assert get_predictions(perturbed) == approx(get_predictions(original), rel=1e-9)


def test_pooled_model_is_robust_to_outlier_months(spark, warehouse):
    outlier_factors = np.where(np.isin(np.arange(48), [20, 38]), 25, 1)
    series = {
        name: y * outlier_factors for name, y in generate_noisy_series(40, 48).items()
    }
    result_df = train_and_test_pooled(
        warehouse, create_input_df(spark, "order_lines", make_order_lines(series))
    )
    actual, yhat = np.array(collect_sorted_rows(result_df, "actual", "yhat")).T
    assert np.abs(actual - yhat).sum() < 0.15 * actual.sum()


def test_pooled_model_predicts_with_insufficient_training_data(spark, warehouse):
    for n_months in (13, 19):
        lines_df = create_input_df(
            spark,
            "order_lines",
            make_order_lines({"s": range(n_months), "z": [0] * n_months}),
        )
        predictions = [
            row.yhat for row in train_and_test_pooled(warehouse, lines_df).collect()
        ]
        assert (
            len(predictions) == 2 * min(n_months - 12, 6)
            and np.isfinite(predictions).all()
        )
