"""Tests for uncertainty band coverage on holdout months."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.forecasting.bands import compute_uncertainty_bands
from tallyhouse.forecasting.families import TRAINERS
from tallyhouse.forecasting.series import build_monthly_histories
from tallyhouse.forecasting.trend_seasonality import fit_trend_seasonality
from tallyhouse.queries.forecasts import product_forecast_bands
from tallyhouse.queries.inputs import order_lines
from tests.brute_force import monthly_series
from tests.building import create_histories_df, collect_sorted_rows


@pytest.mark.parametrize("family", TRAINERS)
def test_bands_have_80_percent_coverage_on_holdout_year(spark, medium_dir, family):
    train_df = order_lines(spark, medium_dir).filter(
        col("orderdate") < date(2024, 1, 1)
    )
    actuals = {
        name: dict(zip(s.months, s.y)) for name, s in monthly_series(medium_dir).items()
    }
    covered = [
        row.yhat_lower <= actuals[row.series][row.ds] <= row.yhat_upper
        for row in compute_uncertainty_bands(
            TRAINERS[family](build_monthly_histories(train_df))
        ).collect()
        if row.ds in actuals[row.series]
    ]
    assert len(covered) > 1000 and 0.77 <= np.mean(covered) <= 0.83


def test_trend_band_covers_true_trend_and_is_narrower_than_sales_band(spark):
    rng = np.random.default_rng(0)
    true_trend = 1000 + 5 * np.arange(48)
    series = {
        f"s{i}": (true_trend[:36] + rng.normal(0, 150, 36)).round(2) for i in range(600)
    }
    rows = compute_uncertainty_bands(
        fit_trend_seasonality(create_histories_df(spark, series))
    ).collect()
    covered = [
        row.trend_lower <= true_trend[35 + row.step] <= row.trend_upper for row in rows
    ]
    assert 0.75 <= np.mean(covered) <= 0.85
    assert all(
        r.trend_upper - r.trend_lower < r.yhat_upper - r.yhat_lower for r in rows
    )


def test_bands_are_stored_for_each_family_and_product(spark, data_dir):
    bands_df = product_forecast_bands(spark, data_dir).filter(
        "yhat BETWEEN yhat_lower AND yhat_upper"
    )
    products = sorted(
        name for name, s in monthly_series(data_dir).items() if s.n_obs >= 2
    )
    expected = [(family, name, 12) for family in TRAINERS for name in products]
    assert collect_sorted_rows(bands_df.groupBy("family", "series").count()) == expected
