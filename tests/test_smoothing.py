"""Tests for exponential smoothing models and the model store."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import numpy as np
import pytest
from pytest import approx

from tallyhouse.forecasting.families import TRAINERS
from tallyhouse.forecasting.forecasts import forecast, expand_forecast_steps
from tallyhouse.forecasting.smoothing import (
    find_anomalies,
    fit_holt,
    prediction_intervals,
    compute_monthly_states,
)
from tallyhouse.forecasting.smoothing_search import fit_smoothing
from tallyhouse.plans.training import train, update_models
from tallyhouse.queries import models
from tests.brute_force import (
    Series,
    group_by_series,
    min_grid_search_error,
    monthly_series,
    run_holt_winters,
)
from tests.building import (
    get_parquet_mtimes,
    create_input_df,
    create_histories_df,
    month,
    generate_noisy_series,
    collect_sorted_rows,
    make_order_lines,
)

T = np.arange(1, 49)
LINEAR_SERIES = 100.0 + 2 * T
SEASONAL_SERIES = LINEAR_SERIES + np.round(10 * np.sin(2 * np.pi * T / 12), 2)


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (models.smoothing_train, "productline"),
        (models.product_smoothing_train, "productcode"),
        (models.smoothing_fit_auto, "productcode"),
    ],
)
def test_models_match_reference_and_are_no_worse_than_grid_search(
    spark, data_dir, query, key
):
    expected = monthly_series(data_dir, key)
    fitted = query(spark, data_dir).collect()
    assert sorted(model[0] for model in fitted) == sorted(expected)
    for model in fitted:
        series = expected[model[0]]
        method = (
            "seasonal"
            if series.n_obs >= 24
            else "trend" if series.n_obs >= 2 else "too_short"
        )
        assert model[1:4] == (method, series.n_obs, series.months[-1])
        if method == "too_short":
            assert set(model[4:]) == {None}
            continue
        assert (
            0 <= model.beta <= model.alpha <= 1 and 0 <= model.gamma <= 1 - model.alpha
        )
        assert method == "seasonal" or not any(
            [model.gamma, *model.season, *model.start_season]
        )
        level, trend, season, sse = run_holt_winters(series, model[4:7], *model[7:10])
        stored = [model.level, model.trend, *model.season, model.sse]
        assert stored == approx([level, trend, *season, sse], rel=1e-9, abs=1e-7)
        assert model.sse <= min_grid_search_error(series) * (1 + 1e-9) + 1e-9


def test_forecast_extrapolates_noise_free_series(spark):
    series = {
        "short": LINEAR_SERIES[:23],
        "long": LINEAR_SERIES[:24],
        "wave": SEASONAL_SERIES[:36],
    }
    series |= {"zero": [0] * 30, "one": [5]}
    forecasts = group_by_series(
        expand_forecast_steps(
            fit_smoothing(create_histories_df(spark, series)), 12
        ).collect()
    )
    assert {name: [row.yhat for row in rows] for name, rows in forecasts.items()} == {
        "short": approx(LINEAR_SERIES[23:35]),
        "long": approx(LINEAR_SERIES[24:36]),
        "wave": approx(SEASONAL_SERIES[36:]),
        "zero": [0] * 12,
    }


def test_missing_months_are_zero_filled_and_not_counted_as_observations(spark):
    values = [None if 5 <= t < 13 else 7 for t in range(30)]
    model = fit_smoothing(create_histories_df(spark, {"gappy": values})).first()
    assert (model.y, model.n_obs, model.method) == (
        [v or 0 for v in values],
        22,
        "trend",
    )


def test_fit_is_independent_of_other_series(spark):
    series = generate_noisy_series(150, 30)
    batch_fits = fit_smoothing(create_histories_df(spark, series).coalesce(1)).collect()
    assert (
        fit_smoothing(create_histories_df(spark, {"s99": series["s99"]})).first()
        in batch_fits
    )


def test_holt_with_fixed_parameters_fits_linear_series_exactly(spark):
    model = fit_holt(create_histories_df(spark, {"line": LINEAR_SERIES})).first()
    assert (model.level, model.trend, model.sse) == (LINEAR_SERIES[-1], 2, 0)


def test_find_anomalies_flags_only_the_spike(spark):
    series = {"calm": SEASONAL_SERIES, "spiked": SEASONAL_SERIES + 500 * (T == 41)}
    assert collect_sorted_rows(
        find_anomalies(create_histories_df(spark, series)), "series", "ds"
    ) == [("spiked", month(40))]


def test_monthly_states_handle_long_gap_from_mistyped_year(spark):
    histories_df = create_histories_df(
        spark, {"s": [9, *[None] * 12_000, *SEASONAL_SERIES]}
    )
    states = (
        compute_monthly_states(histories_df)
        .orderBy("t")
        .select("state.level")
        .collect()
    )
    y = [9, *[0] * 12_000, *SEASONAL_SERIES[:-1]]
    season = np.roll(
        [y[t] - 9 / 12 + (t - 5.5) * 9 / 144 for t in range(12)], month(0).month - 1
    )
    series = Series(49, [month(t) for t in range(len(y))], y)
    level, *_ = run_holt_winters(
        series, (0.3, 0.1, 0.2), 9 / 12 + 6.5 * 9 / 144, -9 / 144, season
    )
    assert (len(states), states[-1].level) == (len(y) + 1, approx(level))


def test_prediction_intervals_keep_widening_beyond_one_year(spark):
    rows = prediction_intervals(
        create_histories_df(spark, generate_noisy_series(1, 36)), horizon=30
    ).collect()
    assert len(rows) == 30
    assert np.all(
        np.diff(
            [row.yhat_upper - row.yhat_lower for row in group_by_series(rows)["s0"]]
        )
        > 0
    )


def test_retraining_overwrites_only_the_target_family(spark, warehouse):
    store = warehouse.product_models
    initial_df = create_histories_df(
        spark, {"../a": LINEAR_SERIES, "gone": LINEAR_SERIES}
    )
    train(store, "smoothing", initial_df)
    train(store, "trend_seasonality", initial_df)
    mtimes_before = get_parquet_mtimes(f"{store.table.path}/family=trend_seasonality")
    train(store, "smoothing", create_histories_df(spark, {"../a": 2 * LINEAR_SERIES}))

    assert (
        get_parquet_mtimes(f"{store.table.path}/family=trend_seasonality")
        == mtimes_before
    )
    assert collect_sorted_rows(
        forecast(store.load(), 1), "family", "series", "yhat"
    ) == [
        ("smoothing", "../a", approx(396)),
        ("trend_seasonality", "../a", approx(198)),
        ("trend_seasonality", "gone", approx(198)),
    ]
    assert train(store, "smoothing", create_histories_df(spark, {})).isEmpty()


def test_model_families_can_be_trained_concurrently(spark, warehouse):
    store = warehouse.product_models
    histories_df = create_histories_df(spark, {"a": LINEAR_SERIES})
    train(store, "smoothing", create_histories_df(spark, {"old": LINEAR_SERIES}))
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda family: train(store, family, histories_df), TRAINERS))
    assert collect_sorted_rows(store.load(), "family", "series") == [
        (family, "a") for family in TRAINERS
    ]


def test_upsert_ignores_stale_and_duplicate_models(spark, warehouse):
    store = warehouse.product_models
    for model_id, year in [(1, 2024), (2, 2023), (1, 2024)]:
        model = {"model_id": model_id, "trained_at": datetime(year, 1, 1, tzinfo=UTC)}
        store.upsert(
            create_input_df(
                spark, "stored_models", [model | {"family": "f", "series": "s"}]
            )
        )
    assert collect_sorted_rows(store.load(), "model_id") == [(1,)]


def test_incremental_updates_apply_each_month_once(spark, warehouse):
    y = generate_noisy_series(1, 41)["s0"]
    store = warehouse.product_models
    trained = train(
        store, "smoothing", create_histories_df(spark, {"s": y[:26]})
    ).first()
    for n_months in (31, 41, 41):
        lines_df = create_input_df(
            spark, "order_lines", make_order_lines({"s": y[:n_months]})
        )
        [updated] = update_models(store, lines_df).collect()

    smoothing_params = (trained.alpha, trained.beta, trained.gamma)
    new_months = Series(15, [month(t) for t in range(26, 41)], y[26:])
    initial_state = (trained.level, trained.trend, trained.season)
    level, trend, season, _ = run_holt_winters(
        new_months, smoothing_params, *initial_state
    )
    assert [updated.level, updated.trend, *updated.season] == approx(
        [level, trend, *season]
    )
    assert (updated.last_ds, updated.rolled_months) == (month(40), 15)
