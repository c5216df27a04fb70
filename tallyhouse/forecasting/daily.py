"""Daily models with a piecewise linear trend, weekday effects and Fourier yearly seasonality."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_add,
    datediff,
    get,
    posexplode,
    size,
    unix_date,
)

from tallyhouse.forecasting.batching import solve_in_batches
from tallyhouse.forecasting.bending_trend import (
    PiecewiseTrendFit,
    fit_piecewise_trend,
    build_zero_sum_basis,
)
from tallyhouse.forecasting.series import aggregate_series_totals, to_histories

DAYS_PER_WEEK = 7
DAYS_PER_YEAR = 365.25
YEARLY_HARMONICS = 10
MIN_TRAINING_DAYS = 731
HUBER_THRESHOLD = 6.0
HUBER_ITERATIONS = 6
COMPONENTS = ("trend", "weekly", "yearly")


def build_daily_histories(
    order_lines: DataFrame, key: str = "productline"
) -> DataFrame:
    """Build the daily sales history for each value of ``key``."""
    return to_histories(
        aggregate_series_totals(order_lines, key, period=col), number=unix_date
    )


def forecast_days(
    histories: DataFrame,
    horizon: int = 91,
    holdout_days: int = 0,
    huber_spreads: float | None = HUBER_THRESHOLD,
) -> DataFrame:
    """Forecast ``horizon`` days for each series with at least two years of training data.

    The last ``holdout_days`` are excluded from training and the forecast starts with them, so it
    can be compared with their ``actual`` sales. ``actual`` is null for future dates.

    The fit uses Huber loss so that a single bulk order doesn't distort the yearly seasonality. The
    loss is quadratic up to ``huber_spreads`` times the mean absolute error and linear beyond that.
    Pass None for plain least squares.
    """
    train_days = size("y") - holdout_days
    fit = solve_in_batches(
        F.slice("y", 1, train_days),
        partial(solve_daily, horizon=horizon, huber_spreads=huber_spreads),
        dict.fromkeys(COMPONENTS, "array<double>"),
    )
    daily_components = arrays_zip(
        *(col(f"fit.{name}").alias(name) for name in COMPONENTS)
    )
    t = train_days + col("offset")
    return (
        histories.filter(
            datediff("last_ds", "first_ds") + 1 >= MIN_TRAINING_DAYS + holdout_days
        )
        .withColumn("fit", fit)
        .select(
            "series",
            "first_ds",
            "y",
            posexplode(daily_components).alias("offset", "day"),
        )
        .withColumns({"ds": date_add("first_ds", t), "actual": get("y", t)})
        .select("series", "ds", "actual", "day.*")
        .withColumn("yhat", col("trend") + col("weekly") + col("yearly"))
    )


def solve_daily(
    y: np.ndarray, horizon: int, huber_spreads: float | None = HUBER_THRESHOLD
) -> dict[str, np.ndarray]:
    """Fit each row of ``y`` and forecast its trend, weekly and yearly components."""
    length = y.shape[1]
    days = np.arange(length + horizon)
    weekday_terms = build_zero_sum_basis(DAYS_PER_WEEK)[days % DAYS_PER_WEEK]
    angles = (
        2 * np.pi * np.outer(days / DAYS_PER_YEAR, np.arange(1, YEARLY_HARMONICS + 1))
    )
    fourier_terms = np.hstack([np.sin(angles), np.cos(angles)])

    fit = _fit_huber(
        y, np.hstack([weekday_terms, fourier_terms])[:length], huber_spreads
    )
    weekday_effects, fourier_effects = np.split(
        fit.effects, [weekday_terms.shape[1]], axis=1
    )
    return {
        "trend": fit.last_level[:, None]
        + np.outer(fit.last_slope, np.arange(1, horizon + 1)),
        "weekly": np.matvec(weekday_terms[length:], weekday_effects),
        "yearly": np.matvec(
            fourier_terms[length:], _shrink_harmonics(fourier_effects, fit.sse, length)
        ),
    }


def _fit_huber(
    y: np.ndarray, regressors: np.ndarray, mae_multiplier: float | None
) -> PiecewiseTrendFit:
    """Minimize Huber loss by iteratively refitting on the fitted values plus clipped residuals."""
    fit = fit_piecewise_trend(y, regressors)
    for _ in range(0 if mae_multiplier is None else HUBER_ITERATIONS):
        residuals = y - fit.fitted
        threshold = mae_multiplier * np.abs(residuals).mean(axis=1, keepdims=True)
        threshold = mae_multiplier * np.minimum(np.abs(residuals), threshold).mean(
            axis=1, keepdims=True
        )
        fit = fit_piecewise_trend(
            fit.fitted + np.clip(residuals, -threshold, threshold), regressors
        )
    return fit


def _shrink_harmonics(effects: np.ndarray, sse: np.ndarray, length: int) -> np.ndarray:
    """Shrink each harmonic by the fraction of its power attributable to noise."""
    sines, cosines = np.split(effects, 2, axis=1)
    power = np.tile(sines**2 + cosines**2, 2)
    noise_power = 4 * sse[:, None] / length**2
    return effects * np.divide(
        power - noise_power, power, out=np.zeros_like(power), where=power > noise_power
    )
