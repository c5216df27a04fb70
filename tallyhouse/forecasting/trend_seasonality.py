"""Monthly models with a piecewise linear trend and yearly seasonality."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    when,
    zip_with,
)

from tallyhouse.forecasting.batching import solve_in_batches
from tallyhouse.forecasting.bending_trend import (
    PiecewiseTrendFit,
    get_changepoints,
    fit_piecewise_trend,
    build_zero_sum_basis,
)
from tallyhouse.forecasting.series import TOO_SHORT, select_method
from tallyhouse.functions.dates import MONTHS_PER_YEAR, month_number
from tallyhouse.functions.seasons import rotate_season_to_january, season_effect
from tallyhouse.schema import MODEL_TYPES

# It takes 25 monthly points to span two full years.
MIN_SEASONAL_SPAN = 2 * MONTHS_PER_YEAR + 1
FIT_COLUMNS = (
    "start_level",
    "start_trend",
    "bend_months",
    "slope_changes",
    "level",
    "trend",
    "season",
    "sse",
    "leverage",
    "mean_size",
)


def fit_trend_seasonality(histories: DataFrame) -> DataFrame:
    """Add a fitted model to each history. Single-month series are kept, with a null state.

    The trend starts at ``start_level`` in month 0 with the slope ``start_trend``, which changes by
    ``slope_changes`` at the changepoints in ``bend_months``. Seasonality uses twelve monthly
    effects instead of Fourier terms, since the two are equivalent on monthly data.
    """
    method = select_method(col("n_obs"), size("y") >= MIN_SEASONAL_SPAN)
    fit_types = {name: MODEL_TYPES[name] for name in FIT_COLUMNS}
    fit = solve_in_batches(
        when(method != TOO_SHORT, col("y")), solve_monthly, fit_types
    )
    changes = col("slope_changes")
    return (
        histories.withColumns({"method": method, "fit": fit})
        .select(*histories.columns, "method", "fit.*")
        .withColumn("season", rotate_season_to_january(col("season"), "first_ds"))
        .withColumn(
            "bend_months", F.filter("bend_months", lambda _, i: changes[i] != 0)
        )
        .withColumn("slope_changes", F.filter(changes, lambda change: change != 0))
    )


def solve_monthly(y: np.ndarray) -> dict[str, np.ndarray]:
    """Fit a model to each row of ``y``. Seasonal effects start at the series' first month."""
    n_months = y.shape[1]
    basis = build_zero_sum_basis(MONTHS_PER_YEAR)
    if n_months < MIN_SEASONAL_SPAN:
        basis = basis[:, :0]
    fit = fit_piecewise_trend(y, basis[np.arange(n_months) % MONTHS_PER_YEAR])
    return {
        "start_level": fit.intercept,
        "start_trend": fit.slope,
        "bend_months": fit.bends,
        "slope_changes": fit.slope_changes,
        "level": fit.last_level,
        "trend": fit.last_slope,
        "season": np.matvec(basis, fit.effects),
        "sse": fit.sse,
        "leverage": _trend_variance_coefficients(n_months, fit),
        "mean_size": np.abs(y).mean(axis=1),
    }


def compute_components(
    models: DataFrame, histories: DataFrame, horizon: int = 0
) -> DataFrame:
    """Return each model's monthly ``trend``, ``seasonal`` and ``yhat`` with the actual ``y``.

    The result covers the series' history plus ``horizon`` future months, where ``y`` is null.
    """
    t = col("t")
    hinge_terms = zip_with(
        "bend_months",
        "slope_changes",
        lambda changepoint, change: change * greatest(t - changepoint, lit(0)),
    )
    base_trend = col("start_level") + t * col("start_trend")
    ds = add_months("first_ds", t)
    return (
        models.filter(col("method") != TOO_SHORT)
        .join(histories.select("series", "y"), "series")
        .withColumn("t", explode(sequence(lit(0), _months() + horizon - 1)))
        .select(
            "series",
            ds.alias("ds"),
            get("y", t).alias("y"),
            aggregate(hinge_terms, base_trend, lambda acc, term: acc + term).alias(
                "trend"
            ),
            season_effect("season", ds).alias("seasonal"),
        )
        .withColumn("yhat", col("trend") + col("seasonal"))
    )


def _trend_variance_coefficients(n_months: int, fit: PiecewiseTrendFit) -> np.ndarray:
    """Return each trend's variance per unit noise variance, as a quadratic in the forecast step."""
    span = n_months - 1
    knots = np.concatenate([[0], get_changepoints(n_months)])
    hinge_basis = np.maximum(np.arange(n_months)[:, None] - knots, 0) / span
    design = np.column_stack([np.ones(n_months), hinge_basis])
    forecast_basis = np.column_stack([design[-1], design[-1] - design[-2]])

    is_active = np.pad(fit.slope_changes != 0, ((0, 0), (2, 0)), constant_values=True)[
        :, :, None
    ]
    gram = np.where(
        is_active & is_active.mT, design.T @ design, np.eye(len(forecast_basis))
    )
    covariance = forecast_basis.T @ np.linalg.solve(gram, forecast_basis * is_active)
    return np.column_stack(
        [covariance[:, 0, 0], 2 * covariance[:, 0, 1], covariance[:, 1, 1]]
    )


def _months() -> Column:
    return month_number("last_ds") - month_number("first_ds") + 1
