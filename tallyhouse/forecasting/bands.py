"""80% uncertainty bands for forecasts from either model family.

Variances are computed in closed form, so no simulation or random seed is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.forecasting.forecasts import (
    NORMAL_90TH_PERCENTILE,
    expand_forecast_steps,
)
from tallyhouse.forecasting.series import SEASONAL
from tallyhouse.functions.dates import MONTHS_PER_YEAR, month_number
from tallyhouse.functions.numbers import round_for_reporting
from tallyhouse.sources.model_store import to_store_schema


def compute_uncertainty_bands(models: DataFrame, horizon: int = 12) -> DataFrame:
    """Return ``yhat`` and ``trend`` with ``_lower`` and ``_upper`` bounds per model and step.

    Trend variance covers estimation error (the last segment may span only a few noisy months) and
    future trend changes at the historical rate. Sales variance adds seasonal estimation error and
    observation noise. Monthly sales are a sum of orders, so their variance scales with the level
    when it exceeds the historical mean. A fit with no residual degrees of freedom gives no noise
    estimate, so its squared initial trend is used instead.
    """
    n_months = col("months")
    step = col("step").cast("double")
    noise_variance = col("noise")
    n_seasonal_terms = when(col("method") == SEASONAL, MONTHS_PER_YEAR - 1).otherwise(0)
    residual_dof = n_months - (
        2 + n_seasonal_terms + zeroifnull(array_size("slope_changes"))
    )
    residual_variance = when(residual_dof > 0, col("sse") / residual_dof)
    train_months = (
        month_number("last_ds")
        - month_number("first_ds")
        + 1
        - zeroifnull("rolled_months")
    )
    model_stats_df = (
        to_store_schema(models)
        .withColumn("months", train_months.cast("double"))
        .withColumn("freedom", greatest(residual_dof, lit(1)))
        .withColumn("noise", coalesce(residual_variance, col("start_trend") ** 2))
    )

    trend = col("level") + step * col("trend")
    growth_factor = greatest(try_divide(greatest("level", trend), "mean_size"), lit(1))
    trend_variance = noise_variance * _trend_variance_factor(
        n_months, step
    ) + _future_change_variance(n_months, step, noise_variance)
    sales_variance = trend_variance + noise_variance * (
        growth_factor + try_divide(n_seasonal_terms, n_months)
    )

    def build_band_columns(
        name: str, estimate: Column, variance: Column
    ) -> list[Column]:
        margin = _student_t_90th_percentile(col("freedom")) * sqrt(variance)
        bounds = {
            name: estimate,
            f"{name}_lower": estimate - margin,
            f"{name}_upper": estimate + margin,
        }
        return [
            round_for_reporting(value).alias(col_name)
            for col_name, value in bounds.items()
        ]

    return expand_forecast_steps(model_stats_df, horizon).select(
        "family",
        "series",
        "ds",
        "step",
        *build_band_columns("yhat", col("yhat"), sales_variance),
        *build_band_columns("trend", trend, trend_variance),
    )


def _trend_variance_factor(n_months: Column, step: Column) -> Column:
    """Return trend variance per unit of noise, using stored leverage or a linear-trend fallback."""
    stored_leverage = sum(col("leverage")[power] * step**power for power in range(3))
    time_sum_squares = n_months * (n_months**2 - 1) / 12
    linear_leverage = try_divide(lit(1), n_months) + try_divide(
        (step + (n_months - 1) / 2) ** 2, time_sum_squares
    )
    return coalesce(stored_leverage, linear_leverage)


def _future_change_variance(
    n_months: Column, step: Column, noise_variance: Column
) -> Column:
    """Return the variance from future changepoints or error propagation in the smoothing state."""
    sum_squared_changes = aggregate(
        "slope_changes", lit(0.0), lambda acc, change: acc + change**2
    )
    changepoint_variance = (
        try_divide(sum_squared_changes, n_months - 1)
        * step
        * (step + 1)
        * (2 * step + 1)
        / 6
    )
    alpha, beta = col("alpha"), col("beta")
    propagation_factor = (
        alpha**2 * (step - 1) * (1 + beta * step + beta**2 * step * (2 * step - 1) / 6)
    )
    return coalesce(changepoint_variance, noise_variance * propagation_factor)


def _student_t_90th_percentile(dof: Column) -> Column:
    """Approximate the Student's t quantile to second order (Abramowitz and Stegun, 26.7.5)."""
    z = NORMAL_90TH_PERCENTILE
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
