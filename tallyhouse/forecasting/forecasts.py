"""Generate forecasts from the level, trend and seasonal components every model family stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, explode, lit, sequence, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import is_finite, round_for_reporting
from tallyhouse.functions.seasons import season_effect

# The z-score for a two-sided 80% interval.
NORMAL_90TH_PERCENTILE = 1.281552


def forecast_at(step: Column | int) -> Column:
    """Return a model's forecast for ``step`` months after its ``last_ds``."""
    seasonal = season_effect("season", add_months("last_ds", step))
    return col("level") + step * col("trend") + seasonal


def expand_forecast_steps(models: DataFrame, horizon: int) -> DataFrame:
    """Explode valid models into one row per ``step`` up to ``horizon``, with ``ds`` and ``yhat``."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one month, not {horizon}")
    is_valid = (
        col("last_ds").isNotNull() & is_finite(col("level")) & is_finite(col("trend"))
    )
    # Avoid a filter here: predicate pushdown would cause the model fit to be evaluated again.
    steps = when(is_valid, sequence(lit(1), lit(horizon)))
    step = col("step")
    return models.withColumn("step", explode(steps)).withColumns(
        {"ds": add_months(month_start("last_ds"), step), "yhat": forecast_at(step)}
    )


def forecast(models: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the next ``horizon`` months for every stored model with a valid state."""
    rounded_yhat = round_for_reporting("yhat").alias("yhat")
    return expand_forecast_steps(models, horizon).select(
        "family", "series", "ds", "step", rounded_yhat
    )
