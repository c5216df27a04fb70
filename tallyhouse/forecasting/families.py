"""Registry of model families to train and store. Each trainer adds model columns to histories."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.forecasting.smoothing_search import fit_smoothing
from tallyhouse.forecasting.trend_seasonality import fit_trend_seasonality

SMOOTHING = "smoothing"
TREND_SEASONALITY = "trend_seasonality"

TRAINERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    SMOOTHING: fit_smoothing,
    TREND_SEASONALITY: fit_trend_seasonality,
}
